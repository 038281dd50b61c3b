"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and packing.

Operators expect fixed column names (``doc_id`` and ``text``; ``page_id``, ``url`` and ``html``; or ``vec_id`` and
``embedding``) and ignore all other columns, regardless of name. Operators that compare rows scan their input more than
once, so it should be persisted or checkpointed. Nothing else in the library depends on this subpackage.
"""
