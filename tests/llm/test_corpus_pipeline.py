from collections import defaultdict

import corpus_pipeline
from spendcast.llm import jobs
from spendcast.llm.queries import PACKING_VOCABULARY
from spendcast.llm.tokenizing import resolve_tokenizer_path
from tests.faults import simulate_executor_loss
from tests.llm.corpus import apply_random_edits, random_text, table, unpack_token_ids
from tests.llm.test_tokenizing import reference_token_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages_produce_expected_output_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    base_text = random_text(300, 1)
    shared_passage = random_text(60, 2)
    unique_prefix = random_text(100, 3)
    expected_texts = {
        3: base_text.upper(),
        5: f"{random_text(200, 4)} {shared_passage}",
        6: unique_prefix,
        7: random_text(20_000, 5),
        None: random_text(9, 6),
    }
    input_texts = expected_texts | {
        1: None,
        2: base_text,
        4: apply_random_edits(base_text, 3, 0),
        6: f"{unique_prefix} {shared_passage}",
        8: "",
        9: "12 34",
        10: "日本語",
    }
    rows = [
        (doc_id, text, None if doc_id in (6, 10) else "xx", None, None)
        for doc_id, text in input_texts.items()
    ]
    documents_df = table(spark, rows + rows[:2], DOCUMENTS_SCHEMA)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))

    original_materialize = jobs.materialize
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(
        jobs,
        "materialize",
        lambda df: simulate_executor_loss(spark) or original_materialize(df),
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs[:-1])
    doc_ids_by_stage = [
        sorted(row.doc_id or 0 for row in stage_df.collect())
        for stage_df in stage_dfs[:-1]
    ]
    assert doc_ids_by_stage == [
        [0, 2, 3, 3, 4, 5, 5, 6, 7],
        [0, 3, 4, 5, 6, 7],
        [0, 3, 5, 6, 7],
        [0, 3, 5, 6, 7],
    ]
    assert all(
        row.n_chars == len(expected_texts[row.doc_id]) for row in stage_dfs[3].collect()
    )
    token_ids_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert token_ids_by_doc == {
        doc_id: reference_token_ids(resolve_tokenizer_path(PACKING_VOCABULARY), text)
        for doc_id, text in expected_texts.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
