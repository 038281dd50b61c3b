"""Exact deduplication by exchanging Golomb-coded fingerprints.

Most documents are unique, and a short fingerprint is enough to prove it. Each partition (a sender) sorts and
Golomb-codes its text fingerprints and sends them to the owner of each fingerprint range. The owner responds with a
bitmap of those it received from multiple senders. Only candidate duplicates have their texts shuffled and compared
byte by byte, so a fingerprint collision adds a comparison but never drops a document.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    conv,
    inline,
    lit,
    lower,
    size,
    substring,
)

from spendcast.llm.arrays import RaggedArray, run_start_mask, gathered, run_offsets
from spendcast.llm.golomb import decode_sorted, encode_sorted
from spendcast.llm.jobs import (
    Columns,
    with_join_hint,
    map_batches,
    map_cogroups,
    map_groups,
    checkpoint_and_cleanup,
    choose_bucket_count,
    apply_struct_udf,
)
from spendcast.llm.picking import semi_join
from spendcast.llm.rows import ROW_KEY, to_keyed_rows

FINGERPRINTS_PER_TASK = 1 << 21

_FINGERPRINT_BITS = 60
_SENDER_BITS = 24


def find_exact_duplicates(
    documents: DataFrame, false_suspect_rate: float = 0.001
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after ASCII lowercasing; a null text equals an empty one. The row with
    the largest id in each group is kept. Every occurrence of a repeated row counts towards ``group_size`` and gets the
    same result. A row with a null id cannot be referenced, so it is never compared and is kept in a group of 1. Empty
    input gives an empty result. ``false_suspect_rate`` is the target false positive rate, which trades fingerprint
    size against unnecessary comparisons. Other columns are ignored, regardless of their names.
    """
    digests, duplicates = _find_duplicate_groups(documents, false_suspect_rate)
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(with_join_hint(duplicates), ROW_KEY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, false_suspect_rate: float = 0.001
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns. A repeated row is returned once."""
    _, duplicates = _find_duplicate_groups(documents, false_suspect_rate)
    rows = to_keyed_rows(documents)
    is_kept = col("doc_id") == col("keep_id")
    result = rows.join(
        with_join_hint(duplicates.where(~is_kept | (col("repeats") > 1))),
        ROW_KEY,
        "anti",
    ).select("row")
    repeated = duplicates.where(is_kept & (col("repeats") > 1))
    if not repeated.isEmpty():
        result = result.union(
            semi_join(rows, repeated.select(ROW_KEY))
            .dropDuplicates(ROW_KEY)
            .select("row")
        )
    return result.select("row.*")


@dataclass(frozen=True)
class FingerprintExchange:
    """Range-partitioned exchange of fingerprints in ``[0, owners * span)``, with ``span`` consecutive values per owner."""

    owners: int
    span: int
    rows_per_sender: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield one message per owner with the sender's distinct fingerprints in that owner's range.

        A final row with a null owner holds the sender's state: its document ids sorted by fingerprint, and a bitmap
        marking the first occurrence of each fingerprint. A very large partition is split into several senders.
        """
        first_sender_id = TaskContext.get().partitionId() << _SENDER_BITS
        for sender_id, batch in enumerate(
            gathered(batches, self.rows_per_sender), first_sender_id
        ):
            fingerprints = batch["hash"].to_numpy() % (self.owners * self.span)
            order = np.argsort(fingerprints)
            is_first = run_start_mask(fingerprints[order])
            owner_ids, range_offsets = np.divmod(
                fingerprints[order[is_first]], self.span
            )
            messages = RaggedArray(range_offsets, run_offsets(owner_ids))
            payloads = [encode_sorted(messages[i]) for i in range(len(messages))]
            yield [
                owner_ids[messages.offsets[:-1]],
                [sender_id] * len(payloads),
                payloads,
                [None] * len(payloads),
            ]
            yield [
                [None],
                [sender_id],
                [np.packbits(is_first).tobytes()],
                [batch["doc_id"].to_numpy()[order].tobytes()],
            ]

    def answer(self, messages: pa.RecordBatch) -> Columns:
        """Return a bitmap for each message, marking the fingerprints also received from another sender."""
        received = [decode_sorted(payload) for payload in messages["code"].to_pylist()]
        _, fingerprint_indices, sender_counts = np.unique(
            np.concatenate(received), return_inverse=True, return_counts=True
        )
        is_shared = RaggedArray.of_lengths(
            sender_counts[fingerprint_indices] > 1,
            np.fromiter(map(len, received), np.int64),
        )
        bitmaps = [np.packbits(is_shared[i]).tobytes() for i in range(len(received))]
        return [messages["sender"], messages["owner"], is_shared.lengths, bitmaps]

    def suspects(
        self, sender_state: pa.RecordBatch, responses: pa.RecordBatch
    ) -> Columns:
        """Return the sender's document ids whose fingerprint is duplicated within or across senders."""
        doc_ids = np.frombuffer(sender_state["doc_ids"][0].as_py(), np.int64)
        fingerprint_indices = (
            np.cumsum(
                _unpack_bitmap(sender_state["code"][0].as_py(), len(doc_ids)),
                dtype=np.int64,
            )
            - 1
        )
        shared_masks = [
            _unpack_bitmap(response["bitmap"], response["count"])
            for response in responses.sort_by("owner").to_pylist()
        ]
        return [
            np.unique(
                doc_ids[
                    (
                        np.bincount(fingerprint_indices) + np.concatenate(shared_masks)
                        > 1
                    )[fingerprint_indices]
                ]
            )
        ]


def _unpack_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count)


def _find_duplicate_groups(
    documents: DataFrame, false_suspect_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Return the digest of every row and the group of each distinct row that has a duplicate."""
    spark = documents.sparkSession
    rows = to_keyed_rows(documents).drop("row")
    digest = apply_struct_udf(
        spark, _compute_digests, "digest binary", text=col("text")
    )["digest"]
    digests = checkpoint_and_cleanup(rows.select(*ROW_KEY, digest.alias("digest")))
    candidates = semi_join(
        rows,
        checkpoint_and_cleanup(_find_candidate_ids(digests, false_suspect_rate)),
        16,
    )
    return digests, checkpoint_and_cleanup(_group_by_bytes(candidates))


def _find_candidate_ids(digests: DataFrame, false_suspect_rate: float) -> DataFrame:
    """Return the ids of candidate duplicates.

    Small partitions are coalesced, without a shuffle, so that each message holds many fingerprints.
    """
    rows_with_id = digests.where(col("doc_id").isNotNull())
    row_count = rows_with_id.count()
    num_tasks = choose_bucket_count(
        digests.sparkSession, row_count, FINGERPRINTS_PER_TASK
    )
    span = (
        int(min(row_count / false_suspect_rate, 1 << _FINGERPRINT_BITS)) // num_tasks
        + 1
    )
    exchange = FingerprintExchange(num_tasks, span, FINGERPRINTS_PER_TASK)
    leading_bits = conv(
        substring(F.hex("digest"), 1, _FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    hashes = rows_with_id.select("doc_id", leading_bits.alias("hash")).coalesce(
        num_tasks
    )
    sender_output = checkpoint_and_cleanup(
        map_batches(
            hashes,
            exchange.send,
            "owner long, sender long, code binary, doc_ids binary",
        )
    )
    messages = sender_output.where(col("owner").isNotNull()).drop("doc_ids")
    sender_state = sender_output.where(col("owner").isNull())
    responses = map_groups(
        messages,
        "owner",
        exchange.answer,
        "sender long, owner long, count long, bitmap binary",
    )
    return map_cogroups(
        sender_state, responses, "sender", exchange.suspects, "doc_id long"
    )


def _group_by_bytes(suspects: DataFrame) -> DataFrame:
    """Group candidates by full text. Equal texts are pre-aggregated before each shuffle to avoid skew from hot keys."""
    schema = "text binary, doc_id array<long>, text_hash array<long>"
    partial_groups = checkpoint_and_cleanup(
        map_batches(suspects.select(*ROW_KEY, "text"), _group_within_batches, schema)
    )
    aggregations = [
        F.max(array_max("doc_id")).alias("keep_id"),
        F.sum(size("doc_id")).alias("group_size"),
    ]
    groups = checkpoint_and_cleanup(
        partial_groups.groupBy("text").agg(*aggregations).where(col("group_size") > 1)
    )
    duplicates = partial_groups.join(groups.hint("merge"), "text").select(
        inline(arrays_zip(*ROW_KEY)), "keep_id", "group_size"
    )
    return duplicates.groupBy(*duplicates.columns).agg(F.count("*").alias("repeats"))


def _group_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        texts = _lowercase_text_bytes(batch).dictionary_encode()
        text_indices = texts.indices.to_numpy()
        key_columns = (
            batch[name].to_numpy()[np.argsort(text_indices, kind="stable")]
            for name in ROW_KEY
        )
        yield [
            texts.dictionary,
            *(
                RaggedArray.of_rows(
                    column, text_indices, len(texts.dictionary)
                ).to_lists()
                for column in key_columns
            ),
        ]


def _lowercase_text_bytes(rows: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(rows["text"]).cast(pa.binary())


def _compute_digests(rows: pa.RecordBatch) -> Columns:
    return [
        [
            hashlib.sha256(text).digest()
            for text in _lowercase_text_bytes(rows).to_pylist()
        ]
    ]
