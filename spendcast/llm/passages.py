"""Deduplicate passages across documents using MinHash banding of paragraphs.

1. Compute MinHash bands, tuned for high recall, for every paragraph (a line of at least ``min_words`` words). A key
   exchange finds band collisions; documents without a collision skip the remaining steps.
2. Group colliding paragraphs and verify them by the exact Jaccard similarity of their shingles.
3. Cluster verified pairs into connected components. Keep a component's paragraphs only in its lowest-id document.

Paragraph matching misses passages that are embedded in a paragraph or span several short lines. To catch these, every
sliding window (or "run") of ``min_words`` words also gets a single band with one MinHash value. Adjacent windows
usually share that value, so they add only about one key per dozen words. Colliding windows are verified by a 64-bit
hash of all their words, which finds every verbatim duplicate of that length, including its exact word boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import (
    RaggedArray,
    run_start_mask,
    concat_ranges,
    slice_batches,
)
from spendcast.llm.jobs import (
    Columns,
    with_join_hint,
    map_batches,
    checkpoint_and_cleanup,
    apply_struct_udf,
)
from spendcast.llm.key_exchange import SharedKeys, exchange_keys, total_bytes
from spendcast.llm.minhash import Banding, cluster_sets
from spendcast.llm.picking import semi_join
from spendcast.llm.rows import ROW_KEY, to_keyed_rows
from spendcast.llm.shingles import (
    BYTES_PER_WORD,
    HASH_DTYPE,
    combine,
    reduce_windows,
    build_shingles,
    split_words,
    window_hashes,
)
from spendcast.operators.frames import select_without_inlining

PARAGRAPHS_PER_BLOCK = 512

_REMOVED_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PARAGRAPH_LOCATION_TYPE = "struct<doc_id: long, text_hash: long, paragraph: long>"
_KEYS_BY_ROW_SCHEMA = "doc_id long, text_hash long, keys binary"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Duplicate detection settings. ``recall`` is the probability of finding a paragraph pair at ``threshold``."""

    min_words: int = 50
    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 0 < self.threshold <= 1
            and 0 < self.recall < 1
        ):
            raise InvalidRequestError(f"{self} is out of range")

    @cached_property
    def banding(self) -> Banding:
        return Banding.tuned(self.threshold, self.recall)


def find_repeated_passages(
    documents: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    block_paragraphs: int = PARAGRAPHS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed_words`` and the ``removed`` spans for each row.

    Spans are zero-based, end-exclusive code point offsets into the original text and include the whitespace on one
    side. All occurrences of a passage are kept in the lowest-id document that contains it. Matching lowercases A-Z and
    ignores differences in whitespace between words. Texts are searched in full, regardless of length.

    Texts without duplicates, including null texts, are returned unchanged. Rows with a null id are never compared, and
    rows with the same id are not duplicates of each other. Empty input returns an empty result. ``block_paragraphs``
    limits how much a task holds in memory and does not affect the result. Other columns are ignored, regardless of name.
    """
    deduped = _deduplicate_passages(
        documents.select("doc_id", col("text").cast("string")), config, block_paragraphs
    )
    return deduped.select("row.*", "n_removed_words", "removed")


def remove_repeated_passages(
    documents: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_passages`, preserving all columns.

    Rows whose words were all removed are dropped.
    """
    deduped = _deduplicate_passages(documents, config, PARAGRAPHS_PER_BLOCK)
    return deduped.where(
        (col("n_removed_words") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")


class _TextBatch:
    """A batch of texts split into paragraphs and sliding word windows."""

    def __init__(self, texts: pa.Array, config: PassageDedupConfig) -> None:
        self._rules = config
        self.content = RaggedArray.of_binary(texts)
        self.words = split_words(texts)
        run_counts = np.maximum(self.words.hashes.lengths - config.min_words + 1, 0)
        self.run_starts = RaggedArray.of_lengths(
            concat_ranges(self.words.hashes.offsets[:-1], run_counts), run_counts
        )

    @cached_property
    def paragraph_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row index, first word index and word count of each paragraph."""
        line_starts = np.searchsorted(
            self.words.starts, np.flatnonzero(self.content.values == ord("\n"))
        )
        bounds = np.union1d(line_starts, self.words.hashes.offsets)
        is_long = np.diff(bounds) >= self._rules.min_words
        starts = bounds[:-1][is_long]
        return (
            np.searchsorted(self.words.hashes.offsets, starts, side="right") - 1,
            starts,
            np.diff(bounds)[is_long],
        )

    @cached_property
    def paragraph_shingles(self) -> RaggedArray:
        _, starts, counts = self.paragraph_spans
        words = RaggedArray.of_lengths(
            self.words.hashes.values[concat_ranges(starts, counts)], counts
        )
        return build_shingles(words, self._rules.shingle_words)

    def paragraph_bands(self) -> np.ndarray:
        return self._rules.banding.keys(self.paragraph_shingles)

    def run_minhashes(self) -> np.ndarray:
        """Return one MinHash value per sliding window.

        Shingles span half a window, which is long enough to avoid collisions on common phrases and short shared lines.
        """
        shingle_size = (self._rules.min_words + 1) // 2
        shingles = window_hashes(self.words.hashes.values, shingle_size)
        minhashes = reduce_windows(
            shingles, self._rules.min_words - shingle_size + 1, np.minimum
        )[self.run_starts.values]
        # Swap bytes to avoid skew: keys are partitioned by their high bits, which are biased low in a minimum.
        return minhashes.byteswap()

    def run_hashes(self) -> np.ndarray:
        return window_hashes(self.words.hashes.values, self._rules.min_words)[
            self.run_starts.values
        ]

    def band_keys(self) -> RaggedArray:
        """Return the paragraph and sliding-window band keys for each text."""
        minhashes = self.run_minhashes()
        run_rows = self.run_starts.rows()
        bands = self.paragraph_bands()
        is_new = run_start_mask(minhashes, run_rows)
        rows = np.concatenate(
            (run_rows[is_new], np.repeat(self.paragraph_spans[0], bands.shape[1]))
        )
        keys = np.concatenate((minhashes[is_new], bands.ravel()))
        return RaggedArray.of_rows(
            keys[np.argsort(rows, kind="stable")], rows, len(self.content)
        )


def _deduplicate_passages(
    documents: DataFrame, config: PassageDedupConfig, block_paragraphs: int
) -> DataFrame:
    """Return each input ``row`` with deduplicated text, plus ``n_removed_words`` and ``removed``."""
    rows = to_keyed_rows(documents)
    texts = rows.where(col("doc_id").isNotNull()).select(*ROW_KEY, "text")
    expected_keys = (
        total_bytes(texts, "text")
        // BYTES_PER_WORD
        * (4 + config.banding.bands)
        // config.min_words
    )
    collisions = exchange_keys(
        texts,
        lambda batch: _TextBatch(batch["text"], config).band_keys(),
        expected_keys,
        _keys_by_row,
        _KEYS_BY_ROW_SCHEMA,
    )
    collisions = checkpoint_and_cleanup(collisions.dropDuplicates(ROW_KEY))
    candidate_ids = collisions.select(ROW_KEY)
    candidates = checkpoint_and_cleanup(
        semi_join(rows.drop("text"), candidate_ids).join(
            collisions.hint("merge"), ROW_KEY
        )
    )
    candidate_texts = candidates.select(*ROW_KEY, "row.text", "keys")

    paragraphs = _find_duplicate_paragraphs(
        candidate_texts, config, block_paragraphs
    ).hint("merge")
    runs = _find_duplicate_word_runs(candidate_texts, config).hint("merge")
    annotated = (
        candidates.drop("keys")
        .join(paragraphs, ROW_KEY, "left")
        .join(runs, ROW_KEY, "left")
    )
    dedup_result = apply_struct_udf(
        documents.sparkSession,
        lambda batch: _remove_batch_passages(batch, config),
        f"text string, n_removed_words long, removed {_REMOVED_SPANS_TYPE}",
        text=col("row.text"),
        paragraphs=col("paragraphs"),
        runs=col("keys"),
    )
    deduped = select_without_inlining(annotated, ["row"], {"cut": dedup_result}).select(
        col("row").withField("text", col("cut.text")).alias("row"),
        "cut.n_removed_words",
        "cut.removed",
    )
    unchanged = rows.join(with_join_hint(candidate_ids), ROW_KEY, "anti")
    return deduped.union(
        unchanged.select("row", lit(0), array().cast(_REMOVED_SPANS_TYPE))
    )


def _keys_by_row(shared: SharedKeys, wanted: np.ndarray | None = None) -> Columns:
    """Group shared keys by row, optionally filtered by the boolean mask ``wanted``."""
    entries = np.argsort(shared.row)
    entries = entries if wanted is None else entries[wanted[entries]]
    rows, counts = np.unique(shared.row[entries], return_counts=True)
    return [
        *shared.rows.take(rows).columns,
        RaggedArray.of_lengths(shared.key[entries], counts).to_binary(),
    ]


def _find_duplicate_word_runs(
    candidates: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return rows with word windows that also occur in a lower-id document, along with those windows' hashes."""

    def hash_colliding_runs(batch: pa.RecordBatch) -> RaggedArray:
        texts = _TextBatch(batch["text"], config)
        collides = _isin_row_keys(
            texts.run_minhashes(), texts.run_starts.rows(), batch["keys"]
        )
        return RaggedArray(texts.run_hashes(), texts.run_starts.offsets).where(collides)

    def select_duplicates(shared: SharedKeys) -> Columns:
        return _keys_by_row(
            shared, shared.leader < shared.rows["doc_id"].to_numpy()[shared.row]
        )

    expected_keys = total_bytes(candidates, "text") // BYTES_PER_WORD
    runs = exchange_keys(
        candidates,
        hash_colliding_runs,
        expected_keys,
        select_duplicates,
        _KEYS_BY_ROW_SCHEMA,
        with_leaders=True,
    )
    return checkpoint_and_cleanup(runs).dropDuplicates(ROW_KEY)


def _find_duplicate_paragraphs(
    candidates: DataFrame, config: PassageDedupConfig, block_paragraphs: int
) -> DataFrame:
    """Return rows with paragraphs whose cluster includes a lower-id document, along with those paragraphs' indices."""

    def extract_colliding_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            texts = _TextBatch(batch["text"], config)
            rows = texts.paragraph_spans[0]
            bands = texts.paragraph_bands()
            collides = _isin_row_keys(
                bands.ravel(), np.repeat(rows, bands.shape[1]), batch["keys"]
            )
            selected = np.flatnonzero(collides.reshape(bands.shape).any(axis=1))
            ordinals = selected - np.searchsorted(rows, rows[selected])
            locations = (
                batch.select(ROW_KEY)
                .take(rows[selected])
                .append_column("paragraph", pa.array(ordinals))
            )
            yield [
                locations.to_struct_array(),
                texts.paragraph_shingles.take(selected).to_binary(),
            ]

    paragraphs = map_batches(
        candidates,
        extract_colliding_paragraphs,
        f"label {_PARAGRAPH_LOCATION_TYPE}, shingles binary",
    )
    clustered = cluster_sets(
        paragraphs, config.threshold, config.banding, block_paragraphs
    ).select("label.*", "cluster")
    canonical_docs = checkpoint_and_cleanup(
        clustered.groupBy("cluster").agg(F.min("doc_id").alias("keeper"))
    )
    duplicates = clustered.join(with_join_hint(canonical_docs), "cluster").where(
        col("doc_id") > col("keeper")
    )
    return duplicates.groupBy(*ROW_KEY).agg(
        collect_set("paragraph").alias("paragraphs")
    )


def _remove_batch_passages(
    batch: pa.RecordBatch, config: PassageDedupConfig
) -> Columns:
    """Remove the given paragraphs and word windows from each text."""
    texts = _TextBatch(batch["text"], config)
    ordinals = RaggedArray.of_lists(batch["paragraphs"])
    rows, first_words, counts = texts.paragraph_spans
    paragraphs = np.searchsorted(rows, ordinals.rows()) + ordinals.values
    runs = texts.run_starts.values[
        _isin_row_keys(texts.run_hashes(), texts.run_starts.rows(), batch["runs"])
    ]
    num_bounds = len(texts.words.starts) + 1
    start_counts = np.bincount(
        np.concatenate((first_words[paragraphs], runs)), minlength=num_bounds
    )
    end_counts = np.bincount(
        np.concatenate(((first_words + counts)[paragraphs], runs + config.min_words)),
        minlength=num_bounds,
    )
    is_removed = RaggedArray(
        np.cumsum(start_counts - end_counts)[:-1] > 0, texts.words.hashes.offsets
    )
    starts, ends = (
        RaggedArray(bounds, is_removed.offsets)
        for bounds in (texts.words.starts, texts.words.ends)
    )
    results = [
        _remove_words(
            texts.content[row].tobytes(),
            starts[row] - offset,
            ends[row] - offset,
            is_removed[row],
        )
        for row, offset in enumerate(texts.content.offsets[:-1])
    ]
    return [
        [text for text, _ in results],
        is_removed.sums(is_removed.values),
        [spans for _, spans in results],
    ]


def _remove_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> tuple[str, list]:
    """Return the remaining text and the removed spans as code point offsets.

    When a span lies between two words, the whitespace on the side with more newlines is kept.
    """
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for first, stop in (
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        start, end = starts[first], ends[stop - 1]
        prev_end = ends[first - 1] if first else start
        next_start = starts[stop] if stop < len(starts) else end
        if first and (
            next_start == end
            or text.count(b"\n", end, next_start) > text.count(b"\n", prev_end, start)
        ):
            start = prev_end
        else:
            end = next_start
        segments.append(text[byte_offset:start].decode())
        span_start = char_offset + len(segments[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode())
        spans.append((span_start, char_offset))
    return "".join(segments) + text[byte_offset:].decode(), spans


def _isin_row_keys(hashes: np.ndarray, rows: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Return a mask of the hashes that appear in their own row's keys."""
    row_keys = RaggedArray.of_binary(keys, HASH_DTYPE)
    value_set = pa.array(combine(row_keys.rows().view(HASH_DTYPE), row_keys.values))
    return pc.is_in(combine(rows.view(HASH_DTYPE), hashes), value_set).to_numpy(
        zero_copy_only=False
    )
