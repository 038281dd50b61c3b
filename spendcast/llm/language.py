"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters use the same hash functions and are stored
transposed, with one bit per language in every slot, so the bitwise AND of an n-gram's slots is the mask of all
languages that contain it. Counting the set bits per language over a text and correcting for each filter's false
positive rate gives the fraction of the text's n-grams found in each language. The highest-scoring language is predicted.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import lengths_to_offsets, slice_batches
from spendcast.llm.jobs import (
    Columns,
    map_batches,
    map_groups,
    checkpoint_and_cleanup,
    apply_struct_udf,
)
from spendcast.llm.rows import text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Arbitrary odd multipliers: one to combine characters into an n-gram hash, and one per Bloom filter hash function.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_SLOTS_PER_NGRAM = 8
_CHARS_PER_CHUNK = 1 << 17
_MAX_BUFFERED_COUNTS = 1 << 22
_MASK_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters: bit ``b`` of ``masks[p, slot]`` is that slot in the filter of language ``8 * p + b``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and score: its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.masks), 8))
        for rows, hashes in _iter_ngram_hashes(texts, self.orders):
            first_row = rows[0]
            num_rows = rows[-1] - rows[0] + 1
            slots, bin_offsets = (
                _bloom_filter_slots(hashes, self.masks.shape[1]),
                (rows - first_row) << 8,
            )
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=num_rows << 8
                ).reshape(num_rows, 256)
                hits[first_row : first_row + num_rows, plane] += (
                    mask_counts @ _MASK_TO_BITS
                )
            ngram_counts[first_row : first_row + num_rows] += mask_counts.sum(axis=1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        scores = (
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)
        ).clip(0, 1)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(ngram_counts > 0, predictions, UNDETERMINED), scores.max(axis=1)


def fit_language_model(
    labelled: DataFrame,
    orders: Sequence[int] = (1, 3, 5),
    min_share: float = 1e-5,
    max_ratio: float = 4,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping null ``lang`` values. Rows are not deduplicated.

    An n-gram is characteristic of a language if its relative frequency there is at least ``min_share`` and no other
    language uses it more than ``max_ratio`` times as often. This filters out quoted foreign text and label noise, and
    bounds the model size to ``1 / min_share`` n-grams for each of at most ``MAX_LANGUAGES`` languages. If the labelled
    text contains no letters, the model has no languages.
    """
    orders, num_slots = tuple(orders), 1 << math.ceil(
        math.log2(_SLOTS_PER_NGRAM / min_share)
    )
    examples = labelled.select(
        col("lang").cast("string").alias("lang"), text_or_empty("text").alias("text")
    )
    partial_counts = map_batches(
        examples.where(col("lang").isNotNull()),
        lambda batches: _count_ngrams(batches, orders),
        "lang string, gram long, count long",
    )
    counts = checkpoint_and_cleanup(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    top_languages = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(top_languages) > MAX_LANGUAGES:
        raise InvalidRequestError(f"lang has more than {MAX_LANGUAGES} values")

    def build_bloom_filter(ngrams: pa.RecordBatch) -> Columns:
        is_set = np.zeros(num_slots, bool)
        is_set[
            np.concatenate(
                _bloom_filter_slots(
                    ngrams["gram"].to_numpy().astype(np.uint32), num_slots
                )
            )
        ] = True
        return [ngrams["lang"][:1], [np.packbits(is_set).tobytes()]]

    frequency = col("count") / col("total")
    characteristic_ngrams = (
        counts.join(broadcast(totals), "lang")
        .where(frequency >= min_share)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(frequency * max_ratio >= col("highest"))
        .select("lang", "gram")
    )
    bloom_filters = dict(
        map_groups(
            characteristic_ngrams,
            "lang",
            build_bloom_filter,
            "lang string, slots binary",
        ).collect()
    )
    masks = np.zeros((math.ceil(len(top_languages) / 8), num_slots), np.uint8)
    false_positive_rates = np.zeros(len(top_languages))
    for index, (language, _) in enumerate(top_languages):
        is_set = np.unpackbits(
            np.frombuffer(bloom_filters.get(language, bytes(num_slots // 8)), np.uint8)
        )
        masks[index // 8] |= is_set << index % 8
        false_positive_rates[index] = is_set.mean() ** len(_PROBE_MULTIPLIERS)
    return LanguageModel(
        tuple(language for language, _ in top_languages),
        orders,
        masks,
        false_positive_rates,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language with the most training text. Rows are scored independently, without a shuffle:
    null ids and duplicate rows pass through, and empty input gives an empty result. Other columns are ignored,
    regardless of their names.
    """
    predictions = documents.select(
        "doc_id", _prediction(documents.sparkSession, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If the model has none, every text with a letter is kept.
    """
    if not model.languages:
        return documents.where(text_or_empty("text").rlike(r"\p{L}"))
    predictions = documents.select(
        struct("*").alias("row"),
        _prediction(documents.sparkSession, model).alias("found"),
    )
    is_target_language = col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(
        is_target_language & (col("found.score") >= min_score)
    ).select("row.*")


def _prediction(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return apply_struct_udf(
        spark,
        lambda batch: broadcast_model.value.predict(batch["text"]),
        schema,
        text=text_or_empty("text"),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[Columns]:
    """Yield partial n-gram counts per language, pre-aggregated within the task using a bounded buffer."""

    def aggregate_counts(tables: list[pa.Table]) -> Iterator[Columns]:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (batch.columns for batch in totals.to_batches())

    buffer: list[pa.Table] = []
    for batch in slice_batches(batches, "text"):
        for language in batch["lang"].unique():
            hashes = [
                chunk
                for _, chunk in _iter_ngram_hashes(
                    batch["text"].filter(pc.equal(batch["lang"], language)), orders
                )
            ]
            if hashes:
                ngrams, counts = np.unique(np.concatenate(hashes), return_counts=True)
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )
                )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of the character n-grams in the texts' words, in chunks of bounded size.

    Letters are lowercased and all other characters are treated as separators. An n-gram contains at least one letter
    and may have separators only at its ends.
    """
    strings = texts.to_pylist()
    max_order = max(orders)
    code_points = np.frombuffer(
        " ".join(["", *strings, " " * max_order]).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
    for start in range(0, offsets[-1], _CHARS_PER_CHUNK):
        chunk_size = min(_CHARS_PER_CHUNK, offsets[-1] - start)
        rows = np.repeat(
            np.arange(len(strings), dtype=np.int32),
            np.diff(offsets.clip(start, start + chunk_size)),
        )
        letters = _lowercase_letter_table().take(
            code_points[start : start + chunk_size + max_order]
        )
        is_letter = letters != 0
        hashes = np.ones(chunk_size, np.uint32)
        is_within_word = np.ones(chunk_size, bool)
        for order in range(1, max_order + 1):
            hashes = (hashes + letters[order - 1 :][:chunk_size]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if order > 2:
                is_within_word &= is_letter[order - 2 :][:chunk_size]
            if order in orders:
                positions = np.flatnonzero(
                    is_within_word
                    if order > 2
                    else is_letter[:chunk_size] | is_letter[order - 1 :][:chunk_size]
                )
                if len(positions):
                    yield rows.take(positions), hashes.take(positions)


def _bloom_filter_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    return [
        (hashes * multiplier) >> (33 - num_slots.bit_length())
        for multiplier in _PROBE_MULTIPLIERS
    ]


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its lowercase form, or to 0 if it is not a letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )
