"""Find the LSH tables in which a vector shares a bucket with a candidate match, without shuffling the vectors.

Most vectors have no near duplicate, and shuffling them once per table would dominate the cost of a search. Buckets are
therefore prefiltered using sketches: the sign bits of 256 random projections. A sketch takes 32 bytes regardless of
dimension, and the Hamming distance between two sketches is proportional to the angle between their vectors. Sketches
are packed into one message per sender (map-side batch) and owner (reduce-side group).

Hot buckets skip the prefilter, so all their members pass. A sender that detects a hot bucket salts its key to spread
the members across owners, and sends one flagged entry to the original owner. This keeps a large cluster of near
duplicates from skewing a single task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from spendcast.llm.arrays import RaggedArray, gathered, run_offsets
from spendcast.llm.jobs import (
    Columns,
    map_batches,
    map_groups,
    checkpoint_and_cleanup,
    choose_bucket_count,
)
from spendcast.llm.shingles import HASH_DTYPE, combine

SKETCH_BYTES = 32
CROWDED_BUCKET = 2048
VECTORS_PER_SENDER = 1 << 15
ENTRIES_PER_OWNER = 1 << 19

_SKETCH_BITS = 8 * SKETCH_BYTES
# This many vectors in a batch may share a bucket by chance, however small the batch is relative to the dataset.
_RANDOM_COLLISION_FACTOR = 4
_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", HASH_DTYPE),
        ("id", "<i8"),
        ("table", "u1"),
        ("crowded", "?"),
        ("sketch", "u1", SKETCH_BYTES),
    ]
)

DescribeFn = Callable[[pa.RecordBatch], pa.RecordBatch]
"""Maps a batch of vectors to ``id``, ``buckets`` (one per hash table) and ``sketch`` columns."""


@dataclass(frozen=True)
class BucketPrefilter:
    """Treats two vectors as candidates if the Hamming distance between their sketches is at most ``most_differing``."""

    most_differing: int
    seed: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, seed: int) -> Self:
        """Return the strictest prefilter that achieves ``recall`` for pairs with cosine similarity ``threshold``."""
        p_mismatch = max(math.acos(threshold), 0.01) / math.pi
        pmf = (
            math.comb(_SKETCH_BITS, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (_SKETCH_BITS - k)
            for k in range(_SKETCH_BITS)
        )
        return cls(sum(cdf < recall for cdf in accumulate(pmf)), seed)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a bit-packed sketch for each row of ``vectors``."""
        return np.packbits(
            vectors @ _random_hyperplanes(self.seed, vectors.shape[1]) > 0, axis=1
        )

    def promising_tables(
        self, vectors: DataFrame, describe_fn: DescribeFn, num_tables: int
    ) -> DataFrame:
        """Return the ``id`` of each vector that passes in any hash table, with a ``tables`` bitmask of those tables."""
        num_vectors = vectors.count()
        num_owners = choose_bucket_count(
            vectors.sparkSession, num_vectors * num_tables, ENTRIES_PER_OWNER
        )

        def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in gathered(map(describe_fn, batches), VECTORS_PER_SENDER):
                yield _build_messages(
                    batch,
                    num_owners,
                    max(
                        CROWDED_BUCKET * batch.num_rows // num_vectors,
                        _RANDOM_COLLISION_FACTOR,
                    ),
                )

        messages = map_batches(vectors, emit_messages, "owner long, entries binary")
        candidates = map_groups(
            messages, "owner", self._passing, "id long, tables long"
        )
        return checkpoint_and_cleanup(
            candidates.groupBy("id").agg(bit_or("tables").alias("tables"))
        )

    def _passing(self, messages: pa.RecordBatch) -> Columns:
        entries = RaggedArray.of_binary(messages["entries"], _ENTRY_DTYPE).values
        entries = entries[np.argsort(entries["bucket"])]
        buckets = RaggedArray(entries["sketch"], run_offsets(entries["bucket"]))
        is_hot = (buckets.sums(entries["crowded"]) > 0) | (
            buckets.lengths > CROWDED_BUCKET
        )
        is_candidate = RaggedArray(np.repeat(is_hot, buckets.lengths), buckets.offsets)
        for bucket in np.flatnonzero(~is_hot & (buckets.lengths > 1)):
            is_candidate[bucket][:] = self._have_partner(buckets[bucket])
        return [
            entries["id"][is_candidate.values],
            1 << entries["table"][is_candidate.values].astype(np.int64),
        ]

    def _have_partner(self, sketches: np.ndarray) -> np.ndarray:
        signs = np.unpackbits(sketches, axis=1) * np.float32(2) - 1
        similarity = signs @ signs.T
        np.fill_diagonal(similarity, -_SKETCH_BITS)
        return similarity.max(axis=1) >= _SKETCH_BITS - 2 * self.most_differing


def _build_messages(
    batch: pa.RecordBatch, num_owners: int, hot_threshold: int
) -> Columns:
    """Build one entry per vector and table, packed by owner. Salt buckets with over ``hot_threshold`` entries in the batch."""
    buckets = RaggedArray.of_lists(batch["buckets"])
    order = np.argsort(buckets.values)
    bucket_keys = buckets.values[order].view(HASH_DTYPE)
    row_indices = buckets.rows()[order]
    members = RaggedArray(bucket_keys, run_offsets(bucket_keys))
    is_hot = np.repeat(members.lengths > hot_threshold, members.lengths)
    positions = members.places()
    entries = np.empty(len(bucket_keys), _ENTRY_DTYPE)
    entries["bucket"] = np.where(
        is_hot & (positions > 0),
        combine(bucket_keys, positions.view(HASH_DTYPE)),
        bucket_keys,
    )
    entries["id"], entries["table"] = (
        batch["id"].to_numpy()[row_indices],
        buckets.places()[order],
    )
    entries["crowded"] = is_hot
    entries["sketch"] = RaggedArray.of_binary(batch["sketch"]).values.reshape(
        -1, SKETCH_BYTES
    )[row_indices]
    owner_ids = ((entries["bucket"] >> 32) * np.uint64(num_owners)) >> 32
    order = np.argsort(owner_ids, kind="stable")
    messages = RaggedArray(entries[order], run_offsets(owner_ids[order]))
    return [owner_ids[order][messages.offsets[:-1]], messages.to_binary()]


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, length: int) -> np.ndarray:
    return np.random.default_rng([seed, length, _SKETCH_BITS]).standard_normal(
        (length, _SKETCH_BITS)
    )
