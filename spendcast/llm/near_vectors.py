"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, cosine similarity ``c`` corresponds to distance ``sqrt(2 - 2c)``. Each hash function projects a unit
vector onto a Gaussian direction, adds a random offset and floors the result to a cell, so nearby vectors usually
collide. Each hash table combines several hashes into a bucket key, and multiple tables raise recall. Candidate pairs
are verified by exact cosine similarity and counted only in the first table where they collide. A vector is shuffled
only to buckets where it may have a match (see :mod:`spendcast.llm.bucket_screen`).
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, getbit, lit, posexplode

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray, slice_batches
from spendcast.llm.bucket_screen import SKETCH_BYTES, BucketPrefilter
from spendcast.llm.jobs import (
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    apply_struct_udf,
)
from spendcast.llm.linking import (
    Edges,
    Tile,
    build_equivalence_classes,
    link_groups,
    assign_components,
)
from spendcast.llm.picking import semi_join
from spendcast.llm.shingles import HASH_DTYPE, combine

VECTORS_PER_BLOCK = 1024
# Target number of unrelated vectors per bucket: comparing them costs about as much as one more hash table.
VECTORS_PER_BUCKET = 256
# Limits peak disk usage: each hash table shuffles every sketch once, and in the worst case every vector.
TABLES_PER_PASS = 16

_MIN_HASHES = 4
# Fraction of the false-negative budget allocated to the prefilter; the hash tables get the rest.
_PREFILTER_MISS_FRACTION = 0.1
_CELL_WIDTH_IN_DISTANCES = 4
# Quantizing makes projections sums of exactly representable products, so hashing is deterministic across tasks.
_QUANTIZATION_STEP = 2.0**-20
_FLOAT32_EPSILON = 2.0**-23


@dataclass(frozen=True)
class PStableLsh:
    """LSH scheme with ``tables`` hash tables, each combining ``hashes`` hash functions with cell size ``width``."""

    hashes: int
    tables: int
    width: float
    seed: int

    @classmethod
    def tuned(cls, count: int, threshold: float, recall: float, seed: int) -> Self:
        """Choose enough hashes to keep buckets small and enough tables to reach ``recall`` at ``threshold``."""
        distance = max(math.sqrt(2 - 2 * threshold), 0.01)
        width = _CELL_WIDTH_IN_DISTANCES * distance
        p_unrelated, p_near = (
            collision_probability(dist, width) for dist in (math.sqrt(2), distance)
        )
        num_hashes = max(
            math.ceil(math.log(VECTORS_PER_BUCKET / max(count, 1), p_unrelated)),
            _MIN_HASHES,
        )
        return cls(
            num_hashes,
            math.ceil(math.log1p(-recall) / math.log1p(-(p_near**num_hashes))),
            width,
            seed,
        )

    def buckets(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the bucket key for each row of ``vectors`` in each of ``tables``."""
        directions, offsets = (
            part[tables.start : tables.stop]
            for part in _random_projections(self, vectors.shape[1])
        )
        normalized = _quantize(
            vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
        )
        projected = (normalized @ directions.reshape(-1, vectors.shape[1]).T).reshape(
            len(vectors), *offsets.shape
        )
        cells = (
            np.floor((projected + offsets) / self.width)
            .astype(np.int64)
            .view(HASH_DTYPE)
        )
        salts = np.tile(
            np.array(tables, HASH_DTYPE) << 32 | vectors.shape[1], (len(vectors), 1)
        )
        return reduce(combine, np.moveaxis(cells, 2, 0), salts).view(np.int64)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under a single hash function."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 42,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    A pair whose double-precision cosine similarity equals ``threshold`` is linked with probability ``recall``,
    regardless of input size. Recall is higher for more similar pairs. Identical vectors are always linked, and pairs
    below the threshold never are.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked. Rows with a null id
    are not linked either and are kept with a null component. Only vectors of the same dimension are compared. Duplicate
    rows link to each other, and rows with the same id share a component. Empty input returns an empty result.
    ``block_vectors`` limits how many vectors a task compares at once and does not affect the result. Other columns are
    ignored, regardless of name.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise InvalidRequestError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    dtype = (
        np.float32
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else np.float64
    )
    vectors = checkpoint_and_cleanup(
        map_batches(
            rows,
            partial(_scale_and_digest, dtype),
            "id long, digest binary, vector binary",
        )
    )
    classes = build_equivalence_classes(vectors, "vector")
    prefilter_miss_rate = _PREFILTER_MISS_FRACTION * (1 - recall)
    prefilter = BucketPrefilter.tuned(threshold, 1 - prefilter_miss_rate, seed)
    lsh = PStableLsh.tuned(
        classes.count(), threshold, recall + prefilter_miss_rate, seed
    )
    passes = [
        range(lsh.tables)[start : start + TABLES_PER_PASS]
        for start in range(0, lsh.tables, TABLES_PER_PASS)
    ]
    pass_links = (
        _LshSearchPass(lsh, prefilter, tables, threshold, dtype).run(
            classes, block_vectors
        )
        for tables in passes
    )
    links = reduce(DataFrame.union, pass_links)
    components = assign_components(
        vectors.select("id", "digest"), classes, links, lit(True)
    )
    is_kept = col("id").eqNullSafe(col("component_id"))
    return components.select(
        col("id").alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
    )


def _scale_and_digest(
    component: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Rescale and hash each vector. Invalid vectors get a null digest.

    Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    """
    for batch in slice_batches(batches, "embedding"):
        vectors = RaggedArray.of_lists(batch["embedding"])
        max_abs = np.zeros(len(vectors))
        np.maximum.at(
            max_abs,
            vectors.rows(),
            np.where(np.isnan(vectors.values), np.inf, np.abs(vectors.values)),
        )
        exponents = np.frexp(max_abs)[1][vectors.rows()]
        scaled = RaggedArray(
            np.ldexp(vectors.values, -exponents).astype(component), vectors.offsets
        )
        is_valid = (0 < max_abs) & (max_abs < np.inf)
        digests = [
            hashlib.blake2b(scaled[row], digest_size=16).digest()
            for row in range(len(scaled))
        ]
        yield [batch["vec_id"], pa.array(digests, mask=~is_valid), scaled.to_binary()]


@dataclass(frozen=True)
class _LshSearchPass:
    """Links pairs whose first collision is in one of ``tables``. Vectors are shuffled in their input precision."""

    hashing: PStableLsh
    screen: BucketPrefilter
    tables: range
    threshold: float
    component: type

    def run(self, classes: DataFrame, block_vectors: int) -> DataFrame:
        table_masks = self.screen.promising_tables(
            classes.select("id", "vector"), self._describe, len(self.tables)
        )
        candidates = checkpoint_and_cleanup(
            semi_join(classes, table_masks.select("id"), 16).join(
                table_masks.hint("merge"), "id"
            )
        )
        hashed = apply_struct_udf(
            classes.sparkSession,
            self._bucket,
            "buckets array<long>",
            vector=col("vector"),
        )
        members = candidates.select(
            "*", posexplode(hashed["buckets"]).alias("table", "group")
        )
        members = members.where(getbit("tables", "table") == 1).drop("tables")
        return link_groups(members, lit(1 / block_vectors), self._link)

    def _describe(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sketches = np.empty((batch.num_rows, SKETCH_BYTES), np.uint8)
        for rows, vectors in self._by_length(batch):
            sketches[rows] = self.screen.sketches(vectors)
        columns = [
            batch["id"],
            *self._bucket(batch),
            RaggedArray.of_matrix(sketches).to_binary(),
        ]
        return pa.record_batch(columns, ["id", "buckets", "sketch"])

    def _bucket(self, batch: pa.RecordBatch) -> Columns:
        buckets = np.empty((batch.num_rows, len(self.tables)), np.int64)
        for rows, vectors in self._by_length(batch):
            buckets[rows] = self.hashing.buckets(vectors, self.tables)
        return [RaggedArray.of_matrix(buckets).to_lists()]

    def _link(self, tile: Tile) -> Edges:
        pairs = [np.zeros((2, 0), np.int64)]
        for rows, vectors in self._by_length(tile.rows):
            is_probe = rows >= tile.boundary
            is_candidate = rows < (tile.boundary or tile.rows.num_rows)
            left, right = _find_similar_pairs(
                vectors,
                np.flatnonzero(is_probe),
                np.flatnonzero(is_candidate),
                self.threshold,
            )
            if len(left):
                earlier_tables = range(self.tables[tile.rows["table"][0].as_py()])
                pairs.append(
                    rows[
                        _filter_non_colliding_pairs(
                            vectors, left, right, self.hashing, earlier_tables
                        )
                    ]
                )
        return tuple(np.concatenate(pairs, axis=1))

    def _by_length(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group vectors by dimension, yielding each group's row indices and float64 matrix."""
        vectors = RaggedArray.of_binary(batch["vector"], self.component)
        lengths = vectors.lengths
        for length in set(lengths.tolist()):
            rows = np.flatnonzero(lengths == length)
            group = vectors if len(rows) == len(vectors) else vectors.take(rows)
            yield rows, group.values.astype(np.float64).reshape(-1, length)


def _find_similar_pairs(
    vectors: np.ndarray, probes: np.ndarray, candidates: np.ndarray, threshold: float
) -> Edges:
    """Pair each probe with the lower-indexed candidates whose cosine similarity is at least ``threshold``.

    A float32 pass with a rounding-error margin prunes most rows before the exact comparison.
    """
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    normalized = (vectors / np.sqrt(sq_norms)[:, None]).astype(np.float32)
    may_match = (
        normalized[probes] @ normalized[candidates].T
        >= threshold - (vectors.shape[1] + 4) * _FLOAT32_EPSILON
    )
    may_match &= probes[:, None] > candidates
    probes = probes[may_match.any(axis=1)]
    candidates = candidates[may_match.any(axis=0)]
    if not len(probes):
        return probes, candidates
    cosines = (
        vectors[probes]
        @ vectors[candidates].T
        / np.sqrt(np.outer(sq_norms[probes], sq_norms[candidates]))
    )
    left, right = np.nonzero((cosines >= threshold) & (probes[:, None] > candidates))
    return probes[left], candidates[right]


def _filter_non_colliding_pairs(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    hashing: PStableLsh,
    tables: range,
) -> np.ndarray:
    """Return the pairs that do not collide in any of ``tables``, as a ``(2, n)`` index array."""
    paired_rows = np.flatnonzero(np.bincount(np.concatenate((left, right))))
    buckets = np.zeros((len(tables), len(vectors)), np.int64)
    buckets[:, paired_rows] = hashing.buckets(vectors[paired_rows], tables).T
    for bucket in buckets:
        no_collision = bucket[left] != bucket[right]
        left = left[no_collision]
        right = right[no_collision]
        if not len(left):
            break
    return np.stack((left, right))


@lru_cache(maxsize=4)
def _random_projections(
    hashing: PStableLsh, length: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([hashing.seed, length])
    shape = (hashing.tables, hashing.hashes)
    return _quantize(rng.standard_normal((*shape, length))), rng.uniform(
        0, hashing.width, shape
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
