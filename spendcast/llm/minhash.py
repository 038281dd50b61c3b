"""Cluster sets with MinHash LSH, banding the signatures so that similar sets collide with a chosen probability."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from spendcast.llm.arrays import RaggedArray
from spendcast.llm.jobs import checkpoint_and_cleanup
from spendcast.llm.key_exchange import exchange_keys, total_bytes
from spendcast.llm.linking import (
    Edges,
    Tile,
    build_equivalence_classes,
    connect_groups,
    assign_components,
)
from spendcast.llm.set_index import as_fraction, min_required_overlap
from spendcast.llm.shared_sets import (
    SHARED_SET_SCHEMA,
    block_load,
    group_by_leaders,
    is_self_linked,
    sets_of,
    shared_set_columns,
)
from spendcast.llm.shingles import HASH_DTYPE, combine

_VALUES_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class Banding:
    """An LSH banding scheme with ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int
    seed: int = 42

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 80) -> Self:
        """Choose the most rows per band that achieve ``recall`` at ``threshold``, to minimize false positives."""

        def build_banding(rows: int) -> Self:
            miss_probability = max(1 - threshold**rows, math.ulp(0))
            return cls(
                math.ceil(math.log1p(-recall) / math.log(miss_probability)), rows
            )

        best = build_banding(1)
        while (
            candidate := build_banding(best.rows + 1)
        ).bands * candidate.rows <= max_hashes:
            best = candidate
        return best

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: RaggedArray) -> np.ndarray:
        """Return a matrix with one key per band for each set of hashes. All sets must be non-empty."""
        values = (sets.values >> 32).astype(np.uint32)
        starts = sets.offsets[:-1]
        chunk_size = max(_VALUES_PER_CHUNK // max(len(values), 1), 1)
        multiplier_chunks = np.split(
            self._multipliers, range(chunk_size, len(self._multipliers), chunk_size)
        )
        signatures = np.concatenate(
            [
                np.minimum.reduceat(chunk * values, starts, axis=1)
                for chunk in multiplier_chunks
            ]
        )
        band_ids = np.repeat(
            np.arange(1, self.bands + 1, dtype=HASH_DTYPE)[:, None], len(sets), axis=1
        )
        return reduce(
            combine, signatures.reshape(self.rows, self.bands, len(sets)), band_ids
        ).T

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One random multiplier per hash function. Each is odd, so multiplying by it permutes the 32-bit hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(self.rows * self.bands, 1), dtype=np.uint32
            )
            | 1
        )


def cluster_sets(
    sets: DataFrame, threshold: float, banding: Banding, block_sets: int
) -> DataFrame:
    """Return the ``label`` and ``cluster`` id of each row whose ``shingles`` have a verified match in another row.

    Shingles unique to one set are excluded from the signatures. This can only increase the collision probability of
    similar sets, and it allows any number of sets that differ only in such shingles to be verified once.
    """
    min_similarity = as_fraction(threshold)
    label_type = sets.schema["label"].dataType.simpleString()
    sets_with_ids = checkpoint_and_cleanup(
        sets.select(monotonically_increasing_id().alias("id"), "label", "shingles")
    )
    shared_sets = exchange_keys(
        sets_with_ids,
        sets_of,
        total_bytes(sets_with_ids, "shingles") // HASH_DTYPE.itemsize,
        lambda shared: [
            *shared.rows.columns,
            *shared_set_columns(shared, min_similarity),
        ],
        f"id long, label {label_type}, {SHARED_SET_SCHEMA}",
    )
    candidates = checkpoint_and_cleanup(shared_sets.where(col("digest").isNotNull()))
    classes = build_equivalence_classes(candidates, "size", "shingles")
    members = group_by_leaders(
        classes,
        lambda batch: _compute_band_keys(batch, banding),
        classes.count() * banding.bands,
    )
    matches = connect_groups(
        members,
        block_load(block_sets),
        lambda tile: _verify_candidates(tile, min_similarity, banding),
    )
    components = assign_components(
        candidates.select("id", "label", "digest"),
        classes,
        matches,
        is_self_linked(min_similarity),
    )
    return checkpoint_and_cleanup(
        components.where(col("n_links") > 0).select(
            "label", col("component_id").alias("cluster")
        )
    )


def _compute_band_keys(classes: pa.RecordBatch, banding: Banding) -> RaggedArray:
    return RaggedArray.of_lengths(
        banding.keys(sets_of(classes)).ravel(), np.full(classes.num_rows, banding.bands)
    )


def _verify_candidates(tile: Tile, threshold: Fraction, banding: Banding) -> Edges:
    """Verify colliding sets against the threshold and return enough edges to preserve the connected components.

    Each set is checked against its candidates in growing chunks, skipping those already in its component.
    """
    sets = sets_of(tile.rows)
    sizes = tile.rows["size"].to_numpy()
    band_keys = banding.keys(sets)
    roots = np.arange(len(sets))
    for probe in range(max(tile.boundary, 1), len(sets)):
        candidates = np.flatnonzero(
            (band_keys[: tile.partner_count(probe)] == band_keys[probe]).any(axis=1)
        )
        probe_set, chunk_size = np.sort(sets[probe]), 4
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_size = chunk_size * 4
            candidate_sets = sets.take(chunk)
            overlaps = candidate_sets.sums(
                probe_set.take(
                    np.searchsorted(probe_set, candidate_sets.values), mode="clip"
                )
                == candidate_sets.values
            )
            should_merge = np.zeros(len(roots), bool)
            should_merge[
                roots[
                    chunk[
                        overlaps
                        >= min_required_overlap(sizes[probe], sizes[chunk], threshold)
                    ]
                ]
            ] = True
            roots[should_merge[roots]] = roots[probe]
    linked_rows = np.flatnonzero(roots != np.arange(len(roots)))
    return linked_rows, roots[linked_rows]
