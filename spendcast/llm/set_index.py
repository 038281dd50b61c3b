"""Exact Jaccard similarity join within a single task, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017):

- Index-level skipping: each posting list is split into blocks of equal-sized sets, sorted by the token's position in
  the set. Once a position is too large to reach the required overlap, the rest of the block is skipped.
- Answer-level skipping: when a set is similar to one already probed, its overlaps are computed incrementally from that
  set's overlaps and the posting lists of the few tokens that differ, without probing or verification.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from spendcast.llm.arrays import RaggedArray, concat_ranges, run_offsets


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so boundary cases are compared with exact integer arithmetic."""
    return Fraction(threshold).limit_denominator(1_000_000)


def min_required_overlap(
    size: np.ndarray | int, other_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray:
    """Return the minimum intersection size for sets of these sizes to meet the threshold."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def min_candidate_size(size: np.ndarray | int, threshold: Fraction) -> np.ndarray:
    """Return the minimum size of a similar set, which is also a lower bound on the overlap."""
    return -(-size * threshold.numerator // threshold.denominator)


class InvertedSetIndex:
    """Inverted index over sets whose tokens are sorted in a global order, rarest first.

    ``sizes`` may exceed the lengths of ``sets``: tokens unique to one set are omitted and treated as sorting first.
    """

    def __init__(
        self, sets: RaggedArray, sizes: np.ndarray, threshold: Fraction
    ) -> None:
        vocabulary, tokens = np.unique(sets.values, return_inverse=True)
        self._sets = RaggedArray(tokens, sets.offsets)
        self._sizes = sizes
        self._threshold = threshold
        self._is_marked = np.zeros(len(vocabulary), bool)
        self._stride = int(sizes.max()) + 1

        set_ids = sets.rows()
        positions = sets.places() + (sizes - sets.lengths)[set_ids]
        token_size_keys = tokens * self._stride + sizes[set_ids]
        order = np.lexsort((positions, token_size_keys))
        self._lists = RaggedArray.of_rows(set_ids[order], tokens, len(vocabulary))
        self._blocks = RaggedArray(
            self._lists.values, run_offsets(token_size_keys[order])
        )
        self._block_keys = token_size_keys[order][self._blocks.offsets[:-1]]
        self._entry_keys = self._blocks.rows() * self._stride + positions[order]

    def join(
        self, probes: range, get_eligible_mask: Callable[[int], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return similar pairs between each set in ``probes`` and the sets ``get_eligible_mask`` selects for it."""
        pending = {
            probe: eligible
            for probe in probes
            if (eligible := get_eligible_mask(probe)).any()
        }
        matches: dict[int, np.ndarray] = {}
        while pending:
            probe, eligible = pending.popitem()
            candidates = self.candidates(probe)
            overlaps = self.overlaps(probe, candidates)
            similar = candidates[overlaps >= self._needed(probe, candidates)]
            matches[probe] = similar[eligible[similar]]
            if neighbors := [other for other in similar.tolist() if other in pending]:
                probe_overlaps = self._holder_counts(self._sets[probe])
                for neighbor in neighbors:
                    others = np.flatnonzero(pending.pop(neighbor))
                    neighbor_overlaps = self.derive_overlaps(
                        probe, probe_overlaps, neighbor
                    )[others]
                    matches[neighbor] = others[
                        neighbor_overlaps >= self._needed(neighbor, others)
                    ]
        counts = np.fromiter(map(len, matches.values()), np.int64)
        return np.repeat(np.fromiter(matches, np.int64), counts), np.concatenate(
            [counts[:0], *matches.values()]
        )

    def candidates(self, probe: int) -> np.ndarray:
        """Return the other sets that pass the prefix, position and length filters for ``probe``."""
        size = int(self._sizes[probe])
        tokens = self._sets[probe]
        threshold = self._threshold
        min_size = min_candidate_size(size, threshold)
        remaining = np.arange(len(tokens), min_size - 1, -1)
        max_sizes = (
            remaining
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - size
        )
        base_keys = tokens[: len(remaining)] * self._stride
        start_blocks = np.searchsorted(self._block_keys, base_keys + min_size)
        end_blocks = np.searchsorted(
            self._block_keys,
            base_keys + np.minimum(max_sizes, self._stride - 1),
            side="right",
        )
        blocks = concat_ranges(start_blocks, np.maximum(end_blocks - start_blocks, 0))
        sizes = self._block_keys[blocks] % self._stride
        max_positions = sizes - min_required_overlap(size, sizes, threshold)
        starts = self._blocks.offsets[blocks]
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + max_positions, side="right"
        )
        is_candidate = np.zeros(len(self._sets), bool)
        is_candidate[self._blocks.values[concat_ranges(starts, ends - starts)]] = True
        is_candidate[probe] = False
        return np.flatnonzero(is_candidate)

    def overlaps(self, probe: int, others: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of ``probe`` with each of ``others``."""
        other_sets = self._sets.take(others)
        return other_sets.sums(self._are_in(other_sets.values, probe))

    def derive_overlaps(
        self, probe: int, probe_overlaps: np.ndarray, neighbor: int
    ) -> np.ndarray:
        """Compute the overlap of ``neighbor`` with every set incrementally from the overlaps of ``probe``."""
        probe_tokens = self._sets[probe]
        neighbor_tokens = self._sets[neighbor]
        added = neighbor_tokens[~self._are_in(neighbor_tokens, probe)]
        removed = probe_tokens[~self._are_in(probe_tokens, neighbor)]
        return (
            probe_overlaps + self._holder_counts(added) - self._holder_counts(removed)
        )

    def _needed(self, probe: int, others: np.ndarray) -> np.ndarray:
        return min_required_overlap(
            self._sizes[probe], self._sizes[others], self._threshold
        )

    def _holder_counts(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self._lists.take(tokens).values, minlength=len(self._sets))

    def _are_in(self, tokens: np.ndarray, set_id: int) -> np.ndarray:
        self._is_marked[self._sets[set_id]] = True
        is_member = self._is_marked[tokens]
        self._is_marked[self._sets[set_id]] = False
        return is_member
