"""64-bit hashing of words and shingles. Text is split on ASCII whitespace, and only A-Z are lowercased."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spendcast.llm.arrays import RaggedArray, concat_ranges

HASH_DTYPE = np.dtype("<u8")
# Rough estimate, including the trailing space; used only to choose the number of tasks.
BYTES_PER_WORD = 6

# The odd multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for each text, with each word's start and end byte offsets in the concatenated texts."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    content = RaggedArray.of_binary(pc.ascii_lower(texts))
    in_word = (content.values != ord(" ")) & (
        content.values - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[content.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = (
        RaggedArray.of_lengths(content.values[in_word], ends - starts)
        .to_binary()
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        HASH_DTYPE,
    )
    return HashedWords(
        RaggedArray(
            hashes[encoded.indices.to_numpy()], np.searchsorted(starts, content.offsets)
        ),
        starts,
        ends,
    )


def build_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Return the hashes of each row's ``size``-word shingles in order, including duplicates.

    A row with fewer than ``size`` words yields one shingle; an empty row yields none.
    """
    lengths = words.lengths
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    padding = np.where(counts > 0, np.maximum(size - lengths, 0), 0)
    padded = RaggedArray.of_lengths(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        lengths + padding,
    )
    return RaggedArray.of_lengths(
        window_hashes(padded.values, size)[concat_ranges(padded.offsets[:-1], counts)],
        counts,
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` values."""
    return reduce_windows(hashes, size, combine)


def reduce_windows(
    values: np.ndarray, size: int, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Reduce every sliding window of ``size`` values in ``log2(size)`` steps by merging smaller windows, which may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = merge(values[:-step], values[step:])
        width += step
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    mixed = first * _STEP
    mixed += second
    mixed ^= mixed >> 30
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed
