"""Ragged arrays for use within a task: a flat NumPy array plus offsets, with zero-copy Arrow conversion."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

_LARGE_OFFSET_TYPES = (pa.large_string(), pa.large_binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all columns are constant."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows spanning all of ``values``, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        return cls.of_lengths(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> Self:
        """Build ``num_rows`` rows from values and their row indices. Values must be sorted by row index."""
        return cls.of_lengths(values, np.bincount(row_indices, minlength=num_rows))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from Arrow lists of numbers; a null list becomes an empty row."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths
        )

    @classmethod
    def of_binary(
        cls, strings: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> Self:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``; a null becomes an empty row."""
        strings = strings.fill_null("") if strings.null_count else strings
        _, offsets, data_buffer = strings.buffers()
        width = 8 if strings.type in _LARGE_OFFSET_TYPES else 4
        offsets = np.frombuffer(
            offsets, f"i{width}", len(strings) + 1, width * strings.offset
        ).astype(np.int64)
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights``, one per value, by row."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def joined(self, offsets: np.ndarray) -> Self:
        """Merge the rows between each pair of consecutive ``offsets`` into a single row."""
        return type(self)(self.values, self.offsets[offsets])

    def followed_by(self, other: Self) -> Self:
        offsets = np.concatenate((self.offsets, other.offsets[1:] + self.offsets[-1]))
        return type(self)(np.concatenate((self.values, other.values)), offsets)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data_buffer]
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_size: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches so ``column`` has at most ``max_size`` bytes or list elements; an oversized row gets its own batch.

    Intermediate arrays are many times larger than the text, so this limit, not the session's batch size, bounds task memory.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_size, side="right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def gathered(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce consecutive batches into batches of at least ``min_rows`` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)
