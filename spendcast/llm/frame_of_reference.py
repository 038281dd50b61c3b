"""Patched frame-of-reference (PFOR) coding of unsigned 32-bit integers, in independently decodable blocks of 128.

A block stores each value minus the block's minimum, bit-packed at a width that fits a chosen percentile of them.
Values that need more bits keep their low bits in place and store the rest in an exception list. Little-endian layout::

    minimum: u32 | width: u8 | exceptions: u8 | bytes per exception: u8
    128 values of ``width`` bits | the position of each exception: u8 | the high bits of each exception
"""

import math

import numpy as np

from spendcast.llm.arrays import RaggedArray, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_VALUE_DTYPE = np.dtype("<u4")
_LANES = 32


def encode_blocks(values: np.ndarray, percentile: float = 90) -> RaggedArray:
    """Encode values as one row of bytes per block, with offsets marking the block starts. The last block is padded."""
    padded = np.concatenate(
        (values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)), dtype=_VALUE_DTYPE
    ).reshape(-1, BLOCK_SIZE)
    sorted_values = np.sort(padded, axis=1)
    header = np.zeros(len(padded), _HEADER_DTYPE)
    header["minimum"] = minimum = sorted_values[:, 0]
    header["width"] = widths = _bit_length(
        sorted_values[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1] - minimum
    )
    header["exception_bytes"] = -(
        -(_bit_length(sorted_values[:, -1] - minimum) - widths) // 8
    )
    padded -= minimum[:, None]
    low_mask = ((1 << widths) - 1).astype(_VALUE_DTYPE)[:, None]
    exception_blocks, exception_positions = np.divmod(
        np.flatnonzero(padded > low_mask), BLOCK_SIZE
    )
    high_bits = padded[exception_blocks, exception_positions] >> widths[
        exception_blocks
    ].astype(_VALUE_DTYPE)
    header["exceptions"] = np.bincount(exception_blocks, minlength=len(padded))
    padded &= low_mask

    sizes = (
        _HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * widths
        + header["exceptions"] * (1 + header["exception_bytes"].astype(int))
    )
    blocks = RaggedArray.of_lengths(np.empty(sizes.sum(), np.uint8), sizes)
    buffer = blocks.values
    starts = blocks.offsets[:-1]
    _sliding_windows(buffer, _HEADER_DTYPE.itemsize)[starts] = header.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for bit_width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == bit_width
        _sliding_windows(buffer, BLOCK_SIZE // 8 * bit_width)[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ] = _pack_bits(padded[has_width], bit_width)
    position_offsets, high_byte_offsets, is_stored = _exception_layout(header, starts)
    buffer[position_offsets] = exception_positions
    buffer[high_byte_offsets] = high_bits.view(np.uint8).reshape(-1, 4)[is_stored]
    return blocks


def decode_blocks(blocks: RaggedArray) -> np.ndarray:
    """Decode whole blocks into a flat array of values, including any padding."""
    buffer = blocks.values
    starts = blocks.offsets[:-1]
    header = (
        _sliding_windows(buffer, _HEADER_DTYPE.itemsize)[starts]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    widths = header["width"]
    values = np.zeros((len(blocks), BLOCK_SIZE), _VALUE_DTYPE)
    for bit_width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == bit_width
        values[has_width] = _unpack_bits(
            _sliding_windows(buffer, BLOCK_SIZE // 8 * bit_width)[
                starts[has_width] + _HEADER_DTYPE.itemsize
            ],
            bit_width,
        )
    position_offsets, high_byte_offsets, is_stored = _exception_layout(header, starts)
    high_bytes = np.zeros(is_stored.shape, np.uint8)
    high_bytes[is_stored] = buffer[high_byte_offsets]
    exception_blocks = np.repeat(np.arange(len(blocks)), header["exceptions"])
    values[exception_blocks, buffer[position_offsets]] |= (
        high_bytes.ravel().view(_VALUE_DTYPE) << widths[exception_blocks]
    )
    values += header["minimum"][:, None]
    return values.ravel()


def _exception_layout(
    header: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offsets of the exceptions' positions and high bytes, and a mask of each exception's stored bytes."""
    widths, counts, sizes = (
        header[name].astype(int) for name in ("width", "exceptions", "exception_bytes")
    )
    list_starts = starts + _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * widths
    return (
        concat_ranges(list_starts, counts),
        concat_ranges(list_starts + counts, counts * sizes),
        np.arange(4) < np.repeat(sizes, counts)[:, None],
    )


def _pack_bits(blocks: np.ndarray, bit_width: int) -> np.ndarray:
    """Bit-pack blocks. A group of 32 values fills exactly ``bit_width`` words, so packing is vectorized across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _LANES).T)
    words = np.zeros((bit_width, lanes.shape[1]), _VALUE_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bit_width, 32)
        words[word_index] |= lane << shift
        if shift + bit_width > 32:
            words[word_index + 1] |= lane >> (32 - shift)
    return words.T.ravel().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, bit_width: int) -> np.ndarray:
    words = np.ascontiguousarray(
        packed.ravel().view(_VALUE_DTYPE).reshape(-1, bit_width).T
    )
    lanes = np.empty((_LANES, words.shape[1]), _VALUE_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bit_width, 32)
        lane[:] = words[word_index] >> shift
        if shift + bit_width > 32:
            lane |= words[word_index + 1] << (32 - shift)
    lanes &= (1 << bit_width) - 1
    return lanes.T.reshape(-1, BLOCK_SIZE)


def _sliding_windows(buffer: np.ndarray, size: int) -> np.ndarray:
    """Return a strided view whose row ``i`` is ``buffer[i : i + size]``."""
    return np.lib.stride_tricks.as_strided(
        buffer, (max(len(buffer) - size + 1, 0), size), (1, 1)
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
