"""Golomb coding of sorted hashes.

The deltas between ``n`` sorted random numbers below ``u`` are geometrically distributed, so a Golomb code takes about
``log2(u / n) + 1.5`` bits per value. The divisor is a power of two (Golomb-Rice coding). All remainders are stored
before all unary quotients, so both parts can be encoded and decoded with vectorized operations.
"""

import math
import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode_sorted(values: np.ndarray) -> bytes:
    """Golomb-encode non-negative 64-bit integers sorted in ascending order."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    bit_width = (
        int(deltas.mean() * math.log(2) / math.sqrt(2)).bit_length()
        if len(deltas)
        else 0
    )
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=bit_width,
        bitorder="little",
    )
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    return (
        _HEADER.pack(len(deltas), bit_width)
        + np.packbits(np.concatenate((remainders.ravel(), quotients))).tobytes()
    )


def decode_sorted(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode_sorted` back to the original integers."""
    count, bit_width = _HEADER.unpack_from(encoded)
    stream = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = np.zeros((count, 8), np.uint8)
    remainders[:, : -(-bit_width // 8)] = np.packbits(
        stream[: count * bit_width].reshape(count, bit_width), axis=1, bitorder="little"
    )
    quotients = np.diff(np.flatnonzero(stream[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders.ravel().view("<i8"))
