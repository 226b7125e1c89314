"""Golomb-Rice coding of sorted hashes (Golomb coding with a power-of-two divisor).

Deltas between sorted uniform values are approximately geometrically distributed, so this encoding is nearly optimal:
each value takes about log2(mean delta) + 1.5 bits. All remainders are stored before the unary quotients so that both
encoding and decoding can be vectorized.
"""

import math
import struct

import numpy as np

# Header fields: value count and remainder bit width.
_HEADER = struct.Struct("<IB")


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers, which must be sorted in ascending order."""
    deltas = np.diff(sorted_values, prepend=0)
    bit_width = (
        round(math.log2(max(deltas.mean() * math.log(2), 1))) if len(deltas) else 0
    )
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :bit_width]
    quotient_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(quotient_ends.max(initial=0), np.uint8)
    quotients[quotient_ends - 1] = 1
    return (
        _HEADER.pack(len(deltas), bit_width)
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into sorted integers."""
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8)[_HEADER.size :])
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
