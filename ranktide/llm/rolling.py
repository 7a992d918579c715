"""Vectorized rolling hashes and sliding-window minima.

Both are computed by doubling: each window's value is derived from the values of its two halves.
This takes a logarithmic number of array operations instead of a per-byte loop.
"""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh64_intdigest

# A fixed pseudorandom code for each byte value.
_BYTE_CODES = np.array(
    [xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)

GEAR_BITS = 16

_GEAR = _BYTE_CODES.astype(np.uint16)


def gear_hashes(data: bytes) -> np.ndarray:
    """Return the Gear hash at each byte, ``(hash << 1) + gear[byte]``, over a 16-byte window."""
    hashes = _GEAR.take(np.frombuffer(data, np.uint8))
    for step in _doubling_steps(GEAR_BITS):
        hashes[step:] += hashes[:-step] << step
    return hashes


def substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Return a signed 64-bit hash of every substring of ``length`` bytes."""
    hashes = _BYTE_CODES.take(np.frombuffer(data, np.uint8))
    for multiplier, step in zip(_BYTE_CODES | 1, _doubling_steps(length)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes.view(np.int64)


def sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``length`` values."""
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(length: int) -> Iterator[int]:
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        yield step
        window_size += step
