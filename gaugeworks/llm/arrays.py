"""Flat NumPy views of Arrow string arrays, and rolling hashes over them."""

import numpy as np
import pyarrow as pa

# The base is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive slices of ``data`` with the given lengths."""
    buffers = [None, pa.py_buffer(prefix_sum(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def prefix_sum(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - prefix_sum(counts)[group_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective 64-bit mixing function from SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class RollingHash:
    """Polynomial rolling hash that costs one subtraction and one multiplication per window."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            codes * np.full(len(codes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(len(codes), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def windows(self, window_size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``window_size`` codes."""
        window_sums = self._sums[window_size:] - self._sums[:-window_size]
        return window_sums * self._unshift[: len(window_sums)]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every full sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
