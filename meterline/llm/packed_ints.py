"""Sorted arrays of 64-bit hashes that travel between tasks as a few binary values."""

from __future__ import annotations

import numpy as np


def squeeze(values: np.ndarray) -> bytes:
    """Unsigned integers as planes of bytes, without the planes that are all zero."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    used = -(-int(values.max()).bit_length() // 8) if len(values) else 0
    return bytes([used]) + planes[:, :used].T.tobytes()


def restore(data: bytes, n: int) -> np.ndarray:
    planes = np.zeros((n, 8), dtype=np.uint8)
    planes[:, : data[0]] = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], n).T
    return planes.view("<u8").ravel()


def ranges_of(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(range, start, end) of the parts of sorted ``keys`` with equal leading ``bits``."""
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    edges = [0, *np.searchsorted(keys, starts).tolist(), len(keys)]
    return [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]


def squeeze_sorted(keys: np.ndarray, bits: int) -> bytes:
    """Sorted keys of one range as steps from its start."""
    inside = keys & np.uint64((1 << (64 - bits)) - 1)
    return squeeze(np.diff(inside, prepend=np.uint64(0)))


def restore_sorted(data: bytes, n: int) -> np.ndarray:
    """The keys' distances from the start of their range."""
    return np.cumsum(restore(data, n), dtype=np.uint64)
