"""Hashing and indexing for ragged arrays: short sequences concatenated in a flat NumPy array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

# The multiplier must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count, _BASE, np.uint64)) * np.uint64(_BASE)
    return powers, np.cumprod(np.full(count, pow(_BASE, -1, 1 << 64), np.uint64))


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_CACHED_POWERS)


class RollingHash:
    """Computes a 64-bit hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        count = len(values)
        powers, self._falling = (
            _get_cached_powers()
            if count < _CACHED_POWERS
            else _compute_powers(count + 1)
        )
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(values * powers[:count], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end pair."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._falling[starts])

    def sliding(self, width: int, bits: int) -> np.ndarray:
        """Return a ``bits``-bit hash for each sliding window of ``width`` values."""
        sums = self._sums[width:] - self._sums[:-width]
        sums *= self._falling[: len(sums)]
        sums >>= np.uint64(64 - bits)
        return sums.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges ``[start, start + size)`` and return each element's range index and value."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def iter_chunk_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``; an oversized item gets its own slice."""
    totals, start = sizes_to_offsets(costs), 0
    while start < len(costs):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + budget, "right")) - 1
        )
        yield slice(start, end)
        start = end


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    nonempty = offsets[1:] > offsets[:-1]
    sums[nonempty] = np.add.reduceat(values, offsets[:-1][nonempty], dtype=np.float64)
    return sums


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=1, keepdims=True)
