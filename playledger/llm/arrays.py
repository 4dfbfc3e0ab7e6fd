"""Vectorized NumPy helpers for variable-length array segments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of Unicode code points to a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An element that exceeds the limit gets its own slice.
    """
    cum_weights, start = np.cumsum(weights), 0
    while start < len(cum_weights):
        offset = cum_weights[start] - weights[start]
        stop = max(
            start + 1, int(np.searchsorted(cum_weights, offset + limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    shifted = np.empty_like(mixed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= np.right_shift(mixed, np.uint64(shift), out=shifted)
        mixed *= np.uint64(factor)
    mixed ^= np.right_shift(mixed, np.uint64(31), out=shifted)
    return mixed


def majority_bits(
    hashes: np.ndarray, counts: np.ndarray, places: Sequence[int] = range(8)
) -> np.ndarray:
    """Compute the strict bitwise majority of each segment of hashes, with lengths in ``counts``.

    Only the bit positions in ``places`` are computed within each byte. Eight bits are counted at
    once, one per byte of a word, so segments are summed in chunks of at most 255 hashes.
    """
    non_empty = np.flatnonzero(counts)
    result = np.zeros(len(counts), np.uint64)
    if len(non_empty):
        counts = counts[non_empty]
        num_chunks = -(-counts // 255)
        starts = np.repeat(
            np.cumsum(counts) - counts, num_chunks
        ) + 255 * concat_ranges(num_chunks)
        bit_counts = np.empty((len(places), len(starts)), np.uint64)
        lane = np.empty_like(hashes)
        for bit_position, bit_count in zip(places, bit_counts):
            np.right_shift(hashes, np.uint64(bit_position), out=lane)
            lane &= _LOWEST_BIT_OF_EACH_BYTE
            np.add.reduceat(lane, starts, out=bit_count)
        thresholds = (counts // 2).astype(np.uint64)
        first_chunks = bit_counts.take(np.cumsum(num_chunks) - num_chunks, axis=1).view(
            np.uint8
        )
        majority = (
            first_chunks > (thresholds * _LOWEST_BIT_OF_EACH_BYTE).view(np.uint8)
        ).view(np.uint64)
        if (is_long := num_chunks > 1).any():
            long_segments = bit_counts.compress(is_long.repeat(num_chunks), axis=1)
            sizes = num_chunks[is_long]
            votes = long_segments.view(np.uint8).reshape(len(places), -1, 8)
            totals = np.add.reduceat(
                votes, np.cumsum(sizes) - sizes, axis=1, dtype=np.uint64
            )
            majority.view(bool).reshape(len(places), -1, 8)[:, is_long] = (
                totals > thresholds[is_long, None]
            )
        result[non_empty] = np.bitwise_or.reduce(
            majority << np.array(places, np.uint64)[:, None]
        )
    return result
