"""Bit-sliced Hamming distance search over 64 fingerprints at a time.

Fingerprints are stored as bit planes: word ``w`` of plane ``p`` holds bit ``p`` of the 64
fingerprints in block ``w``, one per lane. A query is compared with a block plane by plane. The
distances of all lanes are accumulated in parallel in carry-save form, as the words ``ones``,
``twos`` and ``fours``, and the block is pruned as soon as every lane exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from playledger.llm.arrays import slice_by_weight, concat_ranges

MAX_RADIUS = 7

_ALL_LANES = np.uint64(2**64 - 1)
_BLOCKS_PER_BATCH = 2**13


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` within the Hamming ``radius``."""
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_block = (rows + 1) // 64
    num_blocks = (ends[rows] - 1) // 64 - first_block + 1
    for chunk in slice_by_weight(num_blocks, _BLOCKS_PER_BATCH):
        query = np.repeat(rows[chunk], num_blocks[chunk])
        block = np.repeat(first_block[chunk], num_blocks[chunk]) + concat_ranges(
            num_blocks[chunk]
        )
        skip_low = np.maximum(query + 1 - 64 * block, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (block + 1) - ends[query], 0).astype(np.uint64)
        lanes = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)

        counter = np.zeros((3, len(query)), np.uint64)
        for first_plane in range(0, 64, 8):
            bit_positions = np.arange(first_plane, first_plane + 8, dtype=np.uint64)[
                :, None
            ]
            query_bits = (
                (fingerprints[query] >> bit_positions) & np.uint64(1)
            ) * _ALL_LANES
            diff_bits = planes[first_plane : first_plane + 8, block] ^ query_bits
            overflow = _add_eight_words(counter, diff_bits)
            lanes &= ~(overflow | _exceeds_radius(counter, radius))
            active = np.flatnonzero(lanes)
            query, block, lanes, counter = (
                x[..., active] for x in (query, block, lanes, counter)
            )

        hit, lane = np.nonzero(_unpack_bits(lanes))
        yield query[hit], 64 * block[hit] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _add_eight_words(counter: np.ndarray, addends: Sequence[np.ndarray]) -> np.ndarray:
    """Add eight words to the counter using a tree of full adders, and return the carry-out."""
    for digit in counter:
        carries = []
        for left, right in zip(addends[::2], addends[1::2]):
            partial_sum = left ^ right
            carries.append((left & right) | (partial_sum & digit))
            digit ^= partial_sum
        addends = carries
    return addends[0]


def _exceeds_radius(counter: np.ndarray, radius: int) -> np.ndarray:
    """Return a bitmask of the lanes whose count exceeds ``radius``."""
    exceeds = np.zeros_like(counter[0])
    for bit_position, digit in enumerate(counter):
        exceeds = exceeds & digit if radius >> bit_position & 1 else exceeds | digit
    return exceeds
