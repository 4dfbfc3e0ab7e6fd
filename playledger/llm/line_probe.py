"""Find all close fingerprint pairs between two large bands without a brute-force comparison.

A fingerprint is treated as a ring of 11 blocks. Two fingerprints that differ in fewer than 33 bits
differ in fewer than three bits per block on average, so there is a starting block from which every
run of blocks stays below that average (Qin and Xiao, "Pigeonring", VLDB 2018). Lines are therefore
joined on each block, allowing up to two bit flips. This leaves about a quarter of all pairs, which
are then filtered on the block's tail: the next four blocks. The few remaining candidates are
verified on the full fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from playledger.llm.arrays import concat_ranges

_BLOCKS, _SHARE, _RUN = 11, 3, 5
_BLOCK_OFFSETS = [block * 128 // _BLOCKS for block in range(_BLOCKS + _RUN)]

# A tail has at most 47 bits; one extra bit provides the bias term.
_TAIL_BITS = 48

# The probe is guaranteed to find every pair within this Hamming distance.
MAX_PROBE_DISTANCE = _BLOCKS * _SHARE - 1

# A float32 holds four 6-bit lanes exactly, so one dot product covers four lines (a quad).
_LANES = 64 ** np.arange(4, dtype=np.int32)
_EACH_LANE, _PASSES = int(_LANES.sum()), 32

_VALUES_AT_HAND = 32
_PRODUCTS_AT_HAND = 2**17
_FLAGS_AT_HAND = 2**21

# Near-duplicates pass the filter for every block. If one in this many pairs passes, a single
# brute-force scan is cheaper.
_CANDIDATE_LIMIT = 2**11


class TooManyCandidatesError(Exception):
    """The probe aborted on too many near-duplicates. The caller must fall back to brute force."""


def probe_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield two-row index arrays of all fingerprint pairs within ``max_distance`` bits.

    Results are complete for distances up to ``MAX_PROBE_DISTANCE``. Each input row holds the two
    halves of a fingerprint. A self-join yields each pair in at least one order. Pairs may repeat,
    and :class:`TooManyCandidatesError` may be raised after some have been yielded.
    """
    for block in range(_BLOCKS):
        candidate_budget = len(left) * len(right) // _CANDIDATE_LIMIT
        order, offsets = _index_by_block_value(left, block)
        quads, quad_offsets = _group_into_quads(*_index_by_block_value(right, block))
        left_sorted, right_quads = left.take(order, axis=0), right.take(quads, axis=0)
        left_tails, right_tails = (
            _extract_blocks(side, block + 1, block + _RUN)
            for side in (left_sorted, right_quads)
        )
        joined = _join_neighbor_buckets(
            offsets, quad_offsets, _weights(right_tails), left is right
        )
        for line_indices, quad_indices in _filter_by_tail_distance(
            _unpack_bits(left_tails | 2 ** (_TAIL_BITS - 1)), joined
        ):
            if (candidate_budget := candidate_budget - len(line_indices)) < 0:
                raise TooManyCandidatesError
            diff_bits = right_quads.take(quad_indices, axis=0).reshape(-1, 2)
            diff_bits ^= left_sorted.take(line_indices.repeat(len(_LANES)), axis=0)
            distances = np.add(*np.bitwise_count(diff_bits).T)
            matches, lanes = divmod(
                np.flatnonzero(distances <= max_distance), len(_LANES)
            )
            yield np.stack(
                [order[line_indices[matches]], quads[quad_indices[matches], lanes]]
            )


def _extract_blocks(fingerprints: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Extract ring blocks ``[start, stop)`` of each fingerprint as a single integer."""
    half, shift = divmod(_BLOCK_OFFSETS[start] % 128, 64)
    rotated = (fingerprints[..., half] >> shift) | (
        fingerprints[..., 1 - half] << 1 << (63 - shift)
    )
    return rotated & (2 ** (_BLOCK_OFFSETS[stop] - _BLOCK_OFFSETS[start]) - 1)


def _index_by_block_value(
    fingerprints: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by a block's value, and bucket offsets for every possible value."""
    values = _extract_blocks(fingerprints, block, block + 1).astype(np.uint16)
    counts = np.bincount(
        values, minlength=2 ** (_BLOCK_OFFSETS[block + 1] - _BLOCK_OFFSETS[block])
    )
    return np.argsort(values, kind="stable"), np.append(0, np.cumsum(counts))


def _group_into_quads(
    order: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Regroup a bucket index into rows of four, padding each bucket with its last entry."""
    quad_counts = -(-np.diff(offsets) // len(_LANES))
    padded_sizes = quad_counts * len(_LANES)
    starts, ends = np.repeat([offsets[:-1], offsets[1:]], padded_sizes, axis=1)
    quads = order[np.minimum(starts + concat_ranges(padded_sizes), ends - 1)].reshape(
        -1, len(_LANES)
    )
    return quads, np.append(0, np.cumsum(quad_counts))


def _unpack_bits(tails: np.ndarray) -> np.ndarray:
    tail_bytes = tails.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _TAIL_BITS // 8]
    return np.unpackbits(tail_bytes, bitorder="little").reshape(-1, _TAIL_BITS)


def _weights(quad_tails: np.ndarray) -> np.ndarray:
    """Build one weight row per quad, to multiply with another tail's bits and a trailing one.

    Each 6-bit lane of the product is 44 minus the distance to one of the four tails, so its top bit
    is set if that distance plus two flips is below 15. A distance above 44 borrows from the next
    lane, but this also sets the top bit, so all four are verified. No partial sum reaches 2**24, so
    there is no rounding error.
    """
    weights = np.zeros((len(quad_tails), _TAIL_BITS), np.float32)
    for lane_scale, tails in zip(_LANES.astype(np.float32), quad_tails.T):
        signs = 2 * _unpack_bits(tails).view(np.int8) - 1
        signs[:, -1] = (
            _PASSES + (_RUN - 1) * _SHARE - np.bitwise_count(tails).view(np.int8)
        )
        weights += lane_scale * signs
    return weights


def _join_neighbor_buckets(
    offsets: np.ndarray,
    quad_offsets: np.ndarray,
    weights: np.ndarray,
    is_self_join: bool,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each bucket's start and end, the quads within two bit flips, and their weights."""
    popcounts = np.bitwise_count(np.arange(len(offsets) - 1))
    flip_masks = np.concatenate(
        [np.flatnonzero(popcounts == count) for count in range(_SHARE)]
    )
    nonempty_buckets = np.flatnonzero(np.diff(offsets))
    quad_counts = np.diff(quad_offsets)
    last_mask_by_distance = np.cumsum(np.bincount(popcounts[flip_masks])) - 1
    for batch_start in range(0, len(nonempty_buckets), _VALUES_AT_HAND):
        buckets = nonempty_buckets[batch_start : batch_start + _VALUES_AT_HAND, None]
        neighbors = buckets ^ flip_masks
        counts = (
            quad_counts[neighbors] * (neighbors >= buckets)
            if is_self_join
            else quad_counts[neighbors]
        )
        ends = np.cumsum(counts).reshape(counts.shape)
        batch_quads = np.repeat(quad_offsets[neighbors] + counts - ends, counts.ravel())
        batch_quads += np.arange(len(batch_quads))
        bounds = [
            offsets[buckets + [0, 1]],
            ends[:, -1:],
            np.cumsum(counts, axis=1)[:, last_mask_by_distance],
        ]
        for start, end, stop, n_exact, n_within_one, n_within_two in np.hstack(
            bounds
        ).tolist():
            quad_indices = batch_quads[stop - n_within_two : stop]
            neighbor_weights = weights.take(quad_indices, axis=0)
            # Each bit flip the block did not use raises the tail's distance limit by one.
            neighbor_weights[:n_exact, -1] += _EACH_LANE
            neighbor_weights[:n_within_one, -1] += _EACH_LANE
            yield start, end, quad_indices, neighbor_weights


def _filter_by_tail_distance(
    tail_bits: np.ndarray, joined: Iterator[tuple]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield line and quad indices where one of the quad's tails is close to the line's tail."""
    flags, batches, n_buffered = [], [], 0
    for bucket_start, bucket_end, quad_indices, weights in joined:
        batch_size = _PRODUCTS_AT_HAND // (len(quad_indices) + 1) + 1
        for start in range(bucket_start, bucket_end, batch_size):
            batch = tail_bits[start : min(start + batch_size, bucket_end)].astype(
                np.float32
            )
            margins = batch.dot(weights.T).astype(np.int32)
            margins &= _PASSES * _EACH_LANE
            flags.append(np.packbits(margins.astype(bool)))
            batches.append((start, quad_indices))
            if (n_buffered := n_buffered + margins.size) >= _FLAGS_AT_HAND:
                yield _decode_match_flags(flags, *zip(*batches))
                flags, batches, n_buffered = [], [], 0
    if n_buffered:
        yield _decode_match_flags(flags, *zip(*batches))


def _decode_match_flags(
    flags: Sequence[np.ndarray],
    starts: Sequence[int],
    quad_indices: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line and quad index of each set bit.

    Each batch has one row of bits per line, beginning at that batch's offset in ``starts``.
    """
    packed = np.concatenate(flags)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    byte_indices = byte_indices[bit_indices >> 3]
    sizes, widths = np.array([[*map(len, flags)], [*map(len, quad_indices)]])
    ends = sizes.cumsum()
    batch_ids = ends.searchsorted(byte_indices, side="right")
    rows, columns = divmod(
        8 * (byte_indices - (ends - sizes)[batch_ids]) + (bit_indices & 7),
        widths[batch_ids],
    )
    columns += (widths.cumsum() - widths)[batch_ids]
    return np.array(starts)[batch_ids] + rows, np.concatenate(quad_indices)[columns]
