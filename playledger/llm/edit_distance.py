"""Check in batches whether pairs of texts are within a maximum edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playledger.llm.arrays import to_code_points

_ANCHOR_LENGTH = 8

# Batch size limits: diagonals per batch of bands, and cells per batch of character comparisons.
_DIAGONALS_AT_HAND, _CELLS_AT_HAND = 2**13, 2**19


class DistanceCheck(NamedTuple):
    """A pair of texts and the maximum edit distance allowed between them."""

    left: str
    right: str
    limit: int


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether ``1 - levenshtein_distance / max_length`` is at least ``min_similarity``."""
    return are_similar([(left, right)], min_similarity)[0]


def are_similar(pairs: Iterable[Sequence[str]], min_similarity: float) -> list[bool]:
    """Batch version of :func:`is_similar`; faster than checking pairs individually."""
    return within_distances(
        DistanceCheck(
            left, right, int((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
        )
        for left, right in pairs
    )


def within_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``limit``."""
    return within_distances([DistanceCheck(left, right, limit)])[0]


def within_distances(checks: Iterable[DistanceCheck]) -> list[bool]:
    """Batch version of :func:`within_distance`. A fast alignment accepts most near-duplicates."""
    results, unresolved = [], {}
    for index, (left, right, limit) in enumerate(checks):
        results.append(abs(len(left) - len(right)) <= limit)
        if results[index]:
            check = DistanceCheck(*_strip_common_affixes(left, right), limit)
            if not _passes_anchor_alignment(*check):
                unresolved[index] = check
    for index, result in zip(
        unresolved, _check_banded_distances([*unresolved.values()])
    ):
        results[index] = result
    return results


def _check_banded_distances(checks: Sequence[DistanceCheck]) -> list[bool]:
    """Run banded distance checks, batched by size. ``left`` must be the shorter text.

    Narrow bands are tried first, so the cost scales with the actual distance.
    """
    results, slack = [False] * len(checks), 256
    pending = sorted(range(len(checks)), key=lambda index: len(checks[index].left))
    while pending:
        size_buckets = defaultdict(list)
        for index in pending:
            short, long, limit = checks[index]
            attempt = DistanceCheck(
                short, long, min(len(long) - len(short) + slack, limit)
            )
            size_buckets[len(short).bit_length(), attempt.limit.bit_length()].append(
                (index, attempt)
            )
        pending, slack = [], slack * 8
        for (length_bits, limit_bits), bucket in size_buckets.items():
            batch_size = (
                min(_DIAGONALS_AT_HAND >> limit_bits, _CELLS_AT_HAND >> length_bits)
                or 1
            )
            for start in range(0, len(bucket), batch_size):
                indices, attempts = zip(*bucket[start : start + batch_size])
                for index, attempt, result in zip(
                    indices, attempts, _within_bands(attempts)
                ):
                    results[index] = result
                    if not result and attempt.limit < checks[index].limit:
                        pending.append(index)
    return results


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix and return both texts, shorter first."""
    short, long = (left, right) if len(left) <= len(right) else (right, left)
    if short[:1] == long[:1]:
        affix_length = _common_prefix_length(short, long)
        short = short[affix_length:]
        long = long[affix_length:]
    if short and short[-1] == long[-1]:
        affix_length = _common_prefix_length(short[::-1], long[::-1])
        short = short[:-affix_length]
        long = long[:-affix_length]
    return short, long


def _common_prefix_length(short: str, long: str) -> int:
    low, high = 0, len(short)
    while low < high:
        middle = (low + high + 1) // 2
        if long.startswith(short[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def _passes_anchor_alignment(short: str, long: str, limit: int) -> bool:
    """Return whether an alignment anchored on common substrings needs at most ``limit`` edits."""
    pending = [(short, long)]
    unaligned_length = len(long)
    while 0 <= limit < unaligned_length:
        short, long = pending.pop()
        unaligned_length -= len(long)
        middle = len(short) // 2
        anchor = short[middle : middle + _ANCHOR_LENGTH]
        anchor_pos = (
            long.find(anchor, max(middle - limit, 0))
            if len(anchor) == _ANCHOR_LENGTH
            else -1
        )
        if anchor_pos < 0:
            limit -= len(long)
        elif (
            abs(anchor_pos - middle) + abs(len(long) - anchor_pos - len(short) + middle)
            > limit
        ):
            return False
        else:
            before = _strip_common_affixes(short[:middle], long[:anchor_pos])
            after = _strip_common_affixes(short[middle:], long[anchor_pos:])
            pending += [before, after]
            unaligned_length += len(before[1]) + len(after[1])
    return limit >= 0


def _within_bands(pairs: Sequence[DistanceCheck]) -> list[bool]:
    """Run Myers's bit-vector algorithm on the band of diagonals reachable within each limit.

    Each bit represents a cell of the current column; ``vert_pos`` and ``vert_neg`` mark deltas of
    +1 and -1 from the cell above. Distances never decrease along a diagonal, so a pair fails once
    its final cell's diagonal exceeds the limit (Hyyrö, Nordic Journal of Computing, 2003).

    All bands are packed into one integer, one slot per band. Each slot's padding bits stop carries
    and leave room to count the zero-delta steps on that diagonal.
    """
    length_diffs = [len(long) - len(short) for short, long, _ in pairs]
    budgets = [
        pair.limit - length_diff for pair, length_diff in zip(pairs, length_diffs)
    ]
    margins = [budget // 2 for budget in budgets]
    target_bits = [
        length_diff + margin for length_diff, margin in zip(length_diffs, margins)
    ]
    widths = [
        target_bit + margin + 1 for target_bit, margin in zip(target_bits, margins)
    ]
    columns = max(len(pair.left) for pair in pairs)
    slot_bytes = (max(widths) + columns.bit_length()) // 8 + 1

    def pack_slots(values: Iterator[int]) -> int:
        return int.from_bytes(
            b"".join(value.to_bytes(slot_bytes, "little") for value in values), "little"
        )

    band_mask = pack_slots((1 << width) - 1 for width in widths)
    target_mask = pack_slots(1 << bit for bit in target_bits)
    vert_neg = pack_slots((1 << margin) - 1 for margin in margins)
    vert_pos, steps, zero_steps, results = (
        band_mask ^ vert_neg,
        0,
        0,
        [True] * len(pairs),
    )
    for match_masks in _iter_match_masks(pairs, margins, columns, 8 * slot_bytes):
        for column in match_masks:
            match_mask = int.from_bytes(column, "little")
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            ) & band_mask
            zero_steps += diag_zero & target_mask
            horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
            horiz_neg = vert_pos & diag_zero
            diag_zero = diag_zero >> 1 & band_mask
            vert_pos = horiz_neg | (band_mask ^ (diag_zero | horiz_pos))
            vert_neg = diag_zero & horiz_pos
        steps += len(match_masks)
        counts = zero_steps.to_bytes(slot_bytes * len(pairs), "little")
        results = [
            steps
            - (
                int.from_bytes(counts[offset : offset + slot_bytes], "little")
                >> target_bit
            )
            <= budget
            for offset, target_bit, budget in zip(
                range(0, len(counts), slot_bytes), target_bits, budgets
            )
        ]
        if not any(results):
            break
    return results


def _iter_match_masks(
    pairs: Sequence[DistanceCheck], margins: Sequence[int], columns: int, width: int
) -> Iterator[np.ndarray]:
    """Yield batches of bit-packed character match masks, one row per matrix column.

    Both texts of a pair are padded with the same suffix, which does not change their distance.
    """
    short_codes, long_codes = codes = np.zeros(
        (2, len(pairs), columns + width), np.uint32
    )
    for row, ((short, long, _), margin) in enumerate(zip(pairs, margins)):
        short_codes[row, : len(short)] = to_code_points(short)
        long_codes[row, margin : margin + len(long)] = to_code_points(long)
    short_codes, long_codes = codes.astype(np.min_scalar_type(codes.max()))
    windows = sliding_window_view(long_codes, width, axis=1)
    batch_size = _CELLS_AT_HAND // (len(pairs) * width) + 1
    for start in range(0, columns, batch_size):
        part = slice(start, min(start + batch_size, columns))
        packed = np.packbits(
            windows[:, part] == short_codes[:, part, None], bitorder="little"
        )
        slots = packed.reshape(len(pairs), -1, width // 8).swapaxes(0, 1)
        yield slots.reshape(len(slots), -1)
