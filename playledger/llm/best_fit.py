"""Best-fit decreasing bin packing with multiple allowed bin sizes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack items longest first, and return ``(bin, offset, size)`` for each.

    ``lengths`` must be sorted in ascending order. ``costs`` maps each allowed bin size to its cost.
    Each item goes into the open bin, of any size, that it leaves with the least free space. If none
    fits, a new bin is opened using the size with the lowest cost per expected token. Finally, each
    bin is resized to the cheapest size that holds its contents.
    """
    sizes = sorted(costs)
    prefix_sums = [0, *accumulate(lengths)]
    open_bins, loads, placements = _OpenBins(), [], []

    def estimate_load(size: int, item: int) -> int:
        """Sum the item and the unpacked items that fit beside it once the open bins are filled."""
        free_space = size - lengths[item]
        pending_length = prefix_sums[bisect_right(lengths, free_space, hi=item)]
        return lengths[item] + min(free_space, max(pending_length - open_bins.total, 0))

    for item in reversed(range(len(lengths))):
        length = lengths[item]
        if not (best_bin := open_bins.take_tightest(length)):
            candidates = sizes[bisect_left(sizes, length) :]
            best_bin = len(loads), min(
                candidates, key=lambda size: costs[size] / estimate_load(size, item)
            )
            loads.append(0)
        bin_id, free_space = best_bin
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
        if free_space - length >= lengths[0]:
            open_bins.add(bin_id, free_space - length)

    final_sizes = [
        min(sizes[bisect_left(sizes, load) :], key=costs.get) for load in loads
    ]
    return [
        (bin_id, offset, final_sizes[bin_id]) for bin_id, offset in reversed(placements)
    ]


class _OpenBins:
    """Open bins indexed by free space. ``total`` is their combined free space."""

    def __init__(self) -> None:
        self._rooms: list[int] = []
        self._bins: dict[int, list[int]] = defaultdict(list)
        self.total = 0

    def add(self, bin_id: int, free_space: int) -> None:
        if not self._bins[free_space]:
            insort(self._rooms, free_space)
        self._bins[free_space].append(bin_id)
        self.total += free_space

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        index = bisect_left(self._rooms, length)
        if index == len(self._rooms):
            return None
        free_space = self._rooms[index]
        if len(self._bins[free_space]) == 1:
            del self._rooms[index]
        self.total -= free_space
        return self._bins[free_space].pop(), free_space
