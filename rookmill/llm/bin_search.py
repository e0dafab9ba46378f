"""Bin packing within one task: best-fit decreasing, then local search over underfull bins.

Each exchange shifts load from an emptier bin to a fuller one. This increases the sum of squared
loads, which concentrates free space in a few bins until they are empty and guarantees that the
search terminates (Fleszar and Hindi, Computers & Operations Research 2002).
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

# (items sent, items received) by the emptier bin: a move, a 1-for-1 swap and both 2-for-1 swaps.
EXCHANGES = ((1, 0), (1, 1), (1, 2), (2, 1))


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items using best-fit decreasing and return the item indices in each bin."""
    if not all(length is not None and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit_idx = bisect_left(open_bins, (lengths[item], 0))
        if best_fit_idx == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(best_fit_idx)
        bins[bin_idx].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_idx))
    return bins


def improve_packing(
    packing: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Exchange items until no exchange helps or there is too little free space to empty a bin."""
    bins = [_Bin(items, lengths, capacity) for items in packing]
    free_space = sum(b.gap for b in bins)
    changed = True
    while changed and free_space >= capacity:
        changed = False
        underfull_bins = sorted(
            (b for b in bins if b.gap and b.items), key=lambda b: b.gap
        )
        while underfull_bins and free_space >= capacity:
            source = underfull_bins.pop()
            for target in underfull_bins:
                while 0 < target.gap <= source.gap and target.gains_from(source):
                    target.exchange_with(source)
                    changed = True
            if not source.items:
                free_space -= capacity
    return [b.items for b in bins if b.items]


class _Bin:
    """A bin that stores subset sums as bitsets, so a bitwise AND detects a feasible exchange."""

    def __init__(self, items: list[int], lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._hold(items)

    def gains_from(self, source: "_Bin") -> bool:
        return bool(
            source._sums[1] & self._wants_one or source._sums[2] & self._wants_two
        )

    def exchange_with(self, source: "_Bin") -> None:
        """Apply the exchange that maximizes this bin's load."""
        for gain in range(self.gap, 0, -1):
            for num_incoming, num_outgoing in EXCHANGES:
                if (
                    matches := source._sums[num_incoming]
                    & self._sums[num_outgoing] << gain
                ):
                    total = matches.bit_length() - 1
                    incoming, outgoing = source._pick(num_incoming, total), self._pick(
                        num_outgoing, total - gain
                    )
                    self._hold(
                        [item for item in self.items if item not in outgoing] + incoming
                    )
                    source._hold(
                        [item for item in source.items if item not in incoming]
                        + outgoing
                    )
                    return

    def _hold(self, items: list[int]) -> None:
        self.items = items
        self.gap = self._capacity - sum(self._lengths[item] for item in items)
        single_sums = pair_sums = 0
        for item in items:
            pair_sums |= single_sums << self._lengths[item]
            single_sums |= 1 << self._lengths[item]
        self._sums = (1, single_sums, pair_sums)
        self._wants_one = _expand_sums(1 | single_sums | pair_sums, self.gap)
        self._wants_two = _expand_sums(single_sums, self.gap)

    def _pick(self, count: int, total: int) -> list[int]:
        candidates = combinations(self.items, count)
        return list(
            next(
                c for c in candidates if sum(self._lengths[item] for item in c) == total
            )
        )


def _expand_sums(sums: int, max_delta: int) -> int:
    """Return the bitset of all ``s + d`` for ``s`` in ``sums`` and ``1 <= d <= max_delta``."""
    expanded = sums << 1 if max_delta else 0
    covered_delta = 1
    while covered_delta < max_delta:
        step = min(covered_delta, max_delta - covered_delta)
        expanded |= expanded << step
        covered_delta += step
    return expanded
