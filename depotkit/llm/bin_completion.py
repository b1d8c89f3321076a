"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003).

The search fills one bin at a time: it takes the largest remaining item and branches on the
undominated completions of its bin. A branch is pruned when its waste, plus the unavoidable waste of
the remaining items, means it cannot beat the incumbent, which starts as best-fit decreasing.

Items of equal length are interchangeable, so the algorithm works on a histogram of lengths and
reuses each pattern for as many bins as possible. Runtime depends on the bin capacity, not on the
number of items.
"""

import hashlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np

MAX_STEPS = 20_000

# A pattern lists one bin's contents as (length, item count) pairs; a group is (pattern, bin count).
BinPattern = tuple[tuple[int, int], ...]
BinGroup = tuple[BinPattern, int]


class PackingResult(NamedTuple):
    """A packing of all items, and a lower bound on the optimal bin count."""

    bins: list[BinGroup]
    lower_bound: int


def count_bins(groups: list[BinGroup]) -> int:
    """Return the total number of bins across all groups."""
    return sum(num_bins for _, num_bins in groups)


def complete_bins(counts: np.ndarray, max_steps: int = MAX_STEPS) -> PackingResult:
    """Pack `counts[n]` items of each length n >= 1 into bins of capacity `len(counts) - 1`.

    If the search finishes within `max_steps` candidate patterns, the result is optimal and
    `lower_bound` equals its bin count. Otherwise it is the best packing found, which is never
    worse than best-fit decreasing.
    """
    return _BranchAndBoundSearch(counts, max_steps).run()


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough free capacity."""
    capacity, by_free = len(counts) - 1, itemgetter(0)
    open_bins = [(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free, pattern, num_bins = open_bins.pop(
                bisect_left(open_bins, length, key=by_free)
            )
            count = min(free // length, remaining)
            used = min(num_bins, remaining // count)
            remaining -= count * used
            insort(
                open_bins,
                (free - count * length, (*pattern, (length, count)), used),
                key=by_free,
            )
            if used < num_bins:
                insort(open_bins, (free, pattern, num_bins - used), key=by_free)
    return [(pattern, num_bins) for _, pattern, num_bins in open_bins if pattern]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Compute the wasted-space lower bound on the number of bins.

    Items larger than half the capacity need separate bins. If the gaps in those bins, up to a given
    size, total more than all items small enough to fit them, the excess is unavoidable waste.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    below_half = slice((capacity + 1) // 2)
    waste = np.cumsum(
        lengths[below_half] * (counts[::-1][below_half] - counts[below_half])
    )
    return -(-int(lengths @ counts + waste.max()) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. `counts` always holds the items not yet on `path`."""

    def __init__(self, counts: np.ndarray, max_steps: int) -> None:
        self.counts = counts.copy()
        self.capacity = len(counts) - 1
        self.steps_left = max_steps
        self.best = best_fit_decreasing(counts)
        self.best_count = count_bins(self.best)
        self.path: list[BinGroup] = []
        self.used = 0

    def run(self) -> PackingResult:
        lower_bound = bin_count_lower_bound(self.counts)
        stack, visited = [self._branches()], {}
        while stack and self.best_count > lower_bound:
            group = next(stack[-1], None)
            if self.steps_left <= 0:
                self._offer_best_fit()
                return PackingResult(self.best, lower_bound)
            if group is None:
                stack.pop()
                if self.path:
                    self._move(self.path.pop(), -1)
                continue
            self.path.append(group)
            self._move(group, 1)
            if not self.counts.any():
                self._offer_best_fit()
            stack.append(self._branches() if self._is_promising(visited) else iter(()))
        return PackingResult(self.best, self.best_count)

    def _move(self, group: BinGroup, direction: int) -> None:
        pattern, num_bins = group
        self.used += direction * num_bins
        for length, count in pattern:
            self.counts[length] -= direction * count * num_bins

    def _offer_best_fit(self) -> None:
        """Complete the path with best-fit decreasing and update the incumbent if it improves."""
        candidate = self.path + best_fit_decreasing(self.counts)
        if count_bins(candidate) < self.best_count:
            self.best, self.best_count = candidate, count_bins(candidate)

    def _is_promising(self, visited: dict[bytes, int]) -> bool:
        """Check whether to expand the current state, recording it in `visited` if so.

        A state is pruned if its lower bound cannot beat the incumbent, or if the same remaining
        items were already reached with no more bins.
        """
        if self.used + bin_count_lower_bound(self.counts) >= self.best_count:
            return False
        state_hash = hashlib.sha256(self.counts).digest()
        if visited.get(state_hash, self.best_count) <= self.used:
            return False
        visited[state_hash] = self.used
        return True

    def _branches(self) -> Iterator[BinGroup]:
        """Yield each pattern with its maximum bin count, then with a single bin."""
        total_length = int(np.arange(self.capacity + 1) @ self.counts)
        max_waste = (self.best_count - 1 - self.used) * self.capacity - total_length
        for pattern in self._undominated_fillings(max_waste):
            num_bins = min(
                int(self.counts[length]) // count for length, count in pattern
            )
            yield pattern, num_bins
            if num_bins > 1:
                yield pattern, 1

    def _undominated_fillings(self, max_waste: int) -> Iterator[BinPattern]:
        """Yield undominated patterns containing the largest remaining item, least waste first."""
        largest = int(np.flatnonzero(self.counts)[-1])
        free = self.capacity - largest
        lengths = np.flatnonzero(self.counts[: free + 1])
        available = dict(zip(lengths.tolist(), self.counts[lengths].tolist()))
        if largest in available:
            available[largest] -= 1
        # An item that exactly fills the free capacity dominates every other completion.
        subsets = (
            [({free: 1}, 0)]
            if available.get(free)
            else _iter_feasible_subsets(available, free, max_waste)
        )
        for subset, waste in subsets:
            self.steps_left -= 1
            if self.steps_left <= 0:
                return
            if not is_dominated(subset, waste, available):
                yield tuple((Counter({largest: 1}) + Counter(subset)).items())


def _iter_feasible_subsets(
    available: dict[int, int], capacity: int, max_waste: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield (subset, waste) for item subsets that fit, by increasing waste up to `max_waste`."""
    lengths = sorted(available)
    capacity_mask = (2 << capacity) - 1
    # Bit s of reachable[n] is set if items of the n smallest lengths can sum to s.
    reachable = [1]
    for length in lengths:
        sums = reachable[-1]
        if sums != capacity_mask:
            for _ in range(min(available[length], capacity // length)):
                sums |= (sums << length) & capacity_mask
        reachable.append(sums)

    def iter_subsets(target_sum: int, end_index: int) -> Iterator[dict[int, int]]:
        if target_sum == 0:
            yield {}
        for index in reversed(range(min(end_index, bisect_right(lengths, target_sum)))):
            if not reachable[index + 1] >> target_sum & 1:
                return
            length = lengths[index]
            for count in range(min(available[length], target_sum // length), 0, -1):
                if reachable[index] >> (remainder := target_sum - count * length) & 1:
                    yield from (
                        {length: count, **rest}
                        for rest in iter_subsets(remainder, index)
                    )

    for waste in range(min(capacity, max_waste) + 1):
        yield from (
            (subset, waste) for subset in iter_subsets(capacity - waste, len(lengths))
        )


def is_dominated(subset: dict[int, int], waste: int, available: dict[int, int]) -> bool:
    """Check whether an excluded item could be added, or replace items of no greater total length.

    The resulting bin is at least as full, and the remaining items are at least as easy to pack.
    """
    single_item_sums = multi_item_sums = 0
    for length, count in subset.items():
        for _ in range(count):
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
    # A length dominates if it equals a multi-item sum or exceeds any subset sum by at most `waste`.
    dominating_lengths = multi_item_sums
    shifted_sums = 1 | single_item_sums | multi_item_sums
    for _ in range(waste):
        shifted_sums <<= 1
        dominating_lengths |= shifted_sums
    while dominating_lengths:
        length = dominating_lengths.bit_length() - 1
        if available.get(length, 0) > subset.get(length, 0):
            return True
        dominating_lengths ^= 1 << length
    return False
