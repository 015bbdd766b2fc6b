"""Bin completion: branch and bound over whole bins (Korf, "A new algorithm for optimal bin packing", AAAI 2002).

Items are given as a size histogram, ``counts[size]``, and the bin capacity is ``len(counts) - 1``. A bin is a tuple of
sizes. Sets of subset sums and residual capacities are stored as bitsets in Python integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

Bin = tuple[int, ...]

# Search budget per item in a pool. Once it is exhausted, the best packing found so far is returned.
STEPS_PER_ITEM = 30
MIN_STEPS = 100_000
_STEPS_PER_BIN = 20

# How many times during the descent the partial packing is completed with best fit to try to improve the incumbent.
_MAX_TRIAL_COMPLETIONS = 8


@dataclass(frozen=True)
class Packing:
    """A bin packing solution and whether its bin count is proven optimal."""

    bins: list[Bin]
    optimal: bool


def best_fit_decreasing(counts: list[int]) -> list[Bin]:
    """Place each item, in decreasing size order, into the fullest bin that can hold it."""
    capacity = len(counts) - 1
    bins = []
    bins_by_residual = [[] for _ in counts]
    residual_bits = 0
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            if feasible_bits := residual_bits >> size:
                residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
                target_bin = bins_by_residual[residual].pop()
                residual_bits ^= (not bins_by_residual[residual]) << residual
            else:
                residual, target_bin = capacity, []
                bins.append(target_bin)
            target_bin.append(size)
            bins_by_residual[residual - size].append(target_bin)
            residual_bits |= 1 << residual - size
    return [tuple(items) for items in bins]


def compute_waste_lower_bound(counts: list[int]) -> int:
    """Return a lower bound on the space that smaller items cannot fill in bins holding an item over half capacity."""
    capacity = len(counts) - 1
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        if carry < 0:
            waste, carry = waste - carry, 0
    return waste


class _BinCompletionSearch:
    """Search state that tracks the remaining items and enumerates completions for the next bin."""

    def __init__(self, counts: list[int], steps: int):
        self.counts = list(counts)
        self.capacity = len(counts) - 1
        self.steps_left = steps
        self.sizes = sum(1 << size for size, count in enumerate(counts) if count)

    def change(self, size: int, delta: int) -> None:
        if not self.counts[size] or self.counts[size] == -delta:
            self.sizes ^= 1 << size
        self.counts[size] += delta

    def largest(self, limit: int) -> int:
        """Return the largest remaining size that is at most ``limit``, or -1 if there is none."""
        return (self.sizes & (2 << limit) - 1).bit_length() - 1

    def reachable(self, residual: int) -> int:
        """Return a bitset of the remaining items' subset sums, up to ``residual``."""
        self.steps_left -= residual // 4
        sums, full_mask = 1, (2 << residual) - 1
        for size in range(1, residual + 1):
            for _ in range(min(self.counts[size], residual // size)):
                sums |= sums << size & full_mask
            if sums >> size == full_mask >> size:
                break
        return sums

    def subsets(
        self, total: int, num_items: int, lower_bound: int = 0
    ) -> Iterator[Bin]:
        """Yield multisets of ``num_items`` items, all larger than ``lower_bound``, that sum to ``total``.

        Yielded items are removed from the pool until the generator resumes. The most evenly sized multisets come
        first, which saves the smallest items for gaps that nothing else fits.
        """
        if not num_items:
            if not total:
                yield ()
            return
        size = self.largest(total // num_items)
        lower_bound = max(
            lower_bound, total - (num_items - 1) * self.largest(total) - 1
        )
        while size > lower_bound and self.steps_left > 0:
            self.steps_left -= 1
            for copies in range(min(self.counts[size], num_items), 0, -1):
                self.change(size, -copies)
                for larger_items in self.subsets(
                    total - size * copies, num_items - copies, size
                ):
                    yield larger_items + (size,) * copies
                self.change(size, copies)
            size = self.largest(size - 1)

    def fillings(self, residual: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated subsets that fit in ``residual``, ordered by largest total, then fewest items."""
        # A single item dominates every other subset whose total is no larger.
        largest_size = max(self.largest(residual), 0)
        sums = self.reachable(residual) if largest_size < residual else 0
        for total in range(residual, max(largest_size, residual - max_waste - 1), -1):
            if sums >> total & 1 and self.steps_left > 0:
                smallest_size = (self.sizes & -self.sizes).bit_length() - 1
                for num_items in range(
                    -(-total // largest_size), total // smallest_size + 1
                ):
                    yield from self.undominated(total, num_items, residual)
        if residual - largest_size <= max_waste:
            yield from self.undominated(largest_size, min(largest_size, 1), residual)

    def undominated(self, total: int, num_items: int, residual: int) -> Iterator[Bin]:
        self.steps_left -= 1
        return (
            subset
            for subset in self.subsets(total, num_items)
            if not self.is_dominated(subset, residual - total)
        )

    def is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether a remaining item could be added, or replace one smaller item or several, and still fit."""
        sums = multi_item_sums = single_item_sums = 0
        for size in subset:
            multi_item_sums |= sums << size
            single_item_sums |= 1 << size
            sums = multi_item_sums | single_item_sums
        # Build a bitset of the sizes that exceed a subset sum (including zero) by 1 to ``waste``.
        dominating_sizes = (sums | 1) << 1 if waste else 0
        span = 1
        while span < waste:
            dominating_sizes |= dominating_sizes << min(span, waste - span)
            span *= 2
        return bool(self.sizes & (dominating_sizes | multi_item_sums))

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, fullest first.

        Yielded items are removed from the pool until the generator resumes.
        """
        largest_size = self.largest(self.capacity)
        self.change(largest_size, -1)
        for subset in self.fillings(self.capacity - largest_size, max_waste):
            yield (largest_size, *subset)
        self.change(largest_size, 1)


def pack(counts: list[int], steps: int | None = None) -> Packing:
    """Return the packing with the fewest bins found within ``steps``. It is never worse than best-fit decreasing.

    The search fills one bin per level. A branch is pruned when its accumulated waste plus the lower bound on future
    waste rules out using fewer bins than the incumbent.
    """
    capacity = len(counts) - 1
    total_size = sum(size * count for size, count in enumerate(counts))
    min_bins = -(-(total_size + compute_waste_lower_bound(counts)) // capacity)
    incumbent = best_fit_decreasing(counts)
    search = _BinCompletionSearch(
        counts, max(MIN_STEPS, STEPS_PER_ITEM * sum(counts)) if steps is None else steps
    )
    trial_interval = next_trial_depth = len(incumbent) // _MAX_TRIAL_COMPLETIONS + 1

    def get_waste_budget(waste: int) -> int:
        return (len(incumbent) - 1) * capacity - total_size - waste

    packed_bins = []
    stack = [(search.completions(get_waste_budget(0)), 0)]
    while stack and len(incumbent) > min_bins and search.steps_left > 0:
        branches, waste = stack[-1]
        del packed_bins[len(stack) - 1 :]
        if (items := next(branches, None)) is None:
            stack.pop()
            continue
        packed_bins.append(items)
        search.steps_left -= _STEPS_PER_BIN
        waste += capacity - sum(items)
        if get_waste_budget(waste) < (
            compute_waste_lower_bound(search.counts) if 2 * items[0] > capacity else 0
        ):
            continue
        if not search.sizes or len(packed_bins) == next_trial_depth:
            next_trial_depth += trial_interval
            incumbent = min(
                incumbent, packed_bins + best_fit_decreasing(search.counts), key=len
            )
        if search.sizes:
            stack.append((search.completions(get_waste_budget(waste)), waste))
    is_optimal = len(incumbent) == min_bins or search.steps_left > 0
    if not is_optimal:
        remaining_counts = list(counts)
        for size in (size for items in packed_bins for size in items):
            remaining_counts[size] -= 1
        incumbent = min(
            incumbent, packed_bins + best_fit_decreasing(remaining_counts), key=len
        )
    return Packing(incumbent, is_optimal or len(incumbent) == min_bins)
