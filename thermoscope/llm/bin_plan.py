"""Bin packing on a histogram of item sizes: dominance reduction, then best-fit decreasing.

Items of equal size are interchangeable, so both steps assign them in bulk to ranges of bins.
Runtime and plan size depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class Slot(NamedTuple):
    """Bin assignment for the items of one size with ranks in ``[first_rank, end_rank)``.

    Items fill consecutive bins from ``first_bin``, ``per_bin`` in each, at ``first_offset`` onward.
    """

    size: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class BinPlan:
    """A plan for packing ``counts[size]`` items of each size into bins of ``capacity``.

    Attributes:
        slots: the bin assignments for all items.
        n_bins: the number of bins used, indexed from 0.
        n_fixed_bins: the number of leading bins proven to be part of an optimal packing.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        if not all(size is not None and 0 < size <= capacity for size in counts):
            raise ValueError(f"Every size must lie between 1 and {capacity}.")
        self.capacity = capacity
        self.slots: list[Slot] = []
        self.n_bins = 0
        self._counts = dict(counts)
        self._left = +Counter(counts)
        self._sizes = sorted(self._left)
        self._reduce()
        self.n_fixed_bins = self.n_bins
        self._best_fit()

    def _reduce(self) -> None:
        """Assign dominating sets to bins until none remain in the reduced instance.

        A set stays dominating when other items are removed, so all possible copies are assigned.
        """
        n_bins_before = None
        while n_bins_before != self.n_bins:
            n_bins_before = self.n_bins
            for size in self._sizes[::-1]:
                while (
                    self._left[size]
                    and (other_sizes := self._dominating(size)) is not None
                ):
                    bin_contents = Counter([size, *other_sizes])
                    n_bins = min(
                        self._left[item_size] // n
                        for item_size, n in bin_contents.items()
                    )
                    offset = 0
                    for item_size, per_bin in bin_contents.items():
                        self._place(item_size, self.n_bins, n_bins, per_bin, offset)
                        offset += item_size * per_bin
                    self.n_bins += n_bins

    def _dominating(self, size: int) -> tuple[int, ...] | None:
        """Return up to two sizes that provably form a dominating set with this item, or None.

        Uses the dominance criteria of Martello and Toth, "Lower bounds and reduction procedures
        for the bin packing problem" (1990): any other items that could share the bin can be
        partitioned into subsets that each fit in the space of one of the returned items.
        """
        residual = self.capacity - size
        largest = self._largest_up_to(residual, size)
        if largest is None:
            return ()
        smallest = list(islice(self._ascending_from(1, size), 3))
        if largest == residual or len(smallest) < 2 or sum(smallest[:2]) > residual:
            return (largest,)
        if len(smallest) == 3 and sum(smallest) <= residual:
            return None
        second = self._largest_up_to(residual - largest, size, largest)
        if second is None:
            return (largest,) if self._best_pair(residual, size) <= largest else None
        above_second = list(islice(self._ascending_from(second + 1, size), 2))
        return (
            (largest, second)
            if len(above_second) < 2 or sum(above_second) > residual
            else None
        )

    def _best_fit(self) -> None:
        """Assign each remaining item, largest first, to the fullest bin that can hold it."""
        open_bin_ranges: list[tuple[int, int, int]] = []
        for size in self._sizes[::-1]:
            while n_items := self._left[size]:
                best_index = bisect_left(open_bin_ranges, (size,))
                if best_index < len(open_bin_ranges):
                    residual, first_bin, n_bins = open_bin_ranges.pop(best_index)
                else:
                    residual, first_bin = self.capacity, self.n_bins
                    n_bins = max(n_items // (residual // size), 1)
                    self.n_bins += n_bins
                per_bin = min(residual // size, n_items)
                n_filled = min(n_bins, n_items // per_bin)
                self._place(
                    size, first_bin, n_filled, per_bin, self.capacity - residual
                )
                insort(
                    open_bin_ranges, (residual - per_bin * size, first_bin, n_filled)
                )
                if n_filled < n_bins:
                    insort(
                        open_bin_ranges,
                        (residual, first_bin + n_filled, n_bins - n_filled),
                    )

    def _place(
        self, size: int, first_bin: int, n_bins: int, per_bin: int, offset: int
    ) -> None:
        first_rank = self._counts[size] - self._left[size]
        n_items = n_bins * per_bin
        self.slots.append(
            Slot(size, first_rank, first_rank + n_items, first_bin, per_bin, offset)
        )
        self._left[size] -= n_items
        if not self._left[size]:
            self._sizes.remove(size)

    def _largest_up_to(self, max_size: int, *reserved: int) -> int | None:
        """Return the largest unassigned size up to ``max_size``, excluding ``reserved`` items."""
        sizes = (
            self._sizes[i] for i in reversed(range(bisect_right(self._sizes, max_size)))
        )
        return next(
            (size for size in sizes if self._left[size] > reserved.count(size)), None
        )

    def _ascending_from(self, min_size: int, reserved: int) -> Iterator[int]:
        """Iterate over unassigned items from ``min_size`` up, excluding one ``reserved`` item."""
        sizes = (
            self._sizes[i]
            for i in range(bisect_left(self._sizes, min_size), len(self._sizes))
        )
        return chain.from_iterable(
            repeat(s, self._left[s] - (s == reserved)) for s in sizes
        )

    def _best_pair(self, residual: int, reserved: int) -> int:
        """Return the largest total size of two unassigned items that fits in ``residual``."""
        candidate_sizes = self._sizes[: bisect_right(self._sizes, residual // 2)]
        return max(
            size + (self._largest_up_to(residual - size, reserved, size) or 0)
            for size in candidate_sizes
            if self._left[size] > (size == reserved)
        )
