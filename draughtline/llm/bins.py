"""Bin packing for the lengths in one group: best-fit decreasing, followed by an exchange-based local search.

An exchange that adds load to the fuller of two bins increases the sum of squared loads. Free space therefore
concentrates in fewer and fewer bins until some become empty, and the search cannot cycle.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement

Bin = list[int]


class _BinsBySize:
    """Index of bin IDs by size, with lookup of the nearest indexed size."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes_in_use = 0

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._sizes_in_use |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._sizes_in_use ^= 1 << size

    def latest(self, size: int) -> int:
        bin_id, _ = self._bins[size].popitem()
        self._bins[size][bin_id] = None
        return bin_id

    def largest_up_to(self, limit: int) -> int:
        """Return the largest indexed size that is at most ``limit``, or -1 if there is none."""
        return (self._sizes_in_use & (2 << limit) - 1).bit_length() - 1

    def smallest_from(self, limit: int) -> int:
        """Return the smallest indexed size that is at least ``limit``, or -1 if there is none."""
        candidate_bits = self._sizes_in_use >> limit << limit
        return (candidate_bits & -candidate_bits).bit_length() - 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_free_space = _BinsBySize()
    for length in sorted(lengths, reverse=True):
        if (free_space := bins_by_free_space.smallest_from(length)) < 0:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bins_by_free_space.remove(
                free_space, bin_id := bins_by_free_space.latest(free_space)
            )
        bins[bin_id].append(length)
        bins_by_free_space.add(free_space - length, bin_id)
    return bins


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Apply single-item moves and 1-for-1 or 2-for-1 swaps until none adds load to the fuller of two bins."""
    full, underfull, changed = [], [list(lengths) for lengths in bins], True
    while changed:
        full += [lengths for lengths in underfull if sum(lengths) == capacity]
        underfull = [
            lengths for lengths in underfull if lengths and sum(lengths) < capacity
        ]
        changed = _LocalSearchPass(underfull, capacity).run()
    return full + underfull


class _LocalSearchPass:
    """One local search pass that visits bins fullest first and fills each by exchanging items with unvisited bins."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._offers = {1: _BinsBySize(), 2: _BinsBySize()}
        self._bundles: dict[int, dict[int, dict[int, tuple[int, ...]]]] = {}
        self._turns: list[tuple[int, int]] = []
        for bin_id in range(len(bins)):
            self._offer(bin_id)

    def run(self) -> bool:
        """Run the pass and return whether any items were exchanged."""
        changed = False
        while self._turns:
            free_space, bin_id = heapq.heappop(self._turns)
            if bin_id in self._bundles and free_space == self._room(bin_id):
                self._withdraw(bin_id)
                while self._exchange(bin_id):
                    changed = True
        return changed

    def _exchange(self, bin_id: int) -> bool:
        """Apply the exchange that adds the most load to the bin. Return ``False`` if no exchange adds any."""
        if not (free_space := self._room(bin_id)):
            return False
        subsets = _bundles(self._bins[bin_id])
        best_gain = 0
        best_exchange = None
        for outgoing_count, incoming_count in ((2, 1), (1, 1), (0, 1), (1, 2)):
            for size, outgoing in subsets[outgoing_count].items():
                gain = (
                    self._offers[incoming_count].largest_up_to(size + free_space) - size
                )
                if gain > best_gain:
                    best_gain = gain
                    best_exchange = (outgoing, incoming_count, size + gain)
        if best_exchange is None:
            return False
        outgoing, incoming_count, incoming_size = best_exchange
        donor_id = self._offers[incoming_count].latest(incoming_size)
        incoming = self._bundles[donor_id][incoming_count][incoming_size]
        self._withdraw(donor_id)
        for lengths, source, target in (
            (outgoing, bin_id, donor_id),
            (incoming, donor_id, bin_id),
        ):
            for length in lengths:
                self._bins[source].remove(length)
                self._bins[target].append(length)
        self._offer(donor_id)
        return True

    def _offer(self, bin_id: int) -> None:
        if self._bins[bin_id]:
            self._bundles[bin_id] = _bundles(self._bins[bin_id])
            heapq.heappush(self._turns, (self._room(bin_id), bin_id))
            for count, size_index in self._offers.items():
                for size in self._bundles[bin_id][count]:
                    size_index.add(size, bin_id)

    def _withdraw(self, bin_id: int) -> None:
        subsets = self._bundles.pop(bin_id)
        for count, size_index in self._offers.items():
            for size in subsets[count]:
                size_index.remove(size, bin_id)

    def _room(self, bin_id: int) -> int:
        return self._capacity - sum(self._bins[bin_id])


def _bundles(lengths: Bin) -> dict[int, dict[int, tuple[int, ...]]]:
    """Return subsets of zero, one and two lengths, keyed by item count and then by sum, with one subset per sum."""
    counts = Counter(lengths)
    pairs = {
        a + b: (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    }
    return {0: {0: ()}, 1: {length: (length,) for length in counts}, 2: pairs}
