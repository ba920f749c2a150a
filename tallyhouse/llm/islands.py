"""Per-island evolution between migrations for the grouping genetic algorithm (Falkenauer, 1996).

A packing is an array that maps each item to a bin. Bin ids are contiguous from 0, and bins act as the
genes: crossover and mutation operate on whole bins, then repack the displaced items.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1

# Maximum bins injected per crossover and emptied per mutation (once weighted by slack, once uniformly).
_INJECTED_BINS = 4
_EMPTIED_BINS = 12
# Maximum fraction by which lengths are randomly reduced before sorting items longest first.
_LENGTH_JITTER = 0.2


@dataclass
class Island:
    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def first_population(self, size: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing and random variants, so no result is worse than that baseline."""
        jitters = [0, *[_LENGTH_JITTER] * (size - 1)]
        return [
            self._best_fit(np.full(len(self.lengths), _UNPLACED, np.int32), jitter)
            for jitter in jitters
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the top `size` packings, best first. Stop at a proven optimum."""
        by_fitness = {self.fitness(packing): packing for packing in population}
        lower_bound = bin_count_lower_bound(self.lengths, self.capacity)
        for _ in range(generations):
            ranking = sorted(by_fitness)[:size]
            if ranking[0][0] == lower_bound:
                break
            by_fitness = {fitness: by_fitness[fitness] for fitness in ranking}
            # Choose the receiver by binary tournament selection.
            rank_a, rank_b, donor_rank = self.random.integers(len(ranking), size=3)
            child = self.mutate(
                self.cross(
                    by_fitness[ranking[min(rank_a, rank_b)]],
                    by_fitness[ranking[donor_rank]],
                )
            )
            by_fitness[self.fitness(child)] = child
        return [by_fitness[fitness] for fitness in sorted(by_fitness)[:size]]

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Return (bin count, negated sum of squared loads). Lower is better; squaring rewards concentrated slack."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop overlapping receiver bins, and repack displaced items with best fit.

        Donor bins are sampled with weights based on the slack of the receiver bins that hold their items.
        """
        loads = self._loads(donor)
        receiver_slack = np.bincount(
            donor, (self.capacity - self._loads(receiver))[receiver]
        )
        well_filled = np.flatnonzero(loads >= np.median(loads))
        injected = self._draw(
            well_filled, receiver_slack[well_filled] + 1, _INJECTED_BINS
        )
        items = np.flatnonzero(np.isin(donor, injected))
        child = _remove_bins(receiver, receiver[items])
        child[items] = (
            child.max() + 1 + np.searchsorted(np.sort(injected), donor[items])
        )
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a sample of underfilled and random bins, and repack their items into new bins."""
        slack = self.capacity - self._loads(packing)
        bins = np.arange(len(slack))
        underfilled_bins = self._draw(bins, slack + 0.01, _EMPTIED_BINS)
        random_bins = self.random.choice(bins, _EMPTIED_BINS)
        return self._fill_bins(
            _remove_bins(packing, np.concatenate([underfilled_bins, random_bins]))
        )

    def _draw(
        self, bins: np.ndarray, weights: np.ndarray, max_count: int
    ) -> np.ndarray:
        count = min(len(bins), self.random.integers(max_count // 4, max_count + 1))
        return self.random.choice(bins, count, replace=False, p=weights / weights.sum())

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _unplaced_longest_first(self, packing: np.ndarray, jitter: float) -> np.ndarray:
        items = np.flatnonzero(packing == _UNPLACED)
        jittered_lengths = self.lengths[items] * self.random.uniform(
            1 - jitter, 1, len(items)
        )
        return items[np.argsort(-jittered_lengths, kind="stable")]

    def _best_fit(self, packing: np.ndarray, jitter: float = 0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the bin with the tightest fit."""
        items = self._unplaced_longest_first(packing, jitter)
        slack = self.capacity - self._loads(packing)
        usable = np.flatnonzero(slack >= self.lengths[items].min(initial=self.capacity))
        open_bins = sorted(zip(slack[usable].tolist(), usable.tolist()))
        num_bins = len(slack)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            index = bisect_left(open_bins, (length, 0))
            if index == len(open_bins):
                open_bins.append((self.capacity, num_bins))
                num_bins += 1
            bin_slack, bin_id = open_bins.pop(index)
            packing[item] = bin_id
            insort(open_bins, (bin_slack - length, bin_id))
        return packing

    def _fill_bins(self, packing: np.ndarray) -> np.ndarray:
        """Repeatedly open a bin for the longest unplaced item and fill it by solving subset sum over the rest."""
        items = self._unplaced_longest_first(packing, _LENGTH_JITTER)
        unplaced = dict(zip(items.tolist(), self.lengths[items].tolist()))
        next_bin = packing.max() + 1
        while unplaced:
            first_item = next(iter(unplaced))
            subset = _solve_subset_sum(
                unplaced, self.capacity - unplaced.pop(first_item)
            )
            packing[[first_item, *subset]] = next_bin
            next_bin += 1
            for item in subset:
                del unplaced[item]
        return packing


def _solve_subset_sum(lengths: dict[int, int], capacity: int) -> list[int]:
    """Return the items with the largest total length within `capacity`. Bit n of `sums` marks n as reachable."""
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for item, length in lengths.items():
        if length <= capacity:
            history.append((item, sums))
            sums |= sums << length & capacity_mask
            if sums >> capacity:
                break
    remaining, subset = sums.bit_length() - 1, []
    for item, previous_sums in reversed(history):
        if not previous_sums >> remaining & 1:
            subset.append(item)
            remaining -= lengths[item]
    return subset


def _remove_bins(packing: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return a copy with the items in `bin_ids` marked unplaced and the remaining bins renumbered."""
    keep_mask = np.ones(packing.max() + 1, bool)
    keep_mask[bin_ids] = False
    return np.where(keep_mask, np.cumsum(keep_mask) - 1, _UNPLACED).astype(np.int32)[
        packing
    ]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    counts = np.bincount(lengths, minlength=capacity + 2)
    item_suffix_sums = np.cumsum(counts[::-1])[::-1]
    token_suffix_sums = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
    # An item that leaves less than `min_length` free cannot share a bin with any item of at least that length.
    min_length = np.arange(1, (capacity + 1) // 2 + 1)
    large_cutoff = capacity - min_length + 1
    bounds = (
        item_suffix_sums[large_cutoff]
        - (token_suffix_sums[large_cutoff] - token_suffix_sums[min_length]) // capacity
    )
    return int(max(bounds.max(), item_suffix_sums[capacity // 2 + 1]))
