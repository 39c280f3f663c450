"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0.
Genes are whole bins rather than individual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
# Maximum number of bins injected by a crossover and removed by a mutation, respectively.
_INJECTED_BINS = 16
_DISSOLVED_BINS = 6


class Island:
    """Evolves packings of items with the given sizes into bins of equal capacity."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        # Lower bound: enough bins for the total size, and one for each item over half the capacity.
        self.fewest_bins = max(
            -(-self._sizes.sum() // capacity), (2 * sizes > capacity).sum()
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasingly noisy sort keys.

        The first packing uses no noise. If a packing is optimal, it is returned alone.
        """
        packings = []
        for noise in np.linspace(0, 1, population_size):
            sort_keys = self._sizes * self._random.lognormal(0, noise, len(self._sizes))
            empty_packing = np.full(len(self._sizes), _UNASSIGNED)
            packings.append(
                self._best_fit(empty_packing, np.argsort(-sort_keys, kind="stable"))
            )
            if self.is_optimal(packings[-1]):
                return packings[-1:]
        return packings

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it best first. Better children replace the worst."""
        # Deduplicate by cost so that clones do not take over the population.
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_children):
            ranked = sorted(population)[:population_size]
            if self.is_optimal(population[ranked[0]]):
                break
            population = {cost: population[cost] for cost in ranked}
            # Choose the receiver by binary tournament selection.
            first, second, donor = self._random.integers(len(ranked), size=3)
            child = self.cross(
                population[ranked[min(first, second)]], population[ranked[donor]]
            )
            child = self.mutate(child)
            population.setdefault(self.cost(child), child)
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then uneven loads, which are closer to freeing one."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self.fewest_bins

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject the donor's fullest bins, and repack the receiver's bins that held their items.

        Ties between equally full bins are broken randomly, favoring those whose items the receiver
        packs worst.
        """
        slack = np.bincount(donor, (self._capacity - self._loads(receiver))[receiver])
        ranked_bins = np.lexsort(
            (-(slack + 1) * self._random.random(len(slack)), -self._loads(donor))
        )
        injected = np.isin(
            donor, ranked_bins[: self._random.integers(_INJECTED_BINS) + 1]
        )
        child = np.where(np.isin(receiver, receiver[injected]), _UNASSIGNED, receiver)
        child[injected] = donor[injected] + receiver.max() + 1
        return self._repack(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by free capacity, and repack their items."""
        slack = self._capacity - self._loads(packing)
        order = np.argsort(self._random.exponential(size=len(slack)) / (slack + 0.1))
        removed_bins = order[: self._random.integers(2, _DISSOLVED_BINS + 1)]
        return self._repack(
            np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing)
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self._sizes)[1:].astype(np.int64)

    def _repack(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return self._best_fit(
            packing, unassigned[np.argsort(-self._sizes[unassigned], kind="stable")]
        )

    def _best_fit(self, packing: np.ndarray, unassigned: np.ndarray) -> np.ndarray:
        """Place each unassigned item, in the given order, in the fullest bin that can hold it."""
        slacks = self._capacity - self._loads(packing)
        usable = np.flatnonzero(
            slacks >= self._sizes[unassigned].min(initial=self._capacity)
        )
        open_bins = sorted(zip(slacks[usable].tolist(), usable.tolist()))
        num_bins, assignments = len(slacks), []
        for size in self._sizes[unassigned].tolist():
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                slack, bin_id = open_bins.pop(index)
            else:
                slack = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if slack > size:
                insort(open_bins, (slack - size, bin_id))
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
