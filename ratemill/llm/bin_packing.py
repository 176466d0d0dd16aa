"""A grouping genetic algorithm for bin packing a single pool of items (Falkenauer, 1996).

A packing is an array that maps each item to its zero-based bin index.
"""

from bisect import bisect_left, insort

import numpy as np

_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 8
# Maximum noise level for the initial population's longest-first order, relative to item length.
_INITIAL_POPULATION_NOISE = 0.05


class Island:
    """Evolves packings of items with the given `lengths`, each at most `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        volume_lower_bound = -(-int(self._lengths.sum()) // capacity)
        self._fewest_possible = max(
            volume_lower_bound, int((2 * self._lengths > capacity).sum())
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then variants with perturbed order."""
        empty_packing = np.full(len(self._lengths), -1)
        noise_levels = np.linspace(0, _INITIAL_POPULATION_NOISE, count)
        return [self._best_fit(empty_packing, noise) for noise in noise_levels]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Score by bin count, then prefer very full bins, since they leave others nearly empty."""
        loads = np.bincount(packing, self._lengths)
        return len(loads), -float(loads @ loads)

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the top `population_size` packings, best first.

        Generates `num_offspring` children, each replacing the worst packing. Stops early only if
        the best packing reaches the lower bound on the number of bins.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )
        for _ in range(num_offspring):
            if ranked[0][0][0] <= self._fewest_possible:
                break
            first_idx, second_idx, donor_idx = self._random.integers(
                len(ranked), size=3
            )
            child = self.crossover(
                ranked[min(first_idx, second_idx)][1], ranked[donor_idx][1]
            )
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                del ranked[population_size:]
        return [packing for _, packing in ranked[:population_size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a random sample of the donor's well-filled bins, intact, into the receiver.

        Receiver bins that now contain a duplicate item are removed. As a mutation, a few more are
        removed at random, weighted by free space. Displaced items are reinserted using best fit.
        """
        loads = np.bincount(donor, self._lengths)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.zeros(len(loads), bool)
        is_injected[
            self._random.choice(well_filled_bins, self._up_to(_MAX_INJECTED_BINS))
        ] = True
        injected_items = np.flatnonzero(is_injected[donor])

        free_space = self._capacity - np.bincount(receiver, self._lengths) + 1e-9
        is_removed = np.zeros(len(free_space), bool)
        is_removed[receiver[injected_items]] = True
        removal_probs = free_space / free_space.sum()
        is_removed[
            self._random.choice(
                len(free_space), self._up_to(_MAX_REMOVED_BINS), p=removal_probs
            )
        ] = True

        child = np.where(is_removed[receiver], -1, receiver)
        child[injected_items] = len(free_space) + donor[injected_items]
        return self._best_fit(child, 0.0)

    def _up_to(self, max_value: int) -> int:
        return int(self._random.integers(1, max_value + 1))

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item (bin -1), longest first, in the fullest bin where it fits."""
        is_used = np.bincount(partial_packing + 1)[1:] > 0
        packing = np.append(np.cumsum(is_used) - 1, -1)[partial_packing]
        free_space = self._capacity - np.bincount(packing + 1, self._lengths)[
            1:
        ].astype(np.int64)
        num_bins = len(free_space)
        # Encode each open bin as (free space << 32 | index) so a binary search finds the best fit.
        open_bins = np.sort(
            (free_space << 32 | np.arange(num_bins))[free_space > 0]
        ).tolist()

        unassigned = np.flatnonzero(packing < 0)
        sort_keys = self._lengths[unassigned] * (
            1 + noise * self._random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-sort_keys, kind="stable")]
        assigned_bins = []
        for encoded_length in (self._lengths[unassigned] << 32).tolist():
            idx = bisect_left(open_bins, encoded_length)
            if idx < len(open_bins):
                encoded_bin = open_bins.pop(idx) - encoded_length
            else:
                encoded_bin = (self._capacity << 32 | num_bins) - encoded_length
                num_bins += 1
            assigned_bins.append(encoded_bin & 0xFFFFFFFF)
            if encoded_bin >> 32:
                insort(open_bins, encoded_bin)
        packing[unassigned] = assigned_bins
        return packing
