"""A bounded knapsack solver over the signed difference from a budget, for use inside tasks.

See Pisinger, "Linear Time Algorithms for Knapsack Problems with Bounded Weights" (1999). Any optimal
solution can be reached from a nearby one by adding items while the total is within the budget and
removing items while it is over. The DP table therefore spans twice the longest item, regardless of
the budget.
"""

import numpy as np

_UNREACHABLE = np.iinfo(np.int64).max


def find_best_exchange(
    lengths: np.ndarray, taken: np.ndarray, available: np.ndarray, excess: int
) -> np.ndarray:
    """Return the change in item count per length that brings the total closest to the budget.

    The ``taken`` items exceed the budget by ``excess``, and the ``available`` items may be added.
    """
    table = _KnapsackTable(lengths, taken, excess)
    for length_index, count in enumerate(available):
        for _ in range(count):
            if table.is_met() or not table.add(length_index):
                break
    return table.best_change()


class _KnapsackTable:
    """DP table holding, for each total, the moves that reach it using the shortest prefix of taken items.

    Taken items are considered for removal in order, so a shorter prefix leaves more candidates.
    """

    def __init__(self, lengths: np.ndarray, taken: np.ndarray, excess: int) -> None:
        self._lengths = lengths
        self._taken = taken
        self._ends = np.cumsum(taken)
        self._budget = max(int(lengths.max()), abs(excess))
        self._slack = int(np.gcd.reduce(lengths)) // 2
        self._passed = np.full(2 * self._budget + 1, _UNREACHABLE)
        self._passed[self._budget + excess] = 0
        self._moves: dict[int, tuple] = {}
        self._remove_from(np.array([self._budget + excess]))

    def is_met(self) -> bool:
        """Return whether a reachable total is optimal: within half the lengths' GCD of the budget."""
        near_budget = self._passed[
            self._budget - self._slack : self._budget + self._slack + 1
        ]
        return near_budget.min() < _UNREACHABLE

    def add(self, length_index: int) -> bool:
        """Try adding one item and return whether any total improved.

        If none did, further items of the same length will not help either.
        """
        within_budget = np.flatnonzero(self._passed[: self._budget + 1] < _UNREACHABLE)
        improved = self._move(
            within_budget, length_index, 1, self._passed[within_budget]
        )
        self._remove_from(improved)
        return len(improved) > 0

    def best_change(self) -> np.ndarray:
        """Return the net count changes for the total closest to the budget. Ties go to the lower total."""
        reachable = np.flatnonzero(self._passed < _UNREACHABLE)
        moves = self._moves.get(reachable[np.abs(reachable - self._budget).argmin()])
        deltas = np.zeros(len(self._lengths), np.int64)
        while moves:
            moves, length_index, sign = moves
            deltas[length_index] += sign
        return deltas

    def _remove_from(self, totals: np.ndarray) -> None:
        over_budget = totals[totals > self._budget]
        for length_index in np.flatnonzero(self._taken):
            if not len(over_budget) or self.is_met():
                return
            start = self._ends[length_index] - self._taken[length_index]
            end = self._ends[length_index]
            frontiers = [over_budget]
            while len(eligible := frontiers[-1][self._passed[frontiers[-1]] < end]):
                improved = self._move(
                    eligible,
                    length_index,
                    -1,
                    np.maximum(self._passed[eligible], start) + 1,
                )
                frontiers.append(improved[improved > self._budget])
            over_budget = np.unique(np.concatenate(frontiers))

    def _move(
        self, totals: np.ndarray, length_index: int, sign: int, prefix_sizes: np.ndarray
    ) -> np.ndarray:
        """Add or remove one item at each total, and return the resulting totals that improved."""
        targets = totals + sign * self._lengths[length_index]
        is_better = prefix_sizes < self._passed[targets]
        moves = [
            (self._moves.get(total), length_index, sign)
            for total in totals[is_better].tolist()
        ]
        self._moves.update(zip(targets[is_better].tolist(), moves))
        self._passed[targets[is_better]] = prefix_sizes[is_better]
        return targets[is_better]
