"""Krylov acceleration of the random walk, using conjugate residuals with optimal trial vectors (CROP).

Each round is one fixed-point iteration of an affine map, and its *residual* is the change in the probability masses.
The next round starts from the weighted mean of recent iterates that minimises the residual (Ziolkowski et al.,
2008). The number of rounds then scales with the square root of ``1 / r`` instead of with ``1 / r``.

This needs no extra Spark job. Previous iterates are stored as columns of the walk's checkpoint, their inner products
are collected as metrics while it is written, and only a 3 x 3 system is solved on the Spark driver.
"""

import math
from itertools import combinations_with_replacement

import numpy as np

# Number of previous iterates to keep. A longer history has no benefit on a symmetric network.
HISTORY_DEPTH = 2

# A total residual below this is floating-point noise.
_NOISE_FLOOR = 2e-15

# Stop accelerating after this many consecutive rounds that do worse than plain iteration would have.
_MAX_STALLED_ROUNDS = 3


def least_residual_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination of vectors with the given Gram matrix."""
    scale = np.sqrt(np.maximum(gram_matrix.diagonal(), np.finfo(float).tiny ** 0.5))
    weights = (
        np.linalg.solve(
            gram_matrix / np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), 1 / scale
        )
        / scale
    )
    return weights / weights.sum()


class ResidualMinimizer:
    """Accelerate one lane (run) of a walk, where ``shrink`` bounds the contraction factor of a plain round.

    Generates SQL expressions over the checkpoint, using each state's ``degree``, the lane's ``mass`` and ``before``
    columns, and its own history columns.
    """

    def __init__(self, lane: int, shrink: float):
        self.lane, self._shrink = lane, shrink
        self._n_earlier = 0
        self._n_behind = 0
        self._promised = math.inf

    def products(self) -> str:
        """Return a SQL aggregate of the residuals' inner products.

        Dividing by the degree makes the walk approximately symmetric.
        """
        pairs = combinations_with_replacement(
            [residual for _, residual in self._results()], 2
        )
        return f"array({', '.join(f'sum({left} * {right} / degree)' for left, right in pairs)})"

    def helps(self, total_residual: float) -> bool:
        """Record the last round's total residual and return whether to keep accelerating.

        Falling back is safe because plain iteration converges from any starting point.
        """
        residual_bound = self._promised * self._shrink
        self._n_behind = self._n_behind + 1 if total_residual > residual_bound else 0
        self._promised = min(residual_bound, total_residual)
        return total_residual > _NOISE_FLOOR and self._n_behind < _MAX_STALLED_ROUNDS

    def next_start(self, inner_products: list[float]) -> dict[str, str]:
        """Return the lane's next-round SQL expressions by column name, given the result of :meth:`products`."""
        iterates = self._results()
        gram_matrix = np.zeros((len(iterates), len(iterates)))
        upper_indices = np.triu_indices(len(iterates))
        gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = inner_products
        weights = least_residual_weights(gram_matrix).tolist()
        optimal = [
            " + ".join(f"{weight}D * {term}" for weight, term in zip(weights, terms))
            for terms in zip(*iterates)
        ]
        history = [optimal, *iterates[1:]][:HISTORY_DEPTH]
        columns = {f"mass_{self.lane}": optimal[0]}
        self._n_earlier = len(history)
        for names, exprs in zip(self._results()[1:], history):
            columns |= zip(names, exprs)
        return columns

    def _results(self) -> list[tuple[str, str]]:
        """Return ``(mass, residual)`` SQL expressions for the last round, followed by the previous weighted means."""
        history = [
            (f"mean_{self.lane}_{lag}", f"residual_{self.lane}_{lag}")
            for lag in range(self._n_earlier)
        ]
        return [
            (f"mass_{self.lane}", f"(mass_{self.lane} - before_{self.lane})"),
            *history,
        ]
