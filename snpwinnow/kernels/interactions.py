"""Least-squares interaction tests for variant pairs, from sufficient statistics that are summed across sample blocks."""

import math
from itertools import count, product

import numpy as np

# The regressors 1, a, b and a * b for each of the nine joint dosages of a pair.
_DESIGN_MATRIX = np.array(
    [[1, a, b, a * b] for a, b in product(range(3), repeat=2)], float
)
_N_CELLS, _N_TERMS = _DESIGN_MATRIX.shape

# The rank of the design depends only on which joint dosages occur, so precompute it for every bitmask of them.
_CELL_BITS = 1 << np.arange(_N_CELLS)
_IS_FULL_RANK = (
    np.linalg.matrix_rank(
        _DESIGN_MATRIX * (np.arange(1 << _N_CELLS)[:, None] & _CELL_BITS > 0)[..., None]
    )
    == 4
)

# A fit is exact, with no error variance to test against, if its RSS is at most this fraction of the sum of squared y.
EXACT_FIT_TOLERANCE = 1e-9


def compute_pair_stats(
    codes: np.ndarray, y: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each pair of ``codes`` columns, return the count and ``y`` sum per joint dosage, and the sum of squares."""
    one_hot = (codes[:, :, None] == np.arange(3)).reshape(len(y), -1).astype(float)

    def sum_by_cell(weights: np.ndarray) -> np.ndarray:
        crosstab = (one_hot.T * weights @ one_hot).reshape(
            codes.shape[1], 3, codes.shape[1], 3
        )
        return crosstab[first, :, second, :].reshape(-1, _N_CELLS)

    return np.column_stack(
        [sum_by_cell(np.ones_like(y)), sum_by_cell(y), sum_by_cell(y * y).sum(axis=1)]
    )


def _incomplete_beta(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, one_minus_x: np.ndarray
) -> np.ndarray:
    """Evaluate the regularized incomplete beta function for ``x`` below the mean, by continued fraction (DLMF 8.17.22)."""
    fraction = np.ones_like(x)
    lentz_c = np.ones_like(x)
    lentz_d = np.zeros_like(x)
    # Track convergence per element: with many samples, rounding error keeps them from all converging on the same step.
    unconverged = np.ones(len(x), bool)
    for step in count(1):
        m = step // 2
        term = (
            (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            * x
            / ((a + step - 1) * (a + step))
        )
        lentz_c = 1 + term / lentz_c
        lentz_d = 1 / (1 + term * lentz_d)
        factor = np.where(unconverged, lentz_c * lentz_d, 1)
        fraction *= factor
        if step % 2 and not (unconverged := np.abs(factor - 1) > 1e-13).any():
            break
    shapes, shape_indices = np.unique(a + 1j * b, return_inverse=True)
    log_beta = np.array(
        [
            math.lgamma(s.real) + math.lgamma(s.imag) - math.lgamma(s.real + s.imag)
            for s in shapes
        ]
    )
    return x**a * one_minus_x**b / np.exp(log_beta)[shape_indices] / (a * fraction)


def two_sided_p_value(t_squared: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value for a squared Student's t statistic with ``dof`` degrees of freedom."""
    x = dof / (dof + t_squared)
    one_minus_x = t_squared / (dof + t_squared)
    a = dof / 2
    direct = x < (a + 1) / (a + 2.5)
    beta_args = (
        np.where(direct, a, 0.5),
        np.where(direct, 0.5, a),
        np.where(direct, x, one_minus_x),
        np.where(direct, one_minus_x, x),
    )
    tail = _incomplete_beta(*beta_args)
    return np.where(direct, tail, 1 - tail)


def fit_interaction_terms(
    pair_stats: np.ndarray, y_offset: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``n, beta, p_value`` from :func:`compute_pair_stats` of ``y - y_offset``; NaN for untestable pairs."""
    counts = pair_stats[:, :_N_CELLS]
    y_sums = pair_stats[:, _N_CELLS:-1]
    sum_squares = pair_stats[:, -1]
    n = counts.sum(axis=1)
    is_solvable = (n > _N_TERMS) & _IS_FULL_RANK[(counts > 0) @ _CELL_BITS]
    gram = (
        counts
        @ (_DESIGN_MATRIX[:, :, None] * _DESIGN_MATRIX[:, None]).reshape(_N_CELLS, -1)
    ).reshape(-1, _N_TERMS, _N_TERMS)
    gram_inv = np.linalg.inv(
        np.where(is_solvable[:, None, None], gram, np.eye(_N_TERMS))
    )
    coefficients = (gram_inv @ (y_sums @ _DESIGN_MATRIX)[..., None])[..., 0]

    # The residual sum of squares is the within-cell sum of squares plus the lack of fit of the cell means.
    means = y_sums / np.maximum(counts, 1)
    rss = (
        sum_squares
        - (y_sums * means).sum(axis=1)
        + (counts * (means - coefficients @ _DESIGN_MATRIX.T) ** 2).sum(axis=1)
    )
    is_testable = is_solvable & (
        rss
        > EXACT_FIT_TOLERANCE
        * (sum_squares + y_offset * (2 * y_sums.sum(axis=1) + n * y_offset))
    )
    beta = np.where(is_testable, coefficients[:, -1], np.nan)
    p_value = np.full(len(n), np.nan)
    dof = n[is_testable] - _N_TERMS
    variance = rss[is_testable] / dof * gram_inv[is_testable, -1, -1]
    p_value[is_testable] = two_sided_p_value(beta[is_testable] ** 2 / variance, dof)
    return n.astype(np.int32), beta, p_value
