"""Tests for the pairwise variant interaction scan, checked against ordinary least squares (OLS)."""

import math
from itertools import combinations

import numpy as np
import pytest

from snpwinnow.kernels.interactions import two_sided_p_value
from snpwinnow.operators.selection.fits import STUDY_FIT_KEY
from snpwinnow.queries import selection as queries
from snpwinnow.queries.selection_sql import (
    MATRIX_CELLS,
    SAMPLE_VECTORS,
    SCORES_ABOVE_MEAN,
)
from tests.support import run_sql


def _two_sided_p_value(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by finite trig series (Abramowitz and Stegun, 26.7.3 and 26.7.4)."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    term, series = math.cos(angle) ** (dof % 2), 0.0
    for power in range(dof % 2, dof - 1, 2):
        series = series + term
        term = term * math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return 1 - (
        (angle + math.sin(angle) * series) * 2 / math.pi
        if dof % 2
        else math.sin(angle) * series
    )


def _fit_interaction_model(
    a: np.ndarray, b: np.ndarray, y: np.ndarray
) -> tuple[int, float, float]:
    non_missing = ~np.isnan(a + b)
    x = np.column_stack([np.ones_like(a), a, b, a * b])[non_missing]
    y = y[non_missing]
    if len(y) <= 4 or np.linalg.matrix_rank(x) < 4:
        return len(y), np.nan, np.nan
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    if rss <= 1e-9 * y @ y:
        return len(y), np.nan, np.nan
    std_error = math.sqrt(rss / (len(y) - 4) * np.linalg.inv(x.T @ x)[3, 3])
    return (
        len(y),
        coefficients[3],
        _two_sided_p_value(coefficients[3] / std_error, len(y) - 4),
    )


@pytest.mark.parametrize("freedom", [1, 2, 7, 150, 20_000])
def test_p_values_match_reference(freedom):
    t = np.array([0, 1e-9, 0.3, 1, 1.7, 1.75, 4, 30, 1e6])
    actual = two_sided_p_value(t**2, np.full(len(t), float(freedom)))
    np.testing.assert_allclose(
        actual, [_two_sided_p_value(value, freedom) for value in t], rtol=0, atol=1e-10
    )


def test_p_values_match_normal_approximation_for_large_cohorts():
    t = np.linspace(0, 5, 20_000)
    actual = two_sided_p_value(t**2, np.full(len(t), 1e7))
    np.testing.assert_allclose(
        actual, [math.erfc(value / math.sqrt(2)) for value in t], rtol=0, atol=1e-7
    )


def test_interaction_scan_matches_ols_for_every_pair(spark, data_dir):
    scan = queries.pair_interaction_scan(spark, data_dir).toArrow().to_pandas()
    actual = dict(list(scan.sort_values(["v1", "v2"]).groupby(STUDY_FIT_KEY)))
    cells, vectors = (
        run_sql(sql, data_dir).to_pandas() for sql in (MATRIX_CELLS, SAMPLE_VECTORS)
    )
    selected = {
        tuple(row.values())[:3]
        for row in run_sql(SCORES_ABOVE_MEAN, data_dir).to_pylist()
    }
    assert actual.keys() == vectors.groupby(STUDY_FIT_KEY).groups.keys()
    for key, fit in vectors.groupby(STUDY_FIT_KEY):
        matrix = cells[cells.study_id == key[0]].pivot(
            index="sample_id", columns="variant_id", values="dosage"
        )
        dosages = {
            name: column.to_numpy(float)
            for name, column in matrix.loc[fit.sample_id].items()
        }
        pairs, rows = list(combinations(sorted(dosages), 2)), actual[key]
        n, beta, p_value = np.array(
            [
                _fit_interaction_model(dosages[a], dosages[b], fit.y.to_numpy())
                for a, b in pairs
            ]
        ).T
        assert list(zip(rows.v1, rows.v2)) == pairs
        np.testing.assert_allclose(
            rows[["n", "beta", "p_value"]].T, [n, beta, p_value], rtol=1e-9, atol=1e-10
        )
        np.testing.assert_allclose(
            rows.p_adjusted, np.minimum(1, rows.p_value * np.isfinite(p_value).sum())
        )
        assert list(rows.kept) == [
            (*key, a) in selected and (*key, b) in selected for a, b in pairs
        ]
