"""Tests for LASSO, random forests and ReliefF against optimality conditions and reference implementations."""

from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from snpwinnow.operators.selection import evaluation
from snpwinnow.operators.selection.evaluation import RATE_COLUMNS, CausalVariants
from snpwinnow.operators.selection.fits import (
    POOLED_FIT_KEY,
    STUDY_FIT_KEY,
    pooled_fits,
    study_fits,
)
from snpwinnow.queries import selection as queries
from snpwinnow.queries.selection_sql import MATRIX_CELLS, SAMPLE_VECTORS
from snpwinnow.queries.settings import CAUSAL_VARIANTS
from tests.support import make_df, collect_sorted_rows, run_sql


@cache
def _load_design_matrices(
    folder: str, pooled: bool
) -> dict[tuple, tuple[pd.DataFrame, np.ndarray]]:
    """Return each fit's feature matrix (one named column per variant) and targets, sorted bytewise by sample ID."""
    vectors = run_sql(
        f"{SAMPLE_VECTORS} ORDER BY sample_id, study_id", folder
    ).to_pandas()
    cells = run_sql(MATRIX_CELLS, folder).to_pandas()
    designs = {}
    for key, fit in vectors.groupby(POOLED_FIT_KEY if pooled else STUDY_FIT_KEY):
        fit_cells = cells if pooled else cells[cells.study_id == key[0]]
        matrix = fit_cells.pivot(
            index=["study_id", "sample_id"], columns="variant_id", values="dosage"
        )
        features = (
            matrix.fillna(matrix.mean())
            .fillna(0)
            .loc[list(zip(fit.study_id, fit.sample_id))]
        )
        designs[key] = features, fit.y.to_numpy()
    return designs


def _collect_fit_results(
    spark, folder: str, query
) -> list[tuple[pd.DataFrame, pd.DataFrame, np.ndarray]]:
    """Run the query and return the result rows, features and targets for each fit."""
    result = query(spark, folder).toArrow().to_pandas()
    pooled = "study_id" not in result
    groups = dict(list(result.groupby(POOLED_FIT_KEY if pooled else STUDY_FIT_KEY)))
    designs = _load_design_matrices(folder, pooled)
    assert groups.keys() == designs.keys()
    assert not pooled or all(
        set(groups[key].n_samples) == {len(y)} for key, (_, y) in designs.items()
    )
    return [(groups[key], *design) for key, design in designs.items()]


def _make_study_lines(spark, x: np.ndarray, y: np.ndarray):
    def format_lines(rows: dict[str, np.ndarray]) -> list[tuple]:
        records = [
            ["x", *(f"s{n:05d}" for n in range(len(y)))],
            *([name, *map(str, row)] for name, row in rows.items()),
        ]
        return [
            (1, line_no, "\t".join(fields)) for line_no, fields in enumerate(records)
        ]

    variants = {f"v{n:04d}": column for n, column in enumerate(x.T)}
    return make_df(spark, "matrix_lines", format_lines(variants)), make_df(
        spark, "phenotype_lines", format_lines({"trait": y})
    )


def _assert_optimal(
    x: np.ndarray, y: np.ndarray, alphas: np.ndarray, path: np.ndarray
) -> None:
    np.testing.assert_allclose(
        alphas, np.abs(x.T @ y).max() / len(y) * 5e-5 ** np.linspace(0, 1, 100)
    )
    gradients = (y - path @ x.T) @ x / len(y)
    kkt_bounds = alphas[:, None] * np.where(path == 0, 1.001, 0.001)
    assert (np.abs(gradients - alphas[:, None] * np.sign(path)) <= kkt_bounds).all()
    assert not path[0].any()


def _reference_forest_importances(
    x: np.ndarray, y: np.ndarray, n_trees: int
) -> np.ndarray:
    """Compute feature importances from recursively grown trees, breaking ties between splits uniformly at random."""
    rng = np.random.default_rng(7)
    splits = [
        (variant, value)
        for variant in range(x.shape[1])
        for value in np.unique(x[:, variant])
    ]
    split_masks = np.array([x[:, variant] <= value for variant, value in splits])
    split_variants = np.array(splits, int)[:, 0]

    def sum_squared_errors(masks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        means = masks @ targets / np.maximum(masks.sum(axis=1), 1)
        return (masks * (targets - means[:, None]) ** 2).sum(axis=1)

    def grow_tree(samples: np.ndarray, depth: int) -> np.ndarray:
        if depth == 0 or len(set(y[samples])) < 2:
            return np.zeros(x.shape[1])
        is_left = split_masks[:, samples]
        targets = y[samples]
        gains = (
            targets.var() * len(targets)
            - sum_squared_errors(is_left, targets)
            - sum_squared_errors(~is_left, targets)
        )
        best_split = rng.choice(np.flatnonzero(gains >= gains.max() - 1e-9))
        node_importances = (
            np.eye(x.shape[1])[split_variants[best_split]]
            * gains[best_split]
            * (gains[best_split] > 1e-9)
        )
        return (
            node_importances
            + grow_tree(samples[is_left[best_split]], depth - 1)
            + grow_tree(samples[~is_left[best_split]], depth - 1)
        )

    tree_importances = [
        grow_tree(rng.integers(len(y), size=len(y)), 2) for _ in range(n_trees)
    ]
    return np.mean(
        [scores / scores.sum() for scores in tree_importances if scores.any()]
        or [np.zeros(x.shape[1])],
        axis=0,
    )


def _reference_relieff_scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    scores = np.zeros(x.shape[1])
    is_discrete = len(set(y)) <= 10
    for sample in range(len(y)):
        mismatches = x != x[sample]
        neighbors = np.array(
            [
                n
                for n in np.argsort(mismatches.sum(axis=1), kind="stable")
                if n != sample
            ],
            int,
        )
        is_hit = (
            y[neighbors] == y[sample]
            if is_discrete
            else np.abs(y[neighbors] - y[sample]) < y.std(ddof=1)
        )
        for sign, nearest in (
            (-1, neighbors[is_hit][:100]),
            (1, neighbors[~is_hit][:100]),
        ):
            scores += sign * mismatches[nearest].mean(axis=0) if len(nearest) else 0
    return scores / len(y)


@pytest.mark.parametrize("query", [queries.lasso_path, queries.lasso_pooled])
def test_lasso_paths_are_optimal(spark, data_dir, query):
    for rows, x, y in _collect_fit_results(spark, data_dir, query):
        path = rows.pivot(index="step", columns="variant_id", values="coef")[x.columns]
        _assert_optimal(
            x.to_numpy(),
            y,
            rows.groupby("step").alpha.first().to_numpy(),
            path.to_numpy(),
        )


def test_lasso_selection_matches_final_path_step(spark, awkward_dir):
    path = collect_sorted_rows(
        queries.lasso_path(spark, awkward_dir).where("coef != 0"),
        *STUDY_FIT_KEY,
        "variant_id",
        "step",
        "coef",
    )
    steps = {
        key: [row[3:] for row in rows]
        for key, rows in groupby(path, lambda row: row[:3])
    }
    expected = [
        (*key, rows[-1][1], rows[0][0])
        for key, rows in steps.items()
        if rows[-1][0] == 99
    ]
    assert (
        collect_sorted_rows(queries.lasso_selected(spark, awkward_dir).drop("outcome"))
        == expected
    )


@pytest.mark.parametrize("query", [queries.forest_importance, queries.forest_pooled])
def test_forest_importances_match_reference(spark, data_dir, query):
    for rows, x, y in _collect_fit_results(spark, data_dir, query):
        importances = rows.set_index("variant_id").importance[x.columns].to_numpy()
        expected = _reference_forest_importances(x.to_numpy(), y, 300)
        assert importances.sum() == pytest.approx(expected.sum())
        assert importances.min() >= 0 and not importances[x.nunique() == 1].any()
        np.testing.assert_allclose(importances, expected, atol=0.1)


def test_forest_importances_are_deterministic(spark, data_dir):
    first, second = (
        collect_sorted_rows(queries.forest_importance(spark, data_dir))
        for _ in range(2)
    )
    assert first == second


def test_pooled_relieff_is_exact_when_every_sample_is_an_anchor(spark, data_dir):
    for rows, x, y in _collect_fit_results(
        spark, data_dir, queries.relieff_pooled_estimate
    ):
        scores = rows.set_index("variant_id").score[x.columns]
        np.testing.assert_allclose(
            scores, _reference_relieff_scores(x.to_numpy(), y), atol=1e-12
        )


def test_computes_metrics_for_above_mean_selection(spark):
    scores_by_trait = {"mixed": [4, 4, -4, 0, 4, 0], "even": [0.1] * 6}
    rows = [
        (1, trait, str(n), float(score))
        for trait, scores in scores_by_trait.items()
        for n, score in enumerate(scores)
    ]
    scores = make_df(
        spark, "study_id bigint, trait_id string, variant_id string, score double", rows
    )
    metrics = evaluation.selection_metrics(
        evaluation.select_above_mean(scores), CausalVariants(["0", "1"], ["2", "3"])
    )
    assert collect_sorted_rows(metrics) == [
        (1, "even", 0, 0, 0, 0),
        (1, "mixed", 4, 1, 0.5, 0.25),
    ]
    assert collect_sorted_rows(evaluation.study_metrics(metrics)) == [
        (1, 2, 0.5, 0.25, 0.125)
    ]


def test_evaluation_metrics_are_consistent_with_scores(spark, awkward_dir):
    def compute_rates(scores: pd.DataFrame, selected: pd.Series) -> pd.DataFrame:
        additive, epistatic = (
            selected & scores.variant_id.isin(ids) for ids in CAUSAL_VARIANTS
        )
        counts = (
            scores[STUDY_FIT_KEY]
            .assign(a=additive, e=epistatic, n=selected)
            .groupby(STUDY_FIT_KEY)
            .sum()
        )
        false_discovery_rate = (counts.n - counts.a - counts.e) / counts.n.clip(lower=1)
        return pd.DataFrame(
            dict(zip(RATE_COLUMNS, (counts.a / 2, counts.e / 2, false_discovery_rate)))
        )

    def compute_above_mean_rates(query, column: str) -> pd.DataFrame:
        scores = (
            query(spark, awkward_dir)
            .selectExpr("*", f"abs({column}) AS magnitude")
            .toArrow()
            .to_pandas()
        )
        return compute_rates(
            scores,
            scores.magnitude
            > scores.groupby(STUDY_FIT_KEY).magnitude.transform("mean"),
        )

    final_step = (
        queries.lasso_path(spark, awkward_dir).where("step = 99").toArrow().to_pandas()
    )
    expected = {
        "lasso": compute_rates(final_step, final_step.coef != 0),
        "forest": compute_above_mean_rates(queries.forest_importance, "importance"),
        "relieff": compute_above_mean_rates(queries.relieff_scores, "score"),
    }
    for name, query in {
        "lasso": queries.evaluate_lasso,
        "forest": queries.evaluate_forest,
    }.items():
        study_rates = expected[name].groupby("study_id").mean().reset_index()
        np.testing.assert_allclose(
            collect_sorted_rows(query(spark, awkward_dir), "study_id", *RATE_COLUMNS),
            study_rates,
        )
    selections = (
        queries.evaluate_study_folder(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index(STUDY_FIT_KEY)
        .sort_index()
    )
    for name, rows in selections.groupby("selector"):
        np.testing.assert_allclose(rows[RATE_COLUMNS], expected[name])
        assert dict(rows.n_samples) == {
            key: len(y)
            for key, (_, y) in _load_design_matrices(awkward_dir, False).items()
        }
    lasso_variants = (
        final_step[final_step.coef != 0]
        .groupby(STUDY_FIT_KEY)
        .variant_id.agg(lambda ids: ",".join(sorted(ids)))
    )
    assert dict(selections[selections.selector == "lasso"].selected) == {
        key: lasso_variants.get(key, "") for key in selections.index
    }
    comparison = collect_sorted_rows(queries.compare_selectors(spark, awkward_dir))
    assert comparison == [
        (name, len(fits), *map(pytest.approx, fits.mean()))
        for name, fits in sorted(expected.items())
    ]
