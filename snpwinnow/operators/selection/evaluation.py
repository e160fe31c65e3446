"""Select variants by score and evaluate the selections against known causal variants.

Scores have one row per fit and variant, with ``idx, variant_id, score``. Selection rules add a ``selected`` column
instead of filtering rows, so a fit that selects nothing is still included in the means.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, expr, when

from snpwinnow.operators.numbering import number_rows
from snpwinnow.operators.selection.fits import STUDY_FIT_KEY
from snpwinnow.partitioning import skew_join

RATE_COLUMNS = ["tpr_add", "tpr_epi", "fpr"]

# Floating-point rounding can make the mean of identical values slightly smaller than the values themselves.
_ROUNDING_TOLERANCE = 1e-12


class CausalVariants(NamedTuple):
    """Ground-truth ids of the variants with an additive or epistatic effect on a trait. The sets are disjoint."""

    additive: Sequence[str]
    epistatic: Sequence[str]

    def outcome(self) -> Column:
        """Return a column that classifies ``variant_id`` as ``additive``, ``epistatic`` or ``false`` (not causal)."""
        variant_id = col("variant_id")
        is_additive = variant_id.isin(list(self.additive))
        is_epistatic = variant_id.isin(list(self.epistatic))
        return (
            when(is_additive, "additive")
            .when(is_epistatic, "epistatic")
            .otherwise("false")
            .alias("outcome")
        )


def select_nonzero(scores: DataFrame) -> DataFrame:
    """Select the variants whose score is not zero."""
    return scores.selectExpr("*", "score != 0 AS selected")


def select_above_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    """Select the variants whose signed score is strictly above a threshold."""
    return scores.withColumn("selected", col("score") > threshold)


def select_above_mean(
    scores: DataFrame, keys: Sequence[str] = STUDY_FIT_KEY
) -> DataFrame:
    """Select the variants whose absolute score is strictly above ``cutoff``, the fit's mean absolute score."""
    with_cutoff = scores.withColumn(
        "cutoff", expr("avg(abs(score))").over(Window.partitionBy(*keys))
    )
    return with_cutoff.selectExpr(
        "*", f"abs(score) > cutoff * (1 + {_ROUNDING_TOLERANCE}D) AS selected"
    )


def lookup_features(scores: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Filter scores to the variants at the given 0-based indices within each study."""
    return scores.filter(col("idx").isin(list(indices)))


def describe_scores(
    scores: DataFrame, keys: Sequence[str] = STUDY_FIT_KEY
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles of each fit's absolute scores."""
    summary = scores.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr("avg(abs(score)) AS mean_score"),
        expr("stddev_samp(abs(score)) AS std_score"),
        expr("percentile(abs(score), array(0D, 0.25D, 0.5D, 0.75D, 1D)) AS q"),
    )
    quartiles = [
        f"q[{i}] AS {name}"
        for i, name in enumerate(["min_score", "q1", "q2", "q3", "max_score"])
    ]
    return summary.selectExpr("*", *quartiles).drop("q")


def selection_metrics(
    selection: DataFrame, causal: CausalVariants, keys: Sequence[str] = STUDY_FIT_KEY
) -> DataFrame:
    """Compute ``n_selected, tpr_add, tpr_epi, fpr`` per fit.

    ``tpr_add`` and ``tpr_epi`` are the true positive rates for the two causal sets. ``fpr`` is the fraction of selected
    variants that are not causal, so it is strictly a false discovery proportion; it is 0 if nothing was selected.
    """

    def rate_sql(outcome: str, denominator: str) -> str:
        return f"coalesce(try_divide(count_if(selected AND outcome = '{outcome}'), {denominator}), 0)"

    return (
        selection.select(*keys, "selected", causal.outcome())
        .groupBy(*keys)
        .agg(
            expr("int(count_if(selected)) AS n_selected"),
            expr(f"{rate_sql('additive', str(len(set(causal.additive))))} AS tpr_add"),
            expr(
                f"{rate_sql('epistatic', str(len(set(causal.epistatic))))} AS tpr_epi"
            ),
            expr(f"{rate_sql('false', 'count_if(selected)')} AS fpr"),
        )
    )


def mean_metrics(metrics: DataFrame, *group_by: str) -> DataFrame:
    """Compute ``n_fits`` and the unweighted mean of each rate, grouped by the ``group_by`` columns."""
    return metrics.groupBy(*group_by).agg(
        expr("count(*) AS n_fits"), *(avg(rate).alias(rate) for rate in RATE_COLUMNS)
    )


def study_metrics(metrics: DataFrame) -> DataFrame:
    """Return ``study_id, n_traits`` and the mean of each rate over the study's traits."""
    return mean_metrics(metrics, "study_id").selectExpr(
        "study_id", "int(n_fits) AS n_traits", *RATE_COLUMNS
    )


def selection_stability(selection: DataFrame) -> DataFrame:
    """Count the fits that score and select each variant, and rank by selection frequency. Ties share a rank."""
    variant_stats = selection.groupBy("variant_id").agg(
        expr("count(*) AS n_fits"),
        expr("count_if(selected) AS n_selected"),
        expr("count(DISTINCT if(selected, study_id, NULL)) AS n_studies"),
        expr("count_if(selected) / count(*) AS selected_share"),
        expr("avg(score) AS mean_score"),
    )
    numbered, _ = number_rows(
        variant_stats.selectExpr("*", "-selected_share AS lack"),
        ["lack", "variant_id"],
        "place",
    )
    ranks = numbered.groupBy("selected_share").agg(
        expr("min(place) + 1 AS variant_rank")
    )
    return skew_join(numbered, ranks, "selected_share").select(
        *variant_stats.columns, "variant_rank"
    )
