"""Compute allele counts and frequencies from :func:`snpwinnow.operators.genotypes.calls.genotype_counts` output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.operators.genotypes.calls import VARIANT_KEY


def allele_copies(counts: DataFrame) -> DataFrame:
    """Return ``shard, ordinal, allele, copies``, counting both tokens of an incomplete call as a null allele."""
    return (
        counts.selectExpr(
            *VARIANT_KEY,
            "n",
            "'0' IN (a1, a2) AS incomplete",
            "explode(array(a1, a2)) AS token",
        )
        .groupBy(*VARIANT_KEY, expr("if(incomplete, NULL, token) AS allele"))
        .agg(expr("sum(n) AS copies"))
    )


def summarize_alleles(counts: DataFrame) -> DataFrame:
    """Return ``shard, ordinal, major, minor, maf, n_alleles, n_called, n_missing`` for each variant.

    If two alleles are tied, the one that sorts first alphabetically is the minor allele.
    """
    return (
        allele_copies(counts)
        .groupBy(*VARIANT_KEY)
        .agg(
            expr(
                "sort_array(collect_list(if(allele IS NULL, NULL, struct(copies, allele))), false) AS ranked"
            ),
            expr("sum(if(allele IS NULL, 0, copies)) div 2 AS n_called"),
            expr("sum(if(allele IS NULL, copies, 0)) div 2 AS n_missing"),
        )
        .selectExpr(
            *VARIANT_KEY,
            "get(ranked, 0).allele AS major",
            "get(ranked, 1).allele AS minor",
            "try_divide(coalesce(get(ranked, 1).copies, 0), 2 * n_called) AS maf",
            "size(ranked) AS n_alleles",
            "n_called",
            "n_missing",
        )
    )


def allele_frequencies(counts: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the :func:`summarize_alleles` statistics keyed by ``variant_id``, for variants that have calls."""
    variant_ids = variants.select("variant_id", *VARIANT_KEY).hint("shuffle_hash")
    return variant_ids.join(summarize_alleles(counts), VARIANT_KEY).drop(*VARIANT_KEY)
