"""Exact and approximate distinct counts for profiling input data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.functions.genome import strip_chr_prefix

# HyperLogLog sketches of 2**_SKETCH_BITS registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_counts(**named_dfs: DataFrame) -> DataFrame:
    """Return one row with the exact count of distinct non-null values in each named single-column DataFrame."""
    labeled_dfs = (
        df.toDF("value").selectExpr(f"'{name}' AS name", "string(value)")
        for name, df in named_dfs.items()
    )
    distinct_values = (
        reduce(DataFrame.union, labeled_dfs).filter("value IS NOT NULL").distinct()
    )
    return distinct_values.agg(
        *(expr(f"count_if(name = '{name}') AS {name}") for name in named_dfs)
    )


def estimate_counts(
    map_lines: DataFrame, catalog: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Return ``chrom, n_measured, n_cataloged, n_genes``, estimated with HyperLogLog to avoid shuffling the IDs."""
    metrics = ["n_measured", "n_cataloged", "n_genes"]
    identifiers = (
        map_lines.selectExpr("chrom", "'n_measured' AS kind", "variant_id AS name")
        .union(catalog.selectExpr("chrom", "'n_cataloged'", "variant_id"))
        .union(transcripts.selectExpr("chrom", "'n_genes'", "gene"))
    )
    union_template = "hll_union_agg(if(kind = '{}', sketch, NULL), true)"
    return (
        identifiers.groupBy("chrom", "kind")
        .agg(
            expr(
                f"hll_sketch_agg(if(name IS NULL, NULL, xxhash64(name)), {_SKETCH_BITS}) AS sketch"
            )
        )
        .groupBy(strip_chr_prefix("chrom").alias("chrom"))
        .agg(
            *(
                expr(
                    f"hll_sketch_estimate({union_template.format(metric)}) AS {metric}"
                )
                for metric in metrics
            )
        )
    )
