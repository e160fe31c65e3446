"""Evaluate a selector on a directory tree of arbitrarily named matrix and phenotype files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from snpwinnow.operators.selection import evaluation, sheets
from snpwinnow.operators.selection.evaluation import RATE_COLUMNS, CausalVariants
from snpwinnow.operators.selection.fits import study_fits
from snpwinnow.operators.selection.pairing import match_matrices
from snpwinnow.plans.selector_benchmark import Selector
from snpwinnow.scratch import materialize
from snpwinnow.session import run_concurrently
from snpwinnow.sources.matrix_files import MATRIX_SUFFIX
from snpwinnow.sources.network_files import write_tables
from snpwinnow.sources.storage import published
from snpwinnow.sources.text import TextFiles, list_files_recursive

PHENOTYPE_SUFFIX = ".txt"


def _find_unused_files(
    files: DataFrame, headers: DataFrame, results: DataFrame
) -> DataFrame:
    """Return ``file, reason`` for the files that were not used in any fit."""
    reason = """CASE WHEN kind IS NULL THEN 'other_suffix' WHEN has_lines IS NULL THEN 'empty'
                     WHEN n_traits IS NULL THEN 'unpaired' WHEN n_traits = 0 THEN 'no_fit' END AS reason"""
    paired = results.filter("matrix_file IS NOT NULL")
    paired = paired.selectExpr(
        "explode(array(phenotype_file, matrix_file)) AS file", "n_traits"
    )
    return (
        files.join(
            headers.selectExpr("study_id AS file", "true AS has_lines"), "file", "left"
        )
        .join(
            paired.groupBy("file").agg(F.max("n_traits").alias("n_traits")),
            "file",
            "left",
        )
        .selectExpr("file", reason)
        .filter("reason IS NOT NULL")
    )


def evaluate_named_studies(
    spark: SparkSession,
    folder: str,
    output: str,
    selector: Selector,
    causal: CausalVariants,
    phenotype_suffix: str = PHENOTYPE_SUFFIX,
    line_end: str | None = None,
) -> DataFrame:
    """Match each phenotype file under ``folder`` to its matrix and evaluate a selector on every pair.

    Files are classified by suffix only. A phenotype file is matched to the matrix whose header shares the most sample
    ids with its own, with ties broken by the smallest path. Each matrix is prepared once for all its phenotype files.

    Returns one row per phenotype file: ``phenotype_file, matrix_file`` as relative paths, ``n_shared, n_traits`` and
    the mean ``tpr_add, tpr_epi, fpr`` over its traits. The matrix is null if no samples are shared, and the rates are
    null if there is no fit. Publishes these ``rates`` and a report of unused files (``stray_files``) to ``output``.
    """
    suffixes = {"matrix": MATRIX_SUFFIX, "phenotypes": phenotype_suffix}
    kind = coalesce(
        *(
            when(col("file_id").endswith(suffix), name)
            for name, suffix in suffixes.items()
        )
    )
    files = list_files_recursive(spark, folder).select(
        col("file_id").alias("file"), kind.alias("kind")
    )
    matrices, phenotypes = (
        TextFiles.of_tree(spark, folder, suffix, line_end)
        .ordered()
        .withColumnRenamed("file_id", "study_id")
        for suffix in suffixes.values()
    )
    headers = run_concurrently(
        spark,
        lambda: materialize(sheets.parse_headers(matrices)),
        lambda: materialize(sheets.parse_headers(phenotypes)),
    )
    pairs = materialize(match_matrices(*headers))

    metrics = evaluation.selection_metrics(
        selector(study_fits(matrices, phenotypes, pairs)), causal
    )
    sheet_metrics = metrics.withColumn(
        "sheet_id", regexp_replace("trait_id", r"\t[^\t]*\z", "")
    )
    results = materialize(
        files.filter("kind = 'phenotypes'")
        .selectExpr("file AS sheet_id")
        .join(pairs, "sheet_id", "left")
        .join(evaluation.mean_metrics(sheet_metrics, "sheet_id"), "sheet_id", "left")
        .selectExpr(
            "sheet_id AS phenotype_file",
            "study_id AS matrix_file",
            "coalesce(n_shared, 0) AS n_shared",
            "int(coalesce(n_fits, 0)) AS n_traits",
            *RATE_COLUMNS,
        )
    )
    with published(spark, output) as staging_dir:
        write_tables(
            {
                "rates": results,
                "stray_files": _find_unused_files(
                    files, DataFrame.union(*headers), results
                ),
            },
            staging_dir,
        )
    return results
