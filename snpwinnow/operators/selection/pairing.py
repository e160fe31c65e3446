"""Match each phenotype sheet to a dosage matrix by the overlap of the sample ids in their headers.

Comparing every sheet with every matrix that shares a sample becomes quadratic if one control sample appears in all of
them, so candidates are pruned by prefix filtering. Each sample first *votes* for the matrix with the smallest id that
contains it, which takes one row per sample. A sheet's highest vote count is a lower bound on its best overlap. Any
matrix that reaches this bound must contain one of the sheet's few rarest samples, so only those matrices are compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from snpwinnow.partitioning import skew_join
from snpwinnow.scratch import materialize


def match_matrices(
    matrix_headers: DataFrame, phenotype_headers: DataFrame
) -> DataFrame:
    """Return ``sheet_id, study_id, n_shared`` for the matrix that shares the most sample ids with each sheet.

    Both inputs come from :func:`snpwinnow.operators.selection.sheets.parse_headers`. Ties are broken by the smallest
    ``study_id``. Sheets that share no sample with any matrix are omitted.
    """
    matrices = matrix_headers.selectExpr("study_id", "samples.sample_id AS offered")
    sheets = phenotype_headers.selectExpr(
        "study_id AS sheet_id", "samples.sample_id AS wanted"
    )
    # Deduplicate matrices with identical samples, since only the smallest study_id can win the tie-break.
    matrix_samples = matrices.groupBy("offered").agg(
        F.min("study_id").alias("study_id")
    )
    matrix_samples = matrix_samples.selectExpr(
        "study_id", "explode(offered) AS sample_id"
    )
    sample_votes = matrix_samples.groupBy("sample_id").agg(
        F.min("study_id").alias("vote"), count("*").alias("n_holders")
    )

    sheet_window = Window.partitionBy("sheet_id")
    matched_samples = skew_join(
        sheets.selectExpr("sheet_id", "explode(wanted) AS sample_id"),
        sample_votes,
        "sample_id",
    )
    rarest_samples = materialize(
        matched_samples.withColumn(
            "n_rarer",
            row_number().over(sheet_window.orderBy("n_holders", "sample_id")) - 1,
        )
        .withColumn("n_votes", count("*").over(Window.partitionBy("sheet_id", "vote")))
        .withColumn(
            "n_lost",
            count("*").over(sheet_window) - F.max("n_votes").over(sheet_window),
        )
        .filter("n_rarer <= n_lost")
    )
    unambiguous = rarest_samples.filter("n_lost = 0").selectExpr(
        "sheet_id", "vote AS study_id"
    )
    ambiguous = (
        skew_join(rarest_samples.filter("n_lost > 0"), matrix_samples, "sample_id")
        .select("sheet_id", "study_id")
        .distinct()
    )
    candidates = skew_join(
        skew_join(unambiguous.union(ambiguous), sheets, "sheet_id"),
        matrices,
        "study_id",
    )
    overlaps = candidates.selectExpr(
        "sheet_id", "study_id", "size(array_intersect(wanted, offered)) AS n_shared"
    )
    best_match = expr("min_by(study_id, struct(-n_shared, study_id)) AS study_id")
    return overlaps.groupBy("sheet_id").agg(
        best_match, F.max("n_shared").alias("n_shared")
    )
