"""Document keys, and helpers for joining operator results back to the input rows.

IDs may be null or duplicated, so documents use a composite key: ``doc_id`` plus ``version``, a hash of the ID and text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from snpwinnow.llm.batches import unique_column_name
from snpwinnow.partitioning import skew_join

DOCUMENT_KEY = ("doc_id", "version")

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def text() -> Column:
    return col("text").cast("string")


def version_hash() -> Column:
    return xxhash64("doc_id", text())


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id, version, text``, so that temporary columns cannot collide with other input columns."""
    return documents.select(
        "doc_id", version_hash().alias("version"), text().alias("text")
    )


def get_id_type(documents: DataFrame) -> str:
    return documents.select("doc_id").dtypes[0][1]


def get_key_schema(documents: DataFrame) -> str:
    return f"doc_id {get_id_type(documents)}, version long"


def join_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results`` (at most one row per key) as a struct column; return the DataFrame and that column's name."""
    result_name = unique_column_name(documents, "_found")
    version_name = unique_column_name(documents, "_version")
    result_col = col(result_name)
    # Hashing before the join lets Spark prune the text column from the shuffle if it is not needed downstream.
    versioned = documents.withColumn(version_name, version_hash())
    join_condition = col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        col(version_name) == result_col["version"]
    )
    return (
        skew_join(
            versioned,
            results.select(struct("*").alias(result_name)),
            join_condition,
            how,
        ).drop(version_name),
        result_name,
    )
