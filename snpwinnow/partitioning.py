"""Helpers for repartitioning, broadcasting and joining on skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 1_000_000

_ANY_NUMBER = 1 << 24


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-bound stage."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(conf_key)))


def repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all tasks by the given columns, ahead of a compute-bound stage with a small input.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such a stage into too few tasks.
    """
    return df.repartition(task_count(df.sparkSession), *columns)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count allows; otherwise the join shuffles as usual."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` in a way that lets adaptive query execution (AQE) split hot keys across tasks.

    AQE handles skew only for a join with its own shuffles. It does not if one side is already partitioned by the join
    key, as an aggregate is, or if the next step would reuse the join's partitioning. Coalescing to more partitions than
    exist moves no data, but clears the known output partitioning. A small ``lookup_df`` is still broadcast.
    """
    return (
        df.coalesce(_ANY_NUMBER)
        .join(lookup_df.coalesce(_ANY_NUMBER), on, how)
        .coalesce(_ANY_NUMBER)
    )
