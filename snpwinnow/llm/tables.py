"""Readers for the text tables, each stored as a Parquet dataset in a common directory."""

from pyspark.sql import DataFrame, SparkSession

from snpwinnow.sources.storage import Storage

# Tables with fewer bytes per core than this tend to have too few row groups to keep all cores busy.
_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition small tables across all cores for expensive per-row processing."""
    df = read_table(spark, base_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < n_cores
    if (
        has_few_files
        and Storage(spark, base_dir).size(f"{base_dir}/{name}.parquet")
        <= n_cores * _BYTES_PER_CORE
    ):
        return df.repartition(n_cores)
    return df
