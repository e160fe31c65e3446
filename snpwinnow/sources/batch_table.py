"""A merge-on-read Parquet table that stores upserts as numbered batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from snpwinnow.sources.storage import Storage, escape_glob, published

BATCHES_PER_SNAPSHOT = 16

# The bucket count is part of the storage layout and must not change for an existing table.
N_BUCKETS = 16

_SNAPSHOT_SUFFIX = "-snapshot"


@dataclass(frozen=True)
class BatchTable:
    """A table with one atomically committed directory per batch, so an interrupted write leaves it readable.

    ``merge`` reduces the rows of several batches to one row per key. It runs at read time, so a commit writes only
    its own rows. Every ``BATCHES_PER_SNAPSHOT`` batches the table is compacted into a snapshot, and readers start from
    the latest one. Batches and snapshots older than the previous snapshot are archived.

    With ``cluster_by``, each batch is partitioned by hash bucket of that column and sorted by it within each bucket.
    Key lookups can then prune the other buckets and skip non-matching row groups.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    cluster_by: str | None = None

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch. Committing the same batch ID again replaces it, so retries are idempotent."""
        self._write(f"batch={batch_id:09d}", df)
        if self.merge and (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self._write(
                f"batch={batch_id:09d}{_SNAPSHOT_SUFFIX}", self.read(before=batch_id)
            )
            for name in self._names():
                if _parse_batch_id(name) < batch_id - BATCHES_PER_SNAPSHOT:
                    Storage(self.spark, self.folder).archive(f"{self.folder}/{name}")

    def next_batch_id(self) -> int:
        return max(map(_parse_batch_id, self._names()), default=-1) + 1

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._scan([f"batch={batch_id:09d}"], None)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``, optionally semi-joined to ``keys``."""
        end_id = self.next_batch_id() if before is None else before
        names = self._names()
        # Snapshot N covers all batches up to but not including batch N.
        snapshots = [
            name
            for name in names
            if name.endswith(_SNAPSHOT_SUFFIX) and _parse_batch_id(name) <= end_id
        ][-1:]
        start_id = _parse_batch_id(snapshots[0]) if snapshots else 0
        batches = [
            name
            for name in names
            if not name.endswith(_SNAPSHOT_SUFFIX)
            and start_id <= _parse_batch_id(name) < end_id
        ]
        if not snapshots and sum(name.endswith(_SNAPSHOT_SUFFIX) for name in names) > 1:
            raise LookupError(f"the batches before {end_id} have been retired")
        df = self._scan(snapshots + batches, keys)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi").select(*df.columns)
        return self.merge(df).select(*df.columns) if self.merge else df

    def _names(self) -> list[str]:
        storage = Storage(self.spark, self.folder)
        return storage.names(self.folder) if storage.exists(self.folder) else []

    def _scan(self, names: list[str], keys: DataFrame | None) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, bucket int" if self.cluster_by else self.schema
        )
        if names:
            reader = reader.option("basePath", self.folder)
        df = reader.parquet(*(escape_glob(f"{self.folder}/{name}") for name in names))
        if names and keys is not None and self.cluster_by in keys.columns:
            pruning_aggs = (
                collect_set(self._bucket),
                F.min(self.cluster_by),
                F.max(self.cluster_by),
            )
            buckets, min_key, max_key = keys.agg(*pruning_aggs).first()
            df = df.filter(
                col("bucket").isin(buckets)
                & col(self.cluster_by).between(min_key, max_key)
            )
        # Spark reads an empty partition value back as null.
        return df.fillna("", list(self.partition_by)).select(*self._columns)

    def _write(self, name: str, df: DataFrame) -> None:
        df = df.select(*self._columns)
        partition_cols = list(self.partition_by)
        if self.cluster_by:
            partition_cols.append("bucket")
            df = df.withColumn("bucket", self._bucket).hint(
                "rebalance", *partition_cols
            )
            df = df.sortWithinPartitions(*partition_cols, self.cluster_by)
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        with published(self.spark, f"{self.folder}/{name}") as staging_path:
            df.write.partitionBy(*partition_cols).parquet(staging_path)

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(self.cluster_by), lit(N_BUCKETS)).cast("int")

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


def summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for batches of deltas that sums all non-key columns per key."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


def _parse_batch_id(name: str) -> int:
    return int(name.removeprefix("batch=").removesuffix(_SNAPSHOT_SUFFIX))
