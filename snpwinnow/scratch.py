"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from snpwinnow.session import overridden
from snpwinnow.sources.storage import Storage, split_path

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without. It gets a temporary folder, which is removed when the program ends.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="snpwinnow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    base_dir = (
        _scope_folder.get()
        or f"{get_checkpoint_dir(spark)}/snpwinnow-{spark.sparkContext.applicationId}"
    )
    return f"{base_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created inside the block to a new directory that is deleted on exit.

    Use this for jobs that write their results elsewhere: DataFrames created in the block cannot be used after it.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with Storage(spark, checkpoint_dir).staging(checkpoint_dir) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


class ScratchTable(NamedTuple):
    """A materialized intermediate result and the metrics observed while writing it."""

    path: str
    schema: StructType
    measured: dict[str, Any]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


class RollingTables:
    """Scratch tables for an iterative job, retaining only the latest ``n_retained`` on disk.

    An old table is deleted only after a new one is fully written, so the job can always continue from a checkpoint.
    """

    def __init__(self, spark: SparkSession, n_retained: int = 1):
        self._spark = spark
        self._n_kept = n_retained
        self._removals = deque()

    def store(self, rows: DataFrame, **aggregates: str) -> ScratchTable:
        """Write ``rows`` as :func:`store` does, then delete the tables beyond the retention limit."""
        parent_dir, _ = split_path(new_scratch_path(self._spark, "rolling"))
        table_dir, cleanup = Storage(self._spark, parent_dir).new_folder(
            parent_dir, "rolling"
        )
        self._removals.append(cleanup)
        table = _write(rows, f"{table_dir}/table", aggregates)
        while len(self._removals) > self._n_kept:
            self._removals.popleft()()
        return table


def _write(rows: DataFrame, path: str, aggregates: dict[str, str]) -> ScratchTable:
    observation = Observation()
    metric_cols = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    (rows.observe(observation, *metric_cols) if metric_cols else rows).write.parquet(
        path
    )
    return ScratchTable(path, rows.schema, observation.get if metric_cols else {})


def store(rows: DataFrame, **aggregates: str) -> ScratchTable:
    """Write ``rows`` to a new scratch table, evaluating the named SQL aggregates in the same pass."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"), aggregates)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    return store(rows).read(rows.sparkSession)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the values of the named SQL aggregates."""
    table = store(rows, **aggregates)
    return table.read(rows.sparkSession), table.measured


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit. Use for large tables needed only inside the block."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    with Storage(spark, checkpoint_dir).staging(checkpoint_dir) as temp_dir:
        yield _write(rows, f"{temp_dir}/table", {}).read(spark)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for the duration of the block. Lost partitions are recomputed."""
    with overridden(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they remain until garbage collection, and a job with several materialized steps needs disk space for
    all of their shuffles at once.
    """
    with overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield
