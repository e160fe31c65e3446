"""Base class for streaming jobs: a file source, a checkpoint, and tables updated per micro-batch."""

import uuid
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from snpwinnow.partitioning import task_count
from snpwinnow.scratch import scratch_scope
from snpwinnow.session import clone_session
from snpwinnow.sources.storage import Storage
from snpwinnow.sources.tables import SCHEMAS

MAX_BYTES_PER_BATCH = 64 << 30

# Late rows must never be dropped, so state is retained indefinitely. RocksDB keeps it on disk, off the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Streams one input table's Parquet files from ``inbox`` and stores the results in ``folder``.

    After a restart, Spark replays the interrupted micro-batch with the same batch ID and rows. Jobs commit under that
    ID and read their tables as of the previous batch, so replays are idempotent and no rows are lost or duplicated.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all committed batches."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or restart the job with the given trigger, such as ``processingTime="1 minute"``."""
        Storage(self.spark, self.inbox).make_folder(self.inbox)
        settings = {
            **_STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
        }
        reader = clone_session(self.spark, settings).readStream.schema(
            SCHEMAS[self.source]
        )
        stream_df = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
        ).parquet(self.inbox)
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self._apply).trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.update(batch_df, batch_id)


def backfill(job: StreamingJob, source_df: DataFrame, n_chunks: int = 3) -> DataFrame:
    """Backfill a job in chunks, restarting it from its checkpoint for each chunk, and return its result."""
    storage = Storage(job.spark, job.inbox)
    chunk_id = pmod(xxhash64(monotonically_increasing_id()), lit(n_chunks))
    with storage.staging(job.inbox) as staging_dir:
        source_df.withColumn("delivery", chunk_id).write.partitionBy(
            "delivery"
        ).parquet(f"{staging_dir}/all")
        for partition_dir in storage.names(f"{staging_dir}/all"):
            storage.rename(
                f"{staging_dir}/all/{partition_dir}", f"{job.inbox}/{uuid.uuid4().hex}"
            )
            job.catch_up()
    return job.result()
