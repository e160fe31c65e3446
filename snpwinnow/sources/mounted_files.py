"""Write plain text files directly from Spark tasks to a mount shared by all executors.

A small file is streamed by a single task. A large file is *assembled* in parallel: its lines are range-partitioned
and sorted, byte offsets are computed from the partition sizes, and each task writes at its offsets in the same file.
The partitions are materialized first, so a retried task writes the same bytes at the same offsets.

In both cases the file is written to a staging directory, and a task moves it to its final path once it is complete.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from snpwinnow.partitioning import broadcast_if_small, skew_join
from snpwinnow.scratch import materialize_with_metrics, temporary_table

# Range partitions are stored in chunks of this size, small enough for a reader to hold thousands in memory.
_CHUNK_BYTES = 1 << 15
_RANGE_KEY = ["file_name", "range_no"]

Batches = Iterable[pa.RecordBatch]


def _iter_file_segments(batches: Batches) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        encoded_names = pc.run_end_encode(batch["file_name"])
        run_ends = encoded_names.run_ends.to_pylist()
        for name, start, end in zip(
            encoded_names.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield name, b"\n".join(
                [
                    *batch["line_text"][start:end]
                    .drop_null()
                    .cast(pa.binary())
                    .to_pylist(),
                    b"",
                ]
            )


def _group_segments_by_file(batches: Batches) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Group sorted lines by file, yielding each file name with an iterator over its byte segments."""
    for name, group in groupby(_iter_file_segments(batches), lambda item: item[0]):
        yield name, (segment for _, segment in group)


def _move(source: str, target: str) -> None:
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(source, target)


def _run_per_partition(df: DataFrame, action: Callable[[Batches], None]) -> None:
    def process_partition(batches: Batches) -> Batches:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _write_whole_files(staging_dir: str, output_dir: str, batches: Batches) -> None:
    for name, segments in _group_segments_by_file(batches):
        attempt_path = f"{staging_dir}/{uuid.uuid4().hex}"
        with open(attempt_path, "wb") as file:
            file.writelines(segments)
        _move(attempt_path, f"{output_dir}/{name}")


def stream_files(lines: DataFrame, staging_dir: str, output_dir: str) -> None:
    """Write sorted ``file_name, line_text`` rows. All rows of a file must be in the same partition."""
    _run_per_partition(lines, partial(_write_whole_files, staging_dir, output_dir))


def _split_into_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for name, segments in _group_segments_by_file(batches):
        offset = 0
        for segment in segments:
            starts = range(0, len(segment), _CHUNK_BYTES)
            chunks = pa.array(
                [segment[start : start + _CHUNK_BYTES] for start in starts], pa.binary()
            )
            ends = pa.array(
                [offset + min(start + _CHUNK_BYTES, len(segment)) for start in starts],
                pa.int64(),
            )
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(name, len(starts)),
                    "end": ends,
                    "piece": chunks,
                }
            )
            offset += len(segment)


def _write_chunks(staging_dir: str, batches: Batches) -> None:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for name, file_rows in groupby(rows, lambda row: row[0]):
        os.makedirs(os.path.dirname(f"{staging_dir}/{name}"), exist_ok=True)
        with open(
            os.open(f"{staging_dir}/{name}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as file:
            for _, offset, chunk in file_rows:
                file.seek(offset)
                file.write(chunk)


def _commit_staged_files(staging_dir: str, output_dir: str, batches: Batches) -> None:
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        if not os.path.exists(f"{output_dir}/{name}"):
            _move(f"{staging_dir}/{name}", f"{output_dir}/{name}")


def assemble_files(lines: DataFrame, staging_dir: str, output_dir: str) -> None:
    """Write range-partitioned, sorted ``file_name, line_text`` rows. A file may span multiple partitions."""
    chunked = lines.mapInArrow(
        _split_into_chunks, "file_name string, end bigint, piece binary"
    )
    with temporary_table(
        chunked.withColumn("range_no", spark_partition_id())
    ) as chunks:
        sizes = chunks.groupBy(*_RANGE_KEY).agg(F.max("end").alias("size"))
        start_offset = F.sum("size").over(
            Window.partitionBy("file_name").orderBy("range_no")
        ) - col("size")
        ranges, metrics = materialize_with_metrics(
            sizes.withColumn("start", start_offset), n_ranges="count(*)"
        )
        with_offsets = skew_join(
            chunks, broadcast_if_small(ranges, metrics["n_ranges"]), _RANGE_KEY, "left"
        )
        with_offsets = with_offsets.selectExpr(
            "file_name", "start + end - length(piece) AS offset", "piece"
        )
        _run_per_partition(with_offsets, partial(_write_chunks, staging_dir))
    _run_per_partition(
        ranges.select("file_name").distinct(),
        partial(_commit_staged_files, staging_dir, output_dir),
    )
