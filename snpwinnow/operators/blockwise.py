"""Apply NumPy functions to DataFrames with one data block per row, and aggregate the results by key."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snpwinnow.kernels.design import Row
from snpwinnow.partitioning import repartition_for_compute, task_count

# With more tasks than this, partial results are merged in two levels.
FAN_IN = 64


def pack(array: np.ndarray) -> bytes:
    """Serialize an array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpack(value: pa.Scalar) -> np.ndarray:
    """Deserialize an array written by :func:`pack`."""
    return np.load(io.BytesIO(value.as_py()), allow_pickle=False)


def pack_all(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize multiple arrays into a single binary value."""
    return b"".join(map(pack, arrays))


def unpack_all(value: pa.Scalar) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`pack_all`."""
    data, arrays = value.as_py(), []
    buffer = io.BytesIO(data)
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer, allow_pickle=False))
    return arrays


def summary_of(row: Row) -> np.ndarray:
    """Deserialize the ``summary`` column of a :func:`reduce_blocks` output row."""
    return unpack(row["summary"])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        yield from (
            dict(zip(batch.schema.names, values)) for values in zip(*batch.columns)
        )


def _map_partitions(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    partition_fn: Callable[[Iterator[Row]], Iterator[tuple[Row, dict]]],
) -> DataFrame:
    """Apply ``partition_fn`` to each partition.

    It must yield ``(row, columns)`` tuples with columns of equal length. The row's ``keys`` are copied to the output.
    """
    output_schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, columns in partition_fn(_iter_rows(batches)):
            n_rows = len(next(iter(columns.values())))
            yield pa.record_batch(
                {**{key: pa.repeat(row[key], n_rows) for key in keys}, **columns},
                arrow_schema,
            )

    return df.mapInArrow(process_batches, output_schema)


def map_blocks(
    df: DataFrame, keys: Sequence[str], map_fn: Callable[[Row], dict], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each row and return its output columns along with the row's ``keys``."""
    return _map_partitions(
        df, keys, schema, lambda partition: ((row, map_fn(row)) for row in partition)
    )


def flat_map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    map_fn: Callable[[Row], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_blocks`, but ``map_fn`` yields zero or more batches of columns per row."""
    return _map_partitions(
        df,
        keys,
        schema,
        lambda partition: ((row, out) for row in partition for out in map_fn(row)),
    )


def reduce_blocks(
    df: DataFrame,
    keys: Sequence[str],
    summarize_fn: Callable[[Row], np.ndarray],
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    compact_fn: Callable[[Row, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Summarize each row and merge the results by key, returning ``keys`` and a serialized ``summary``.

    Each task pre-aggregates its own rows, then the partial results are combined with a tree reduction. Rows are
    streamed, so a task holds at most two summaries at a time. ``compact_fn`` receives the keys and summary of each
    partial result before the shuffle, and can reduce the size of a summary that is known to be complete.
    """
    return reduce_block_groups(
        df,
        keys,
        lambda group: reduce(merge_fn, map(summarize_fn, group)),
        merge_fn,
        compact_fn,
    )


def reduce_block_groups(
    df: DataFrame,
    keys: Sequence[str],
    summarize_fn: Callable[[Iterator[Row]], np.ndarray],
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    compact_fn: Callable[[Row, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Like :func:`reduce_blocks`, but ``summarize_fn`` takes an iterator over a partition's rows for one key."""

    def merge_summaries(group: Iterator[Row]) -> np.ndarray:
        return reduce(merge_fn, map(summary_of, group))

    def aggregate_partitions(
        input_df: DataFrame, aggregate_fn: Callable, compact_fn: Callable | None = None
    ) -> DataFrame:
        def aggregate_groups(partition: Iterator[Row]) -> Iterator[tuple[Row, dict]]:
            for key_values, group in groupby(
                partition, lambda row: [row[key] for key in keys]
            ):
                key, summary = dict(zip(keys, key_values)), aggregate_fn(group)
                yield key, {
                    "summary": [
                        pack(compact_fn(key, summary) if compact_fn else summary)
                    ]
                }

        return _map_partitions(
            input_df.sortWithinPartitions(*keys),
            keys,
            "summary binary",
            aggregate_groups,
        )

    partial_results = aggregate_partitions(df, summarize_fn, compact_fn)
    n_tasks = task_count(df.sparkSession)
    if n_tasks > FAN_IN:
        salted = partial_results.withColumn(
            "branch", spark_partition_id() % math.isqrt(n_tasks)
        )
        partial_results = aggregate_partitions(
            repartition_for_compute(salted, *keys, "branch"), merge_summaries
        )
    return aggregate_partitions(
        repartition_for_compute(partial_results, *keys), merge_summaries
    )
