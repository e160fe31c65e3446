"""Helpers for applying kernels to Arrow batches that are either limited in bytes or aligned to group boundaries."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from snpwinnow.llm.kernels.arrays import (
    flag_group_starts,
    group_sizes,
    lengths_to_offsets,
    slice_by_weight,
)

# Maximum size of a batch sent to a Python worker, unless the session configures its own limit.
TRANSFER_BATCH_BYTES = 8 << 20

# Bytes of text per kernel call. A kernel's intermediate arrays use tens of times as much memory.
KERNEL_BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default Arrow batch size, which suits short rows but not whole documents. Results are unaffected."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(TRANSFER_BATCH_BYTES))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on ``name``, that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _make_chunk_slices(column: pa.Array, chunk_size: int) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    return slice_by_weight(lengths.fill_null(0).to_numpy(), chunk_size)


def rebatch_texts(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Repack rows into batches of up to ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        *full_chunks, last_chunk = slice_by_weight(row_sizes, max_bytes)
        yield from (batch[chunk] for chunk in full_chunks)
        pending = [batch[last_chunk]]
    yield from pending


def add_columns(
    df: DataFrame,
    kernel: Callable[..., pa.StructArray],
    input_columns: Sequence[Column],
    schema: str,
    chunk_size: int = KERNEL_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to ``input_columns`` as a scalar Arrow UDF.

    Each call receives about ``chunk_size`` bytes or elements of the first input. Non-input columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def compute(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[chunk] for column in columns))
            for chunk in _make_chunk_slices(columns[0], chunk_size)
        )
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    temp_col = unique_column_name(df, "_computed")
    # The kernel is deterministic, but marking it nondeterministic stops Spark re-evaluating it to filter on its result.
    result_df = df.withColumn(
        temp_col, arrow_udf(compute, result_type).asNondeterministic()(*input_columns)
    )
    return result_df.withColumns(
        {field: col(temp_col)[field] for field in result_type.names}
    ).drop(temp_col)


def map_text_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_size: int = KERNEL_BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches with about ``chunk_size`` bytes in the ``text`` column."""
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                kernel(batch[chunk])
                for chunk in _make_chunk_slices(batch["text"], chunk_size)
            )

    return df.mapInArrow(process_partition, schema)


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_size: int,
) -> DataFrame:
    """Apply ``kernel`` to batches of about ``chunk_size`` rows, without splitting a group across batches.

    ``df`` must be partitioned and sorted by the integer columns ``keys``. This avoids the per-group call overhead of
    ``applyInArrow``, which matters when most groups have two or three rows.
    """
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            sizes = group_sizes(
                flag_group_starts(*(batch[key].to_numpy() for key in keys))
            )[:-1]
            offsets = lengths_to_offsets(sizes)
            yield from (
                kernel(batch[offsets[chunk.start] : offsets[chunk.stop]])
                for chunk in slice_by_weight(sizes, chunk_size)
            )
            pending = [batch[offsets[-1] :]]
        yield from (kernel(batch) for batch in pending if len(batch))

    return df.mapInArrow(process_partition, schema)
