"""Row numbers and running totals computed without sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.scratch import materialize_with_metrics

# Maximum number of lines from one file that a task sorts at a time.
LINES_PER_BUCKET = 1 << 14

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
ROW_BITS = 33
_MAX_SEQUENCE_LENGTH = 4096


def _preceding_sum_sql(
    weight_expr: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return SQL that sums ``weight_expr`` over the preceding rows with the same keys."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return f"sum({weight_expr}) OVER ({window}) - {weight_expr}"


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    order_by: Sequence[str],
    weight_expr: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight_expr`` over the preceding rows with the same ``keys``.

    Rows are ordered by the SQL expression ``bucket_expr``, then by ``order_by``. Each bucket is sorted
    independently; only the bucket totals go through a single window per key.
    """
    bucket_key = [*keys, "_bucket"]
    bucketed = df.selectExpr(
        "*", f"{bucket_expr} AS _bucket", f"bigint({weight_expr}) AS _weight"
    )
    totals = bucketed.groupBy(*bucket_key).agg(expr("sum(_weight) AS _weight"))
    offsets = totals.selectExpr(
        *bucket_key, f"{_preceding_sum_sql('_weight', keys, ['_bucket'])} AS _offset"
    )
    return (
        bucketed.selectExpr(
            "*", f"{_preceding_sum_sql('_weight', bucket_key, order_by)} AS _within"
        )
        .join(offsets, bucket_key)
        .selectExpr(*df.columns, f"_offset + _within AS {name}")
    )


def number_lines(lines: DataFrame, file_key: str, name: str) -> DataFrame:
    """Deduplicate lines and add column ``name``, a consecutive 0-based index per file ordered by ``line_no``.

    One aggregation both removes duplicates and collects the lines into small buckets. Only files with multiple
    buckets need offsets.
    """
    fields = [
        "line_no",
        *(column for column in lines.columns if column not in (file_key, "line_no")),
    ]
    buckets = lines.groupBy(
        file_key, expr(f"line_no div {LINES_PER_BUCKET} AS bucket")
    ).agg(expr(f"collect_set(struct({', '.join(fields)})) AS run"))
    offsets = buckets.selectExpr(
        file_key,
        "bucket",
        f"{_preceding_sum_sql('size(run)', [file_key], ['bucket'])} AS offset",
    )
    return (
        buckets.join(offsets.filter("offset > 0"), [file_key, "bucket"], "left")
        .filter(f"{file_key} IS NOT NULL AND bucket IS NOT NULL")
        .selectExpr(file_key, "offset", "posexplode(sort_array(run)) AS (place, line)")
        .selectExpr(file_key, "line.*", f"coalesce(offset, 0L) + place AS {name}")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row number in column ``name`` and return the result with its row count.

    The order is arbitrary if ``order_by`` is empty. Otherwise the rows are range-partitioned and sorted. They are
    materialized once, so the numbers are stable. Only one count per partition is collected to the driver.
    """
    with_ids = (df.orderBy(*order_by) if order_by else df).selectExpr(
        "*", f"monotonically_increasing_id() AS {name}"
    )
    materialized, metrics = materialize_with_metrics(
        with_ids, n_rows="count(*)", last_id=f"coalesce(max({name}), -1)"
    )
    if metrics["last_id"] == metrics["n_rows"] - 1:
        return materialized, metrics["n_rows"]
    partition_expr = f"int(shiftright({name}, {ROW_BITS}))"
    partition_sizes = dict(materialized.groupBy(expr(partition_expr)).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes))
        ),
    ]
    offset_expr = (
        f"array({', '.join(f'{value}L' for value in offsets)})[{partition_expr}]"
    )
    return (
        materialized.withColumn(
            name, expr(f"{offset_expr} + {name} % {1 << ROW_BITS}")
        ),
        metrics["n_rows"],
    )


def repeat_rows(df: DataFrame, count_expr: str, name: str) -> DataFrame:
    """Replicate each row ``count_expr`` times (a SQL expression), with a 0-based copy index in column ``name``.

    The indices are generated in bounded chunks to avoid building one array of the full count.
    """
    return (
        df.filter(f"{count_expr} > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest({count_expr} - 1L, 0L), {_MAX_SEQUENCE_LENGTH}L)) AS _first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {_MAX_SEQUENCE_LENGTH}, {count_expr}) - 1)) AS {name}",
        )
        .drop("_first")
    )
