"""Prefix join: match each key to all of its prefixes with a sort-merge sweep, using only DataFrame operations.

Each prefix defines the interval from itself to itself followed by byte 0xFF, which never occurs in UTF-8. These
intervals are either nested or disjoint. When their endpoints are sorted together with the keys, the open intervals form
a stack, and the stack at a key holds exactly its matching prefixes. Non-matching pairs are never compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, last, spark_partition_id

from snpwinnow.scratch import materialize

# Change in stack depth for each event type. At the same position, open events sort before key lookups.
_OPEN, _LOOK_UP, _CLOSE = 1, 0, -1


def _range_partition_events(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Range-partition keys and interval endpoints. ``cell`` is the partition id; equal keys may span partitions."""
    endpoints_expr = f"stack(2, binary(prefix), {_OPEN}, concat(binary(prefix), X'FF'), {_CLOSE}) AS (place, step)"
    lookups = keys.selectExpr(
        "binary(key) AS place", f"{_LOOK_UP} AS step", "struct(* EXCEPT (key)) AS row"
    )
    events = lookups.unionByName(
        prefixes.selectExpr("prefix", "value", endpoints_expr), allowMissingColumns=True
    )
    partitioned = events.repartitionByRange("place", desc("step"), F.hash("row"))
    return materialize(partitioned.withColumn("cell", spark_partition_id()))


def _carry_over_open_intervals(events: DataFrame) -> DataFrame:
    """Reopen each interval in every later partition it spans, so that partitions can be swept independently."""
    by_prefix = events.filter(f"step != {_LOOK_UP}").groupBy("prefix", "value")
    spanning = by_prefix.agg(
        F.min("cell").alias("first"), F.max("cell").alias("last")
    ).filter("first < last")
    later_partitions_expr = "explode(sequence(first + 1, last)) AS cell"
    return spanning.selectExpr(
        "binary(prefix) AS place", f"{_OPEN} AS step", "value", later_partitions_expr
    )


def join_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each row's ``key`` with ``stack``: the ``value`` of every matching ``prefix``, shortest prefix first.

    Prefixes must be distinct. Partitions stay balanced even when keys or prefixes are skewed. Besides its own rows,
    a partition receives only the few intervals that are open at its start.
    """
    events = _range_partition_events(keys, prefixes)
    events = events.unionByName(
        _carry_over_open_intervals(events), allowMissingColumns=True
    )
    window = (
        Window.partitionBy("cell")
        .orderBy("place", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window).cast("int").alias("depth")
    max_depth = (
        events.filter(f"step != {_LOOK_UP}")
        .select(depth)
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )
    # Each stack level holds the interval most recently opened at that depth.
    levels = [
        last(
            expr(f"if(step = {_OPEN} AND depth = {level}, value, NULL)"),
            ignorenulls=True,
        ).over(window)
        for level in range(1, max_depth + 1)
    ]
    with_stack = events.select("*", depth).withColumn(
        "stack", F.slice(array(*levels), 1, col("depth"))
    )
    return with_stack.filter(f"step = {_LOOK_UP}").select("row.*", "stack")
