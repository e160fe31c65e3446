from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from snpwinnow.operators.numbering import (
    number_lines,
    number_rows,
    repeat_rows,
    running_total,
)
from tests.support import make_df, collect_sorted_rows


def test_lines_are_deduplicated_and_numbered_consecutively(spark, tight):
    line_numbers = [-3, 0, 1, 7, 8, 9, 40, 1 << 50]
    rows = [
        (name, line_no, float("nan")) for name in "ab" for line_no in line_numbers
    ] * 3
    numbered = number_lines(
        make_df(spark, "file string, line_no bigint, value double", rows).repartition(
            5
        ),
        "file",
        "n",
    )
    expected = [
        (name, line_no, index)
        for name in "ab"
        for index, line_no in enumerate(line_numbers)
    ]
    assert collect_sorted_rows(numbered, "file", "line_no", "n") == expected


def test_rows_are_numbered_across_partitions(spark):
    numbered, count = number_rows(
        spark.range(300_000).selectExpr("-id AS key", "md5(string(id)) AS pad"),
        ["key"],
        "n",
    )
    assert count == 300_000
    assert len(numbered.inputFiles()) > 1
    assert numbered.filter(col("n") != col("key") + count - 1).isEmpty()


def test_unordered_numbering_skips_empty_partitions(spark):
    numbered, count = number_rows(
        spark.range(0, 80, 1, 8).filter("id BETWEEN 25 AND 34 OR id = 71"), [], "n"
    )
    assert collect_sorted_rows(numbered, "n") == [(n,) for n in range(count)]
    assert count == 11


def test_running_total_sums_preceding_rows_per_key(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS key")
    totals = running_total(df, ["key"], "id div 7", ["id"], "id", "before")
    assert collect_sorted_rows(totals, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(40)
    ]


def test_repeat_rows_handles_zero_and_large_counts(spark):
    counts = make_df(spark, "n bigint", [(0,), (1,), (4096,), (9000,)])
    copy_stats = (
        repeat_rows(counts, "n", "copy")
        .groupBy("n")
        .agg(count_distinct("copy"), F.count("*"), F.max("copy"))
    )
    assert collect_sorted_rows(copy_stats) == [
        (n, n, n, n - 1) for n in (1, 4096, 9000)
    ]
    assert repeat_rows(counts, "0", "copy").isEmpty()
