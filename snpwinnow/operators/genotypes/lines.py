"""Validate and deduplicate the sample lines of genotype files.

A line is *valid* if it has two tokens per line of its shard's map. The last valid line for a sample in a
shard is its *current* line; earlier ones are *superseded*.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.functions.genotype import single_spaced, token_count
from snpwinnow.partitioning import skew_join, repartition_for_compute

LINE_KEY = ["shard", "line_no"]
SAMPLE_KEY = ["shard", "sample_id"]


def _tokenize_lines(ped_lines: DataFrame) -> DataFrame:
    return ped_lines.withColumn("tokens", single_spaced("alleles")).withColumn(
        "n_tokens", token_count("tokens")
    )


def validate_lines(ped_lines: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Add ``tokens, n_tokens, n_expected`` and ``fault`` (``no_map``, ``short``, ``long``, or null if valid)."""
    fault_expr = """CASE WHEN n_expected = 0 THEN 'no_map'
                    WHEN n_tokens < n_expected THEN 'short'
                    WHEN n_tokens > n_expected THEN 'long' END AS fault"""
    joined = skew_join(_tokenize_lines(ped_lines), expected_counts, "shard", "left")
    return joined.fillna({"n_expected": 0}).selectExpr("*", fault_expr)


def latest_lines(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``shard, sample_id, line_no, tokens`` of the latest line per shard, sample and ``extra_keys``.

    The ``repeated`` column is true if the group also has an earlier line.
    """
    return lines.groupBy(*SAMPLE_KEY, *extra_keys).agg(
        expr("max(line_no) AS line_no"),
        expr("max_by(tokens, line_no) AS tokens"),
        expr("min(line_no) < max(line_no) AS repeated"),
    )


def _latest_valid_lines(ped_lines: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Return the latest valid line for each sample in each shard.

    Lines are first deduplicated per sample and token count, which combines repeat measurements before the shuffle.
    By the time the join runs, adaptive query execution knows whether ``expected_counts`` is small enough to broadcast.
    """
    valid_lengths = expected_counts.withColumnRenamed("n_expected", "n_tokens")
    return skew_join(
        latest_lines(_tokenize_lines(ped_lines), "n_tokens"),
        valid_lengths,
        ["shard", "n_tokens"],
    )


def current_lines(ped_lines: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Return ``shard, sample_id, line_no, tokens`` of the latest valid line for each sample in each shard."""
    return _latest_valid_lines(ped_lines, expected_counts).select(
        *SAMPLE_KEY, "line_no", "tokens"
    )


def classify_lines(ped_lines: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``n_tokens, n_expected`` and ``status``.

    The status is the ``fault`` for invalid lines, and ``superseded`` or ``current`` otherwise.
    """
    latest_repeats = _latest_valid_lines(ped_lines, expected_counts).filter("repeated")
    status_expr = (
        "coalesce(fault, if(line_no < current_no, 'superseded', 'current')) AS status"
    )
    validated = validate_lines(ped_lines.dropDuplicates(LINE_KEY), expected_counts)
    joined = skew_join(
        validated,
        latest_repeats.selectExpr(*SAMPLE_KEY, "line_no AS current_no"),
        SAMPLE_KEY,
        "left",
    )
    return joined.selectExpr(*ped_lines.columns, "n_tokens", "n_expected", status_expr)


def repeat_concordance(ped_lines: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Compute the discordance rate between superseded and current calls for each sample with superseded lines.

    Two calls are compared only if both are complete. Allele order within a call is ignored.
    """
    latest_repeats = _latest_valid_lines(ped_lines, expected_counts).filter("repeated")
    latest_repeats = latest_repeats.selectExpr(
        *SAMPLE_KEY, "line_no AS current_no", "tokens AS new", "n_tokens AS n_expected"
    )
    earlier_lines = (
        skew_join(ped_lines, latest_repeats, SAMPLE_KEY)
        .filter("line_no < current_no")
        .dropDuplicates(LINE_KEY)
    )
    call_comparisons = (
        _tokenize_lines(repartition_for_compute(earlier_lines))
        .filter("n_tokens = n_expected")
        .selectExpr(
            "sample_id",
            "inline(array(struct(split(tokens, ' ') AS old, split(new, ' ') AS new)))",
        )
        .selectExpr("*", "explode(sequence(0, size(old) - 2, 2)) AS i")
        .selectExpr(
            "sample_id",
            "i",
            "'0' NOT IN (old[i], old[i + 1], new[i], new[i + 1]) AS compared",
            "(old[i] = new[i] AND old[i + 1] = new[i + 1]) OR (old[i] = new[i + 1] AND old[i + 1] = new[i]) AS same",
        )
    )
    return (
        call_comparisons.groupBy("sample_id")
        .agg(
            expr("count_if(i = 0) AS n_repeats"),
            expr("count_if(compared) AS n_compared"),
            expr("count_if(compared AND NOT same) AS n_discordant"),
        )
        .selectExpr("*", "try_divide(n_discordant, n_compared) AS discordance")
    )
