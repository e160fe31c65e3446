"""Allowing and blocking pages by rules on host and path, with built-in functions only.

Read backwards, a host starts with each domain that it lies in. So one sweep over reversed hosts finds the rule hosts
around each page, and a second one over their paths finds the rules. Neither side is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
)

from snpwinnow.llm.batches import unique_column_name
from snpwinnow.llm.expressions import lower_ascii
from snpwinnow.llm.prefix_join import join_prefixes
from snpwinnow.partitioning import skew_join
from snpwinnow.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, up to a query or fragment. Both are empty for a null or without ``://``."""
    url = coalesce(url.cast("string"), lit(""))
    return lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), regexp_extract(
        url, _HOST_AND_PATH_PATTERN, 2
    )


def _host_key() -> Column:
    """``com.example.www.`` for ``www.example.com``. The last dot keeps ``net`` from fitting ``network``."""
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _path_key(host: str) -> Column:
    """A path under a rule's host. They are joined by a character that no host contains."""
    return concat(host, lit("#"), "path")


def _canonical_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    usable = rules.filter(
        col("verdict").isin(*VERDICTS) & col("host").rlike(r"\A[^/?#]+\z")
    )
    return usable.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )


def _best_matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, winner`` for each of the distinct places that a rule fits."""
    rule_hosts = (
        rules.select("host")
        .distinct()
        .select(col("host").alias("value"), _host_key().alias("prefix"))
    )
    in_hosts = join_prefixes(places.select("*", _host_key().alias("key")), rule_hosts)
    in_hosts = materialize(
        in_hosts.selectExpr("host", "path", "explode(stack) AS rule_host")
    )

    ranked = "struct(length(host || path) AS length, length(host) AS host_length, host || path AS rule, verdict)"
    rule_paths = rules.select(
        expr(ranked).alias("value"), _path_key("host").alias("prefix")
    )
    in_paths = join_prefixes(
        in_hosts.select("host", "path", _path_key("rule_host").alias("key")), rule_paths
    )
    return (
        in_paths.filter("size(stack) > 0")
        .groupBy("host", "path")
        .agg(expr("max(array_max(stack)) AS winner"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host`` and ``path`` of each ``url``, the winning ``rule`` (like ``example.com/de/``) and a ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if the page's path starts
    with its own. The longest rule wins, then the one with the longer host, then ``block``. Hosts are compared with A
    to Z lower-cased and otherwise as written, including any port.

    A page that no rule fits, as with a null url, has a null rule and the ``default`` verdict. Each row is judged by
    its url alone. A rule with a null path fits all paths; one without a host or a known verdict is ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = extract_host_and_path(col("url"))
    located = pages.withColumns({"host": host, "path": path})
    places = materialize(located.select("host", "path").distinct())
    winners = _best_matching_rules(places, materialize(_canonical_rules(rules)))

    name = unique_column_name(located, "_found")
    found = col(name)
    same_place = (col("host") == found["host"]) & (col("path") == found["path"])
    joined = skew_join(
        located, winners.select(struct("*").alias(name)), same_place, "left"
    )
    verdict = coalesce(found["winner"]["verdict"], lit(default))
    return joined.withColumns(
        {"rule": found["winner"]["rule"], "verdict": verdict}
    ).drop(name)
