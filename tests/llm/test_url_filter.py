import random
import re
from collections import Counter

import pyarrow.parquet as pq

from snpwinnow.llm import queries
from snpwinnow.llm.url_filter import classify_urls
from snpwinnow.session import overridden
from tests.llm.corpus import count_rows

RULES_SCHEMA = "host string, path string, verdict string"

# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://planet/",
    "HTTPS://WWW.Example.NET/en/x?y#z",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net:8080/en/",
    "http://example.net./en/",
    "http://.net/\U0010ffff",
    "http://Ü.example.com/de/ä\nb",
    "http://a.org?x=/fr/",
    "http://a.org#/fr/",
    "http://a.org/fr/?to=http://b.net/",
    "http://a.org/fr/" + "x" * 100_000,
    "http://a.org/fr/",
    "http://a.org/fr/",
]


def classify_url_reference(
    url: str | None, rules: list, default: str = "allow"
) -> tuple:
    without_scheme = url.partition("://")[2] if url else ""
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


def assert_matches_reference(
    spark,
    urls: list,
    rules: list,
    raw_rules: list | None = None,
    default: str = "allow",
) -> None:
    pages = spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)
    pages = pages.selectExpr(
        "*", "0 AS host", "0 AS verdict", "7 AS _found", "0 AS key"
    )
    result = classify_urls(
        pages,
        spark.createDataFrame(raw_rules or rules, RULES_SCHEMA).coalesce(2),
        default,
    )
    expected = Counter(
        (url, *classify_url_reference(url, rules, default), 7) for url in urls
    )
    assert (
        count_rows(result, "url", "host", "path", "rule", "verdict", "_found")
        == expected
    )


def test_edge_case_urls(spark):
    assert_matches_reference(spark, EDGE_CASE_URLS, queries.URL_RULES)


def test_deeply_nested_rules_and_skewed_host_across_partitions(spark):
    rng = random.Random(0)

    def sample_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 4)))

    rules = [
        (*sample_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["http://{}{}".format(*sample_host_and_path()) for _ in range(1000)] + [
        f"http://b.a/x/{n}" for n in range(600)
    ]
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_matches_reference(spark, urls, rules, default="block")


def test_edge_case_rules(spark):
    raw_rules = [
        ("ORG", None, "allow"),
        ("org", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/", None),
    ]
    assert_matches_reference(spark, EDGE_CASE_URLS, [("org", "", "block")], raw_rules)


def test_empty_tables(spark):
    assert_matches_reference(spark, EDGE_CASE_URLS, [])
    assert_matches_reference(spark, [], queries.URL_RULES)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = Counter(
        (row["page_id"], *classify_url_reference(row["url"], queries.URL_RULES))
        for row in rows
    )
    assert count_rows(queries.url_verdicts(spark, sample_dir), "*") == expected
