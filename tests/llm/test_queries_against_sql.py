"""Compare the text queries that have a SQL equivalent against that SQL run in DuckDB."""

import os

import duckdb
import pytest

from snpwinnow.llm import queries, queries_sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_phrases: queries_sql.REPEATED_PHRASES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, tight, query):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, input_dir).toArrow(),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )
