import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import Document, generate_edge_case_documents, table


@pytest.fixture(scope="session")
def odd_rows() -> list[Document]:
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def odd_table(
    spark: SparkSession,
    odd_rows: list[Document],
    tmp_path_factory: pytest.TempPathFactory,
) -> DataFrame:
    """Return the edge-case documents with extra columns that collide with operator output and temporary columns."""
    colliding = "version _version _found _computed _place spans n_words kept fingerprint token_ids block rest".split()
    colliding += ["n_chars", "decoded"]
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    table(spark, odd_rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in colliding)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return table(spark, [])
