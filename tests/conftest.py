import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from snpwinnow.session import build_session, overridden
from tests.awkward import generate_edge_case_tables
from tests.support import tight_limits, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def tight(spark: SparkSession) -> Iterator[None]:
    with tight_limits(spark):
        yield


@pytest.fixture
def small_splits(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables with default limits, then on the edge-case tables with reduced limits."""
    if request.param == "awkward":
        request.getfixturevalue("tight")
    return request.getfixturevalue(f"{request.param}_dir")
