"""Tests for writing text files from multiple tasks and to file systems accessible only through Spark."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from snpwinnow.sources import text_output
from tests.support import lines_of

N_ROWS = 6000
MATRIX_LINES = ["headerLine\ta\tb", *sorted(f"rs{n}\t{n % 3}\t" for n in range(N_ROWS))]


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """Return a ``viewfs://`` URI for ``tmp_path`` that only the Hadoop FileSystem API can resolve."""
    mount_table_id = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.t{mount_table_id}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://t{mount_table_id}/data"


@pytest.fixture
def variants(spark) -> DataFrame:
    """Return unsorted rows with both block and annotation columns, heavily skewed toward one chromosome."""
    return spark.range(N_ROWS, numPartitions=3).selectExpr(
        "if(id % 500 = 0, '2', '1') AS chrom",
        *(
            f"id * 7919 % 2003 AS {name}"
            for name in ("bp1", "bp2", "start_pos", "end_pos")
        ),
        *(
            f"'é' || id AS {name}"
            for name in ("region", "gene", "ref_allele", "alt_allele", "variant_id")
        ),
        "0.5D AS kb",
        "1 AS n_variants",
        "array(repeat('v', if(id = 7, 100000, 3))) AS variant_ids",
    )


def _read_file_contents(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in folder.iterdir()
        if path.suffix != ".crc"
    }


@pytest.mark.parametrize(
    "bytes_per_task", [1, 2000, 1 << 20], ids=["large", "mixed", "small"]
)
def test_lines_are_computed_once_regardless_of_file_size(
    spark, tmp_path, monkeypatch, bytes_per_task
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    columns = "if(id % 500 = 0, 'few', 'many') AS file_name", "string(id) AS line_text"
    body = spark.range(N_ROWS, numPartitions=3).selectExpr(*columns)
    header = spark.sql("SELECT 'head' AS line_text")
    n_cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(text_output, "BYTES_PER_TASK", bytes_per_task)
    text_output.publish_files(
        body.mapInArrow(count_rows, body.schema), header, ["few", "many"], str(tmp_path)
    )
    assert lines_of(tmp_path / "few") == [
        "head",
        *sorted(str(n) for n in range(0, N_ROWS, 500)),
    ]
    assert lines_of(tmp_path / "many") == [
        "head",
        *sorted(str(n) for n in range(N_ROWS) if n % 500),
    ]
    assert row_counter.value == N_ROWS
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached
