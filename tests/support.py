"""Helpers for building small inputs and comparing results."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snpwinnow.operators.genotypes.dataset import Genotypes
from snpwinnow.sources.tables import SCHEMAS

# With these limits a few hundred rows take the paths that are meant for very large or very skewed data.
TIGHT_LIMITS = {
    "partitioning.MAX_BROADCAST_ROWS": 0,
    "sources.batch_table.BATCHES_PER_SNAPSHOT": 2,
    "sources.text_output.BYTES_PER_TASK": 8000,
    "operators.numbering.LINES_PER_BUCKET": 8,
    "operators.annotation.regions.ZONE_BITS": 15,
    "operators.genotypes.calls.VARIANTS_PER_PAGE": 7,
    "operators.genotypes.calls.SAMPLES_PER_STRIPE": 16,
    "operators.genotypes.blocks.SPANS_PER_VARIANT": 2,
    "operators.genotypes.matrix.MAX_CUT_CALLS": 3,
    "operators.genotypes.linkage.VARIANTS_PER_CHUNK": 24,
    "operators.genotypes.linkage.SAMPLES_PER_TILE": 32,
    "operators.genotypes.linkage.REACHES_PER_WINDOW": 5,
    "operators.network.walk.ARCS_PER_STATE": 12,
    "operators.network.walk.MIN_ARCS_PER_TASK": 200,
    "operators.network.ranking.MAX_PUSHED_DOWN_K": 3,
    "operators.network.components.LAST_PAIRS": 2,
    "operators.network.disease_genes.ARCS_PER_FAN": 4,
    "operators.selection.fits.SAMPLES_PER_BLOCK": 32,
    "operators.selection.interactions.VARIANTS_PER_RANGE": 12,
    "operators.selection.fits.TRAITS_PER_BATCH": 3,
    "operators.selection.forest.SAMPLES_PER_SHARE": 64,
    "operators.blockwise.FAN_IN": 2,
}


@contextmanager
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`TIGHT_LIMITS`, and keep Spark from broadcasting."""
    with pytest.MonkeyPatch.context() as patch:
        for name, value in TIGHT_LIMITS.items():
            patch.setattr(f"snpwinnow.{name}", value)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A DataFrame with the schema of the named input table, or with the given one. Short rows end in nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(folder: Path, tables: dict[str, list[Sequence]]) -> str:
    """Write all input tables to a folder; those not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        # Parquet statistics leave NaN out, and DuckDB would trust them to decide that a NaN lies within range.
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
            write_statistics=False,
        )
    return str(folder)


def make_ped_line(
    shard: str,
    line_no: int,
    sample_id: str,
    alleles: str | None,
    typed_at: object = None,
) -> tuple:
    return shard, line_no, "family", sample_id, "0", "0", 0, "-9", alleles, typed_at


def make_genotypes(
    spark: SparkSession, ped_lines: Iterable[Sequence], map_lines: Iterable[Sequence]
) -> Genotypes:
    return Genotypes(
        make_df(spark, "ped_lines", ped_lines), make_df(spark, "map_lines", map_lines)
    )


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The rows as tuples, sorted with nulls first."""
    chosen = result.select(*columns) if columns else result
    return sorted(
        map(tuple, chosen.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def lines_of(path: Path | str) -> list[str]:
    """The lines of a plain file."""
    return Path(path).read_text().splitlines()


def lines_of_parts(folder: Path | str) -> list[str]:
    """The lines of a folder of parts."""
    return [
        line
        for part in sorted(Path(folder).iterdir())
        if part.name.startswith("part-")
        for line in lines_of(part)
    ]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """The tables have the same columns, types and rows, in any order and up to rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    inexact = [
        field.name
        for field in actual.schema
        if field.type == pa.float64() or pa.types.is_list(field.type)
    ]
    order = [(name, "ascending") for name in actual.column_names if name not in inexact]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        found = actual[name].combine_chunks()
        wanted = expected[name].combine_chunks()
        if pa.types.is_list(found.type):
            assert found.value_lengths().equals(wanted.value_lengths()), name
            found, wanted = found.flatten(), wanted.flatten()
        assert found.type == wanted.type, name
        if name in inexact:
            assert found.is_null().equals(wanted.is_null()), name
            np.testing.assert_allclose(
                found.drop_null(),
                wanted.drop_null(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert found.equals(wanted), f"{name} differs: {found.diff(wanted)[:500]}"
