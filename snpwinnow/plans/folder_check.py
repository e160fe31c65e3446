"""Validate the matrix filter's input folder before a long run."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from snpwinnow.functions.genotype import single_spaced, token_count
from snpwinnow.operators.annotation.regions import ALLELE_COLUMNS, ANNOTATION_COLUMNS
from snpwinnow.partitioning import skew_join
from snpwinnow.plans.variant_filter import FolderLayout
from snpwinnow.scratch import materialize
from snpwinnow.sources.genotype_files import PED_FIELDS
from snpwinnow.sources.storage import Storage
from snpwinnow.sources.text import FileNames, TextFiles, assign_line_numbers

_IS_VALID_SQL = f"""CASE kind WHEN 'map' THEN n_fields IN (3, 4)
                          WHEN 'alleles' THEN n_fields = {len(ALLELE_COLUMNS)}
                          WHEN 'annotations' THEN n_fields = {len(ANNOTATION_COLUMNS)}
                          ELSE n_fields = {len(PED_FIELDS) - 1} + 2 * n_variants END"""


def _shard_table(spark: SparkSession, shards: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"shard": pa.array(shards, pa.string())}))


def _file_inventory(
    shards: DataFrame, existing_files: Sequence[str], kind: str, names: FileNames
) -> DataFrame:
    """Return ``shard, kind, file_name, found`` for each shard's expected file of the given kind."""
    found = _shard_table(
        shards.sparkSession, sorted(set(names.ids_among(existing_files)))
    ).selectExpr("*", "true AS found")
    expected = shards.withColumns({"kind": lit(kind), "file_name": names.of("shard")})
    return expected.join(found, "shard", "left").fillna({"found": False})


def _field_counts(files: TextFiles, kind: str) -> DataFrame:
    """Return each line's position and ``n_fields``, without its text. ``file_id`` is a ``shard, kind`` struct."""
    lines = files.placed()
    if kind in ("ped", "map"):
        lines = lines.withColumn("line_text", expr(r"replace(line_text, '\t', ' ')"))
        lines = lines.withColumn("line_text", single_spaced("line_text"))
        n_fields = token_count("line_text")
    else:
        n_fields = expr(r"if(line_text = '', 0, size(split(line_text, '\t')))")
    file_id = expr(f"struct(file_id AS shard, '{kind}' AS kind)")
    return lines.withColumns(
        {"file_id": file_id, "n_fields": n_fields.cast("bigint")}
    ).drop("line_text")


def check_filter_folder(
    spark: SparkSession,
    folder: str,
    shards: Sequence[str] | DataFrame,
    layout: FolderLayout = FolderLayout(),
) -> DataFrame:
    """Validate the given shards' files and return ``shard, file_name, line_number, problem, n_fields`` per error.

    ``shards`` is a list or a DataFrame with a ``shard`` column. A ``missing_file`` has line number 0; an empty file
    does not count as missing. A ``bad_line`` (1-based) has the wrong field count: map files need three or four fields,
    allele files six and annotation files eight. A PED line needs six plus two per line of its map file, including
    malformed ones, and is not checked if the map file is missing. Blank lines are skipped, as in the readers.

    Each file is read once, and only the field count of each line is retained.
    """
    shard_ids = None if isinstance(shards, DataFrame) else shards
    requested = (
        shards.select("shard") if shard_ids is None else _shard_table(spark, shard_ids)
    ).distinct()
    patterns = layout.shard_files().items()
    existing_files = Storage(spark, folder).names(folder)
    files = materialize(
        reduce(
            DataFrame.union,
            (
                _file_inventory(requested, existing_files, kind, names)
                for kind, names in patterns
            ),
        )
    )
    field_counts = (
        _field_counts(TextFiles.of_set(spark, folder, names, shard_ids), kind)
        for kind, names in patterns
    )
    lines = assign_line_numbers(
        materialize(reduce(DataFrame.union, field_counts))
    ).filter("n_fields > 0")
    lines = lines.selectExpr("file_id.*", "line_no + 1 AS line_number", "n_fields")

    map_sizes = lines.filter("kind = 'map'").groupBy("shard").count()
    maps = files.filter("kind = 'map' AND found").join(map_sizes, "shard", "left")
    with_map_sizes = skew_join(
        lines,
        maps.selectExpr("shard", "coalesce(count, 0) AS n_variants"),
        "shard",
        "left",
    )
    invalid = skew_join(
        with_map_sizes.filter(f"NOT ({_IS_VALID_SQL})"), files, ["shard", "kind"]
    )
    missing = files.filter("NOT found").selectExpr(
        "shard", "file_name", "0L", "'missing_file'", "bigint(NULL)"
    )
    return invalid.selectExpr(
        "shard", "file_name", "line_number", "'bad_line' AS problem", "n_fields"
    ).union(missing)
