"""Read multiple text files as a single dataset.

Files in a *file set* are named prefix + ID + suffix. Any file may also be a directory of the same name that contains
ordered part files.

Line order is recovered without copying or shuffling the text. The scan provides each line's *position*: its file, its
split offset, and a row ID that increases within the task. Splits are fixed when the scan is created, so positions are
stable across passes and retries. Positions give an ordering at no extra cost; consecutive line numbers require one
count per split.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    format_string,
    lit,
    raise_error,
)

from snpwinnow.functions.text import percent_decode, percent_encode
from snpwinnow.operators.numbering import ROW_BITS
from snpwinnow.partitioning import broadcast_if_small, skew_join
from snpwinnow.scratch import materialize_with_metrics
from snpwinnow.session import clone_session
from snpwinnow.sources.storage import Storage, escape_glob

_SPLIT_KEY = ["file_id", "path", "split"]
_SCHEME_AND_HOST = "^[^/]*(?://[^/]*)?"


class FileNames(NamedTuple):
    """Naming pattern for the files in a file set."""

    prefix: str
    suffix: str

    def of(self, file_id: Column | str) -> Column:
        """Build the file name from an ID column. IDs are percent-encoded to prevent path traversal."""
        return concat(lit(self.prefix), percent_encode(file_id), lit(self.suffix))

    def ids_among(self, file_names: Sequence[str]) -> list[str]:
        """Extract the IDs from the file names that match this pattern."""
        pattern = re.compile(
            f"{re.escape(self.prefix)}(.*){re.escape(self.suffix)}", re.DOTALL
        )
        return [
            unquote(match[1]) for match in map(pattern.fullmatch, file_names) if match
        ]


def require_files(
    spark: SparkSession, folder: str, ids: Sequence[str] | None, *patterns: FileNames
) -> None:
    """Raise ``FileNotFoundError`` listing all missing files for the given IDs. Empty files count as present."""
    if not ids:
        return
    existing_files = Storage(spark, folder).names(folder)
    missing_files = []
    for names in patterns:
        missing_ids = sorted(set(ids).difference(names.ids_among(existing_files)))
        missing_files += [
            f"{names.prefix}{quote(file_id, safe='')}{names.suffix} (shard {file_id})"
            for file_id in missing_ids
        ]
    if missing_files:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing_files)}")


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative path of every non-hidden file under ``folder`` as ``file_id``, including empty files."""
    uris = spark.read.text(escape_glob(folder), recursiveFileLookup=True).inputFiles()
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(uris, pa.string())}))
    return paths_df.selectExpr(f"{_relative_path_sql(spark, folder)} AS file_id")


def _get_path_depth(spark: SparkSession, folder: str) -> int:
    """Return the number of path segments from the file system root to ``folder``."""
    return (
        re.sub(_SCHEME_AND_HOST, "", Storage(spark, folder).qualified(folder))
        .rstrip("/")
        .count("/")
    )


def _relative_path_sql(spark: SparkSession, folder: str) -> str:
    """Build a SQL expression that converts the URI in ``path`` to a path relative to ``folder``."""
    return percent_decode(
        f"regexp_replace(path, '{_SCHEME_AND_HOST}+(?:/[^/]*){{{_get_path_depth(spark, folder)}}}/', '')"
    )


def _first_path_segment_sql(spark: SparkSession, folder: str) -> str:
    """Build SQL for the first segment of :func:`_relative_path_sql`. Avoids a regex because it runs on every line."""
    n_slashes = f"{_get_path_depth(spark, folder)} + if(endswith(substring_index(path, '/', 2), '/'), 4, 2)"
    return percent_decode(
        f"substring_index(substring_index(path || '/', '/', {n_slashes}), '/', -1)"
    )


def _get_min_split_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the split size, in bytes, that Spark uses for file scans."""
    sizes = (
        spark.conf.get(f"spark.sql.files.{name}").lower()
        for name in ("maxPartitionBytes", "openCostInBytes")
    )
    parsed_sizes = (re.match(r"\s*([0-9]+)([kmgtp]?)", size).groups() for size in sizes)
    return max(
        1,
        min(
            int(number) * 1024 ** " kmgtp".index(unit) for number, unit in parsed_sizes
        ),
    )


def _file_order_window(*extra_order_exprs: str) -> WindowSpec:
    # Spark only zero-pads the numbers in part file names to a fixed width, so longer names must sort last.
    part_number = "try_cast(regexp_extract(path, '/part-([0-9]+)[^/]*$') AS bigint)"
    order_exprs = [
        "regexp_replace(path, '[^/]*$', '')",
        part_number,
        f"nvl2({part_number}, length(path), 0)",
        "path",
        *extra_order_exprs,
    ]
    return Window.partitionBy("file_id").orderBy(*map(expr, order_exprs))


def assign_line_numbers(positions_df: DataFrame) -> DataFrame:
    """Replace the position columns with a zero-based, per-file ``line_no``.

    ``positions_df`` must have a row for every line of :meth:`TextFiles.placed`; the text column is optional. Only the
    per-split counts are shuffled or materialized.
    """
    counts_df = positions_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("n_lines"), F.max("row").alias("last_row")
    )
    offset = (
        F.sum("n_lines").over(_file_order_window("split")) - 1 - col("last_row")
    ).alias("shift")
    offsets_df, metrics = materialize_with_metrics(
        counts_df.select(*_SPLIT_KEY, offset), n_splits="count(*)"
    )
    joined_df = skew_join(
        positions_df, broadcast_if_small(offsets_df, metrics["n_splits"]), _SPLIT_KEY
    )
    return joined_df.selectExpr(
        "file_id",
        "row + shift AS line_no",
        *positions_df.drop(*_SPLIT_KEY, "row").columns,
    )


@dataclass(frozen=True)
class TextFiles:
    """Reader for the text files at or under ``roots`` whose ``path`` satisfies the ``wanted`` predicate.

    Files that do not match are never opened. ``identify`` adds a ``file_id`` column derived from ``path``. The line
    separator is LF, CR or CRLF unless ``line_end`` overrides it.
    """

    spark: SparkSession
    roots: Sequence[str]
    wanted: Column
    identify: Callable[[DataFrame], DataFrame]
    has_parts: bool
    line_end: str | None = None

    @classmethod
    def of_set(
        cls,
        spark: SparkSession,
        folder: str,
        names: FileNames,
        ids: Sequence[str] | None = None,
        line_sep: str | None = None,
    ) -> Self:
        """Create a reader for a file set, optionally filtered to the given IDs."""
        name_sql = _first_path_segment_sql(spark, folder)
        encoded_id = f"substring({name_sql}, {len(names.prefix) + 1}, length({name_sql}) - {len(names.prefix + names.suffix)})"
        file_id = expr(percent_decode(encoded_id))
        path_filter = expr(name_sql).startswith(names.prefix) & expr(name_sql).endswith(
            names.suffix
        )
        if ids is not None:
            path_filter &= file_id.isin(list(ids))
        parts_glob = f"{escape_glob(folder)}/{escape_glob(names.prefix)}*{escape_glob(names.suffix)}/*"
        has_parts = Storage(spark, folder).has_match(parts_glob)
        return cls(
            spark,
            [folder],
            path_filter,
            lambda df: df.withColumn("file_id", file_id),
            has_parts,
            line_sep,
        )

    @classmethod
    def of_tree(
        cls, spark: SparkSession, folder: str, suffix: str, line_sep: str | None = None
    ) -> Self:
        """Create a recursive reader for the regular files ending in ``suffix``, using relative paths as IDs."""
        file_id = expr(_relative_path_sql(spark, folder))
        path_filter = file_id.endswith(suffix)
        return cls(
            spark,
            [folder],
            path_filter,
            lambda df: df.withColumn("file_id", file_id),
            False,
            line_sep,
        )

    @classmethod
    def of_list(cls, spark: SparkSession, paths: Mapping[int, str]) -> Self:
        """Create a reader from a mapping of file ID to path. All files are read in a single scan."""
        storages = [(Storage(spark, path), path) for path in paths.values()]
        qualified_paths = [storage.qualified(path) for storage, path in storages]
        table = pa.table(
            {
                "file_id": pa.array(list(paths), pa.int64()),
                "listed": pa.array(qualified_paths, pa.string()),
            }
        )
        lookup_df = broadcast_if_small(spark.createDataFrame(table), len(paths))
        path = percent_decode("path")

        def add_file_id(df: DataFrame) -> DataFrame:
            candidates_df = df.selectExpr(
                "*",
                f"explode(array({path}, regexp_replace({path}, '/[^/]*$', ''))) AS listed",
            )
            return candidates_df.join(lookup_df, "listed").drop("listed")

        has_parts = any(storage.is_folder(path) for storage, path in storages)
        return cls(
            spark, sorted(set(qualified_paths)), lit(True), add_file_id, has_parts
        )

    def lines(self) -> DataFrame:
        """Return the lines as ``file_id, line_text``."""
        return self.identify(self._scan(self.spark, "text")).selectExpr(
            "file_id", "value AS line_text"
        )

    def placed(self) -> DataFrame:
        """Return the lines with their positions as ``line_text, path, split, row, file_id``."""
        # Pin the splits: they follow the config of the session that created the scan, or else the available cores.
        conf_key = "spark.sql.files.minPartitionNum"
        min_partitions = self.spark.conf.get(conf_key, None) or str(
            self.spark.sparkContext.defaultParallelism
        )
        scan_df = self._scan(
            clone_session(self.spark, {conf_key: min_partitions}), "text"
        )
        position_exprs = [
            "path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS row",
        ]
        # Union with an empty DataFrame to rebind the scan to the caller's session.
        empty_df = self.spark.sql(
            "SELECT '' AS line_text, '' AS path, 0L AS split, 0L AS row LIMIT 0"
        )
        return self.identify(
            empty_df.union(scan_df.selectExpr("value", *position_exprs))
        )

    def ordered(self) -> DataFrame:
        """Return ``file_id, line_no, line_text`` without a counting pass. ``line_no`` increases per file, with gaps."""
        lines = self.placed()
        min_split_bytes = _get_min_split_bytes(self.spark)
        slot_sql = f"split div {min_split_bytes}"
        if self.has_parts:
            n_slots = expr(f"length div {min_split_bytes} + 1")
            first_slot = (F.sum(n_slots).over(_file_order_window()) - n_slots).alias(
                "first_slot"
            )
            parts_df = self.identify(self._scan(self.spark, "binaryFile")).select(
                "file_id", "path", first_slot
            )
            parts_df, metrics = materialize_with_metrics(parts_df, n_parts="count(*)")
            lines = skew_join(
                lines,
                broadcast_if_small(parts_df, metrics["n_parts"]),
                ["file_id", "path"],
            )
            slot_sql += " + first_slot"
        line_no = f"({slot_sql}) * {1 << ROW_BITS} + row % {1 << ROW_BITS} AS line_no"
        return lines.selectExpr("file_id", line_no, "line_text")

    def numbered(self) -> DataFrame:
        """Return ``file_id, line_no, line_text`` with a consecutive, zero-based ``line_no``. Needs a counting pass."""
        return assign_line_numbers(self.placed())

    def _scan(self, session: SparkSession, file_format: str) -> DataFrame:
        reader = session.read.format(file_format).option("recursiveFileLookup", True)
        if self.line_end:
            reader = reader.option("lineSep", self.line_end)
        df = reader.load([escape_glob(root) for root in self.roots])
        return (
            df.select("*", "_metadata")
            .withColumn("path", col("_metadata.file_path"))
            .filter(self.wanted)
        )


def read_files(
    spark: SparkSession,
    folder: str,
    names: FileNames,
    ids: Sequence[str] | None = None,
    dense: bool = True,
) -> DataFrame:
    """Read a file set as ``file_id, line_no, line_text``, optionally filtered to ``ids``, which must all exist.

    Lines are numbered from 0 regardless of how Spark splits the files. Setting ``dense=False`` saves one pass over the
    files, but line numbers are then only monotonically increasing and may differ between calls.
    """
    require_files(spark, folder, ids, names)
    files = TextFiles.of_set(spark, folder, names, ids)
    return files.numbered() if dense else files.ordered()


def parse_files(
    spark: SparkSession,
    folder: str,
    names: FileNames,
    ids: Sequence[str] | None,
    parse: Callable[[DataFrame], DataFrame],
    expected_format: str | None,
    dense: bool = False,
) -> DataFrame:
    """Apply ``parse`` to the output of :func:`read_files` and materialize ``file_id, line_no`` and the added columns.

    ``parse`` must add an ``is_sound`` validity flag. If ``expected_format`` is given, an invalid line raises
    :func:`malformed_line_error`. Unless ``dense`` is set, lines are counted only to report that error, so valid files
    are read once.
    """
    parsed_df = parse(read_files(spark, folder, names, ids, dense))
    result_df, metrics = materialize_with_metrics(
        parsed_df.drop("line_text"), n_broken="count_if(NOT is_sound)"
    )
    if expected_format and metrics["n_broken"]:
        malformed_df = parse(read_files(spark, folder, names, ids)).filter(
            "NOT is_sound"
        )
        malformed_df.select(
            malformed_line_error(names.of("file_id"), expected_format)
        ).first()
    return result_df


def malformed_line_error(file_name: Column, expected_format: str) -> Column:
    """Build an expression that raises with the file name, line number and truncated text of a :func:`read_files` row."""
    template = f"%s, line %d: expected {expected_format}, but found: %s"
    return raise_error(
        format_string(
            template, file_name, col("line_no") + 1, expr("left(line_text, 200)")
        )
    )
