"""Write multiple text files from ``file_name, line_no, line_text`` rows.

Lines are sorted by ``line_no`` (nulls first), then by text. A row with null text writes no line but still creates its
file. Each output is a regular file or, with ``in_parts``, a directory of part files. File size only affects the write
strategy:

* On a shared mount, tasks write regular files directly, and large files are split across several tasks.
* All other output uses Spark's writer and commit protocol, so it works on any file system configured for the cluster.
  Each file costs one rename regardless of its number of parts. A regular file is concatenated from the parts of all
  tasks if the file system can do so without copying (e.g. HDFS), and is otherwise written by a single task.
"""

import hashlib
import posixpath
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sha2

from snpwinnow.partitioning import (
    broadcast_if_small,
    skew_join,
    repartition_for_compute,
    task_count,
)
from snpwinnow.scratch import computed_once, materialize_with_metrics
from snpwinnow.sources.mounted_files import assemble_files, stream_files
from snpwinnow.sources.storage import Storage, escape_glob
from snpwinnow.sources.text import FileNames

# Maximum size of a file that a single task streams to a shared mount.
BYTES_PER_TASK = 64 << 20

_SORT_COLUMNS = ["file_name", "line_no", "line_text"]

Transform = Callable[[DataFrame], DataFrame]


def _identity(lines: DataFrame) -> DataFrame:
    return lines


def _sort_within_partitions(lines: DataFrame) -> DataFrame:
    return lines.sortWithinPartitions(*_SORT_COLUMNS).select("file_name", "line_text")


def _range_partition_and_sort(lines: DataFrame) -> DataFrame:
    # Partition on a prefix: Spark samples the keys to compute range boundaries, and a line can be megabytes long.
    text_prefix = expr("left(line_text, 256)")
    return _sort_within_partitions(
        lines.repartitionByRange(
            task_count(lines.sparkSession), "file_name", "line_no", text_prefix
        )
    )


def _write_to_mount(
    lines: DataFrame, staging_dir: str, folder: str, prepare: Transform
) -> None:
    is_large = expr(
        f"(sum(octet_length(line_text) + 1) > {BYTES_PER_TASK}) IS TRUE AS is_large"
    )
    files_df = lines.groupBy("file_name").agg(is_large)
    files_df, metrics = materialize_with_metrics(
        files_df, n_large="count_if(is_large)", n_small="count_if(NOT is_large)"
    )
    if metrics["n_large"]:
        large_files_df = broadcast_if_small(
            files_df.filter("is_large").select("file_name"), metrics["n_large"]
        )
        assemble_files(
            _range_partition_and_sort(
                prepare(skew_join(lines, large_files_df, "file_name", "left_semi"))
            ),
            staging_dir,
            folder,
        )
        lines = skew_join(lines, large_files_df, "file_name", "left_anti")
    if metrics["n_small"]:
        stream_files(
            _sort_within_partitions(
                prepare(repartition_for_compute(lines, "file_name"))
            ),
            staging_dir,
            folder,
        )


def _write_and_commit(
    lines: DataFrame,
    names: Iterable[str],
    staging_dir: str,
    folder: str,
    in_parts: bool,
) -> None:
    storage = Storage(lines.sparkSession, folder)
    hashed_df = lines.filter("line_text IS NOT NULL").withColumn(
        "file_name", sha2("file_name", 256)
    )
    partitioned_df = (
        _range_partition_and_sort(hashed_df)
        if in_parts or storage.can_join(staging_dir)
        else _sort_within_partitions(repartition_for_compute(hashed_df, "file_name"))
    )
    partitioned_df.write.partitionBy("file_name").options(
        maxRecordsPerFile=0, compression="none"
    ).text(f"{staging_dir}/parts")
    for name in names:
        parts_dir = (
            f"{staging_dir}/parts/file_name={hashlib.sha256(name.encode()).hexdigest()}"
        )
        target_path = f"{folder}/{name}"
        storage.make_folder(parts_dir)
        storage.make_folder(posixpath.dirname(target_path))
        storage.rename(
            parts_dir if in_parts else storage.join_parts(parts_dir), target_path
        )


def _write(
    lines: DataFrame,
    folder: str,
    in_parts: bool,
    names: Iterable[str] | None = None,
    prepare: Transform = _identity,
) -> None:
    """Write the files to ``folder``. The ``prepare`` transform must process each file's lines independently."""
    lines, storage = lines.select(*_SORT_COLUMNS), Storage(lines.sparkSession, folder)
    with storage.staging(folder) as staging_dir:
        if storage.is_mounted and not in_parts:
            _write_to_mount(
                lines,
                storage.mounted_path(staging_dir),
                storage.mounted_path(folder),
                prepare,
            )
        else:
            names = names or (
                row.file_name
                for row in lines.select("file_name").distinct().toLocalIterator()
            )
            _write_and_commit(prepare(lines), names, staging_dir, folder, in_parts)


def _materialize_and_write(
    lines: DataFrame, folder: str, in_parts: bool, names: Iterable[str] | None = None
) -> None:
    """Call :func:`_write`, materializing expensive input if collecting file names or sizes would recompute it."""
    is_single_pass = names is not None and (
        in_parts or not Storage(lines.sparkSession, folder).is_mounted
    )
    with (nullcontext if is_single_pass else computed_once)(
        lines.select(*_SORT_COLUMNS)
    ) as output_df:
        _write(output_df, folder, in_parts, names)


def _require_no_existing_files(
    lines: DataFrame, folder: str, patterns: Sequence[FileNames]
) -> None:
    storage = Storage(lines.sparkSession, folder)
    for prefix, suffix in patterns:
        if storage.has_match(
            f"{escape_glob(posixpath.join(folder, prefix))}*{escape_glob(suffix)}"
        ):
            raise FileExistsError(f"{folder} already has files named {prefix}*{suffix}")


def write_file_sets(
    lines: DataFrame, folder: str, *patterns: FileNames, in_parts: bool = False
) -> None:
    """Write the lines as new file sets. Fails if ``folder`` already contains files matching ``patterns``."""
    _require_no_existing_files(lines, folder, patterns)
    _materialize_and_write(lines, folder, in_parts)


def write_ordered_files(
    lines: DataFrame, folder: str, names: FileNames, in_parts: bool = False
) -> None:
    """Deduplicate the ``file_id, line_no, line_text`` rows and write them as a new file set."""
    _require_no_existing_files(lines, folder, [names])
    _write(
        lines.withColumn("file_name", names.of("file_id")),
        folder,
        in_parts,
        prepare=DataFrame.distinct,
    )


def publish_files(
    body_df: DataFrame,
    header_df: DataFrame,
    file_names: Sequence[str],
    folder: str,
    in_parts: bool = False,
) -> None:
    """Stage and publish a small number of named files with a common header.

    Each file contains the single ``line_text`` of ``header_df``, followed by its ``file_name, line_text`` rows from
    ``body_df`` sorted by text. Existing files are archived and replaced only after all new files are complete. A
    failed write leaves no partial output.
    """
    file_headers_df = header_df.select(
        explode(lit(list(file_names))).alias("file_name"), "line_text"
    )
    lines = file_headers_df.withColumn("line_no", lit(0)).unionByName(
        body_df.withColumn("line_no", lit(1))
    )
    storage = Storage(body_df.sparkSession, folder)
    with storage.staging(folder) as staging_dir:
        _materialize_and_write(lines, staging_dir, in_parts, file_names)
        for name in file_names:
            storage.publish(f"{staging_dir}/{name}", posixpath.join(folder, name))
