"""Tests for reading text files in place and validating them. All inputs, including malformed ones, are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from snpwinnow.cli import main
from snpwinnow.operators.genotypes.maps import map_entries
from snpwinnow.plans.folder_check import check_filter_folder
from snpwinnow.scratch import new_scratch_path, scratch_scope
from snpwinnow.session import overridden
from snpwinnow.sources.text import FileNames, read_files
from tests.recovery import assert_recovers_from_shuffle_loss
from tests.support import lines_of_parts, collect_sorted_rows

FILES = {
    "mapped_1.ped": "f s1 0 0 1 -9 G A UNWANTED C\nf s2 0 0 1 -9 A G C UNWANTED\nf s1 0 0 1 -9 A A UNWANTED T\n",
    "mapped_1.map": "1 rs1 10\n1 rs2 20\n",
    "snp1.avinput": "chr1\t10\t10\tA\tG\trs1\n",
    "snp1.variant_function": "exonic\tGA\tchr1\t10\t10\tA\tG\trs1\n",
    "selectedGenes.txt": "chromosome_name\texternal_gene_name\n1\tGA\n",
}


def _write_input_files(path: Path, overrides: dict[str, str] | None = None) -> str:
    for name, text in (FILES | (overrides or {})).items():
        (path / name).write_text(text)
    return str(path)


def test_sort_key_needs_no_materialization_and_is_stable_across_configs(
    spark, tmp_path
):
    for name in "ab":
        (tmp_path / f"{name}.txt").write_text("".join(f"{n}\n" for n in range(3000)))
    with scratch_scope(spark), overridden(
        spark, "spark.sql.files.maxPartitionBytes", "2k"
    ):
        lines = read_files(spark, str(tmp_path), FileNames("", ".txt"), dense=False)
        assert not any(
            Path(urlparse(new_scratch_path(spark, "any")).path).parent.iterdir()
        )
        initial_rows = collect_sorted_rows(lines)
    assert lines.sparkSession is spark
    assert [(name, text) for name, _, text in initial_rows] == [
        (name, str(n)) for name in "ab" for n in range(3000)
    ]
    assert (
        collect_sorted_rows(
            lines.filter("file_id = 'b'")
            .union(lines.filter("file_id = 'a'"))
            .coalesce(1)
        )
        == initial_rows
    )


def test_sort_key_is_consistent_across_scans_after_shuffle_loss(
    spark, tmp_path, small_splits, tight
):
    (tmp_path / "a.txt").write_text("".join(f"{n}\n" for n in range(8000)))
    lines = read_files(spark, str(tmp_path), FileNames("", ".txt"), dense=False)

    def build_self_join():
        joined = lines.join(
            lines.selectExpr("line_no", "line_text AS again"), "line_no"
        )
        return joined.groupBy("line_text", "again").count()

    expected = spark.range(8000).selectExpr(
        "string(id) AS line_text", "string(id) AS again", "1L AS count"
    )
    assert_recovers_from_shuffle_loss(spark, build_self_join, expected.toArrow())


def test_folder_check_reports_all_errors_in_one_run(spark, tmp_path, small_splits):
    overrides = {
        "mapped_1.map": "1 rs1 10\n1\trs2\n",
        "mapped_1.ped": " f\ts  0 0 1 -9 A A C C \n" * 400 + "\nf s 0 0 1 -9 A A\n",
        "snp1.avinput": "",
        "snp1.variant_function": FILES["snp1.variant_function"] + "exonic GA\t\n",
        "mapped_2.ped": "unchecked without a map\n",
        "mapped_unlisted.map": "broken\n",
    }
    assert collect_sorted_rows(
        check_filter_folder(
            spark, _write_input_files(tmp_path, overrides), ["1", "2", "2"]
        )
    ) == [
        ("1", "mapped_1.map", 2, "bad_line", 2),
        ("1", "mapped_1.ped", 402, "bad_line", 8),
        ("1", "snp1.variant_function", 2, "bad_line", 2),
        *(
            ("2", name, 0, "missing_file", None)
            for name in ("mapped_2.map", "snp2.avinput", "snp2.variant_function")
        ),
    ]


def test_check_command_reports_no_errors_for_valid_folder(spark, tmp_path):
    main(
        [
            "check",
            "--genotypes",
            _write_input_files(tmp_path),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert lines_of_parts(tmp_path / "report") == [
        "shard\tfile_name\tline_number\tproblem\tn_fields"
    ]
