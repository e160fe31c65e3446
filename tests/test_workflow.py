"""Tests for keyword workflow output files and stop/resume behavior."""

from dataclasses import replace
from pathlib import Path

import pytest
from snpwinnow.plans.keyword_workflow import KeywordWorkflow
from snpwinnow.queries import workflows_sql
from snpwinnow.queries.settings import KEYWORD, load_genotypes
from snpwinnow.sources.tables import Tables
from tests.support import lines_of, run_sql


def _read_matrix_cells(path: Path | str) -> list[tuple]:
    (label, *samples), *rows = (line.split("\t") for line in lines_of(path))
    assert label == "headerLine"
    cells = (
        (row[0], sample, cell)
        for row in rows
        for sample, cell in zip(samples, row[1:], strict=True)
    )
    return [
        (variant, sample, int(cell) if cell else None)
        for variant, sample, cell in sorted(cells)
    ]


def _expected(sql: str, folder: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(sql, folder).to_pylist())


def _get_modification_times(folder: Path | str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


@pytest.fixture
def workflow(spark, awkward_dir, tmp_path):
    return KeywordWorkflow(
        KEYWORD,
        load_genotypes(spark, awkward_dir),
        Tables(spark, awkward_dir),
        str(tmp_path),
    )


def test_partial_annotation_stage_is_not_marked_complete(workflow):
    workflow.run_to_alleles()
    assert {path.suffix for path in Path(workflow.output("annotations")).iterdir()} == {
        ".txt",
        ".avinput",
    }
    assert workflow.completed_stages() == ["genes", "blocks"]


def test_rerun_overwrites_outputs(workflow, awkward_dir):
    replace(workflow, tags_only=False).run()
    assert _read_matrix_cells(workflow.output("matrix")) == _expected(
        workflows_sql.EXONIC_MATRIX_CELLS, awkward_dir
    )
    replace(workflow, keyword="no such word").run()
    assert (
        len(lines_of(workflow.output("genes")))
        == len(lines_of(workflow.output("matrix")))
        == 1
    )
