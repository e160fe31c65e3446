"""Tests for discovering arbitrarily named study files and screening from raw genotypes. All files are synthetic."""

from random import Random

import numpy as np
import pytest

from snpwinnow.cli import main
from snpwinnow.operators.selection.pairing import match_matrices
from snpwinnow.operators.selection.sheets import parse_headers
from snpwinnow.queries import selection as queries
from snpwinnow.queries.workflows_sql import CASE_STATUS, KEYWORD_MATRIX_CELLS
from tests.support import make_df, lines_of_parts, collect_sorted_rows, run_sql
from tests.test_selectors import (
    _reference_forest_importances,
    _reference_relieff_scores,
)


def test_sheet_to_matrix_pairing_matches_brute_force(spark):
    rng = Random(2)

    def make_cohorts(count: int) -> list[list[str]]:
        starts = (rng.randrange(60) for _ in range(count))
        sampled_ids = (
            rng.choices(range(start, start + 8), k=rng.randrange(9)) for start in starts
        )
        return [
            [*map(str, ids), *["control"] * (rng.random() < 0.7)] for ids in sampled_ids
        ]

    matrices = make_cohorts(40) * 2
    sheets = make_cohorts(150)
    expected = []
    for sheet_id, sheet_samples in enumerate(sheets):
        overlaps = [
            len(set(sheet_samples) & set(matrix_samples)) for matrix_samples in matrices
        ]
        expected += [(sheet_id, overlaps.index(max(overlaps)), max(overlaps))] * any(
            overlaps
        )
    lines = (
        [(n, 0, "\t".join(["x", *ids])) for n, ids in enumerate(cohorts)]
        for cohorts in (matrices, sheets)
    )
    assert (
        collect_sorted_rows(
            match_matrices(
                *(parse_headers(make_df(spark, "matrix_lines", rows)) for rows in lines)
            )
        )
        == expected
    )


@pytest.mark.usefixtures("spark")
def test_discover_reuses_matrix_across_phenotype_files_and_reports_skipped_files(
    tmp_path,
):
    matrix = "x\ta\tb\tc\td\nv1\t0\t0\t2\t2\nv2\t0\t2\t0\t2\n"
    files = {
        "deep/er/my 100%.epiq": matrix,
        "later copy.epiq": matrix,
        "a+b/first.txt": "x\td\tc\tb\ta\nrep\t1\t1\t0\t0\n",
        "second.txt": "x\ta\tb\tc\td\te\nrep\t0\t1\t0\t1\t0\nmore\t0\t0\t1\t1\t1\n",
        "bare.txt": "x\ta\n",
        "strangers.txt": "x\tz\nrep\t1\n",
        "notes.txt": "",
        "plot.png": "?",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    cli_args = [
        "--selector",
        "relieff",
        "--additive",
        "v1",
        "--output",
        str(tmp_path / "out"),
    ]
    main(["discover", "--studies", str(tmp_path / "in"), *cli_args])
    assert {
        line for line in lines_of_parts(tmp_path / "out" / "rates") if ".txt" in line
    } == {
        "a+b/first.txt\tdeep/er/my 100%.epiq\t4\t1\t1.0\t0.0\t0.0",
        "second.txt\tdeep/er/my 100%.epiq\t4\t2\t0.5\t0.0\t0.5",
        "bare.txt\tdeep/er/my 100%.epiq\t1\t0\tNA\tNA\tNA",
        "strangers.txt\tNA\t0\t0\tNA\tNA\tNA",
        "notes.txt\tNA\t0\t0\tNA\tNA\tNA",
    }
    assert dict(
        line.split("\t") for line in lines_of_parts(tmp_path / "out" / "stray_files")
    ) == {
        "file": "reason",
        "later copy.epiq": "unpaired",
        "strangers.txt": "unpaired",
        "bare.txt": "no_fit",
        "notes.txt": "empty",
        "plot.png": "other_suffix",
    }


def test_keyword_screen_matches_reference_selectors(spark, sample_dir):
    cells = (
        run_sql(KEYWORD_MATRIX_CELLS, sample_dir)
        .to_pandas()
        .query("keyword == 'immune'")
    )
    matrix = cells.pivot(index="sample_id", columns="variant_id", values="dosage")
    status = (
        run_sql(CASE_STATUS, sample_dir)
        .to_pandas()
        .set_index("sample_id")
        .y.sort_index()
    )
    x = matrix.fillna(matrix.mean()).fillna(0).loc[status.index].to_numpy()
    y = status.to_numpy(float)
    actual = queries.screen_keyword_variants(spark, sample_dir).toArrow().to_pandas()
    actual = actual.set_index("variant_id").sort_index()
    assert list(actual.index) == list(matrix.columns) and set(actual.n_samples) == {
        len(y)
    }

    alpha = 5e-5 * np.abs(y @ x).max() / len(y)
    gradients = (y - x @ actual.coef) @ x / len(y)
    assert (
        np.abs(gradients - alpha * np.sign(actual.coef))
        <= alpha * np.where(actual.coef == 0, 1.001, 0.001)
    ).all()
    np.testing.assert_allclose(
        actual.importance, _reference_forest_importances(x, y, 300), atol=0.1
    )
    np.testing.assert_allclose(
        actual.score, _reference_relieff_scores(x, y), atol=1e-12
    )
    selector_masks = zip(
        actual.coef != 0,
        actual.importance > actual.importance.mean(),
        abs(actual.score) > abs(actual.score).mean(),
    )
    assert list(actual.picked_by) == [
        ",".join(np.compress(mask, ["lasso", "forest", "relieff"]))
        for mask in selector_masks
    ]


def test_keyword_screen_is_empty_without_case_status(spark, awkward_dir):
    assert queries.screen_keyword_variants(spark, awkward_dir).isEmpty()
