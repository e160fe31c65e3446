"""Tests for text formats, using round trips and literal files (which catch bugs shared by a reader and its writer)."""

import pytest
from snpwinnow.operators.genotypes.maps import map_entries
from snpwinnow.sources.text import FileNames, read_files
from snpwinnow.sources.text_output import write_ordered_files
from tests.support import make_df, lines_of, lines_of_parts, collect_sorted_rows

ANNOTATIONS_SCHEMA = (
    "region string, gene string, chrom string, start_pos bigint, end_pos bigint, ref_allele string, "
    "alt_allele string, variant_id string"
)


@pytest.mark.parametrize(
    ("in_parts", "read_lines"), [(False, lines_of), (True, lines_of_parts)]
)
def test_writer_supports_both_layouts_and_prevents_path_traversal(
    spark, tmp_path, in_parts, read_lines
):
    file_ids = ["../up", "a b+c%41", "*?[é]", "", "k=v"]
    rows = [
        (file_id, n << 30, f"line {n}")
        for file_id in file_ids
        for n in range(12_000 if file_id else 1)
    ]
    folder = tmp_path / "out put é%41"
    pattern = FileNames("x-", ".txt")
    lines_df = make_df(spark, "file_id string, line_no bigint, line_text string", rows)
    write_ordered_files(lines_df, str(folder), pattern, in_parts)
    with pytest.raises(FileExistsError):
        write_ordered_files(lines_df, str(folder), pattern, in_parts)
    assert [path.name for path in tmp_path.iterdir()] == [folder.name]
    assert read_lines(folder / "x-k%3Dv.txt") == [f"line {n}" for n in range(12_000)]
    assert read_lines(folder / "x-.txt") == ["line 0"]
    for dense in (True, False):
        actual = collect_sorted_rows(
            read_files(spark, str(folder), pattern, dense=dense)
        )
        assert [(file_id, text) for file_id, _, text in actual] == [
            (file_id, text) for file_id, _, text in sorted(rows)
        ]
