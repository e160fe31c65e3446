"""Tests for Merkle tree manifests. All rows are synthetic, and some are deliberately tampered with."""

import shutil
from dataclasses import replace

import pytest

from snpwinnow.llm.manifest import Manifest, build_manifest
from snpwinnow.llm.merkle_trees import TreeShape
from tests.llm import plain
from tests.support import make_df, collect_sorted_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PARTITION_SIZES = {
    None: 3,
    "": 1,
    "Z": 8,
    "de": 9,
    "en": 513,
    "é": 64,
    "\U0001f600": 2,
    "Ａ": 1,
    "fr": 65,
}


@pytest.fixture(scope="module")
def rows(odd_rows) -> list[tuple]:
    langs = [lang for lang, size in PARTITION_SIZES.items() for _ in range(size)]
    regular_rows = [
        (1000 + n * 7919 % 1009, "web", lang, n, f"Text {n}")
        for n, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (doc_id, None, "odd", text and len(text) or None, text)
        for doc_id, text in odd_rows
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (5000, "a", "odd", 1, "one id"),
        (5000, "b", "odd", 1, "two texts"),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("manifests") / "usual"
    conflicting_columns = (
        f"'mine' AS {name}"
        for name in ("tree", "index", "digest", "part", "leaf", "proof", "n")
    )
    build_manifest(
        make_df(spark, SCHEMA, rows)
        .selectExpr("*", *conflicting_columns)
        .repartition(3),
        str(path),
    )
    return path


def collect_sorted_tuples(proofs_df) -> list[tuple]:
    return sorted(
        (
            (*row[:4], [tuple(step) for step in row.proof])
            for row in proofs_df.collect()
        ),
        key=str,
    )


def test_proofs_match_full_tree_reference_with_only_some_levels_stored(
    spark, rows, folder
):
    assert collect_sorted_tuples(Manifest.open(spark, str(folder)).proofs()) == sorted(
        plain.merkle_proofs(rows), key=str
    )
    assert sorted(path.name for path in (folder / "rows").iterdir()) == [
        "level-0",
        "level-3",
        "level-6",
    ]


def test_proofs_for_selected_ids_with_custom_tree_shape(spark, rows, tmp_path, tight):
    manifest = build_manifest(
        make_df(spark, SCHEMA, rows),
        str(tmp_path / "out"),
        shape=TreeShape(fan_in=3, stride=2),
    )
    doc_ids = [None, 5000, rows[100][0], rows[100][0], -999]
    expected = sorted(
        (proof for proof in plain.merkle_proofs(rows, 3) if proof[0] in doc_ids),
        key=str,
    )
    assert (
        collect_sorted_tuples(
            manifest.proofs(make_df(spark, "doc_id long", zip(doc_ids)))
        )
        == expected
    )
    assert manifest.root == expected[0][3]


def test_only_unchanged_rows_pass_verification(spark, rows, folder):
    doc_id, source, lang, n_chars, text = rows[200]
    tampered_rows = [
        (doc_id, source, lang, n_chars, text.lower()),
        (doc_id, source, "de", n_chars, text),
        (doc_id, *[None] * 4),
    ]
    results = (
        Manifest.open(spark, str(folder))
        .verify(make_df(spark, SCHEMA, [*rows, *tampered_rows, (-999,)]))
        .collect()
    )
    assert sum(row.verified for row in results) == len(rows)
    (proof,) = (
        proof_row[4]
        for proof_row in plain.merkle_proofs(rows)
        if proof_row[0] == doc_id
    )
    expected = {
        (doc_id, plain.compute_root_from_proof(plain.leaf_of(row), proof))
        for row in tampered_rows
    } | {(-999, None)}
    assert {
        (row.doc_id, row.folded_root) for row in results if not row.verified
    } == expected


def test_differences_classify_removed_added_duplicated_and_changed_rows(
    spark, rows, folder
):
    manifest = Manifest.open(spark, str(folder))
    assert (
        manifest.differences(
            make_df(spark, SCHEMA, rows[::-1]).selectExpr("*", "1 AS leaf", "2 AS n")
        ).collect()
        == []
    )
    replica_rows = [
        (*rows[1][:4], None),
        *rows[2:-1],
        rows[2],
        rows[2],
        (-999,),
        (None, "new"),
    ]
    assert set(
        collect_sorted_rows(manifest.differences(make_df(spark, SCHEMA, replica_rows)))
    ) == {
        (rows[0][0], "removed", 1, 0),
        (rows[1][0], "changed", 1, 1),
        (rows[2][0], "added", 0, 2),
        (5000, "removed", 1, 0),
        (-999, "added", 0, 1),
        (None, "added", 0, 1),
    }


def test_locates_corruption_in_stored_manifest(spark, folder, tmp_path):
    manifest = Manifest.open(spark, str(folder))
    copy_dir = tmp_path / "copy"
    assert manifest.faults().collect() == []
    shutil.copytree(
        folder,
        copy_dir,
        ignore=lambda path, _: ["level-0"] if path.endswith("rows") else [],
    )
    leaves = manifest.rows.leaves()
    largest_tree = leaves.filter("n_leaves = 513").first().tree
    digest_expr = f"if(tree = {largest_tree} AND index = 512, sha2('other', 256), digest) AS digest"
    leaves.filter("tree != 0").selectExpr(
        "* EXCEPT (digest)", digest_expr
    ).write.parquet(str(copy_dir / "rows" / "level-0"))
    corrupted = replace(Manifest.open(spark, str(copy_dir)), root="0" * 64)
    assert collect_sorted_rows(corrupted.faults()) == [
        ("root", 0, 0, 0),
        ("rows", 0, 3, 0),
        ("rows", largest_tree, 3, 1),
    ]


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, rows, tmp_path):
    leaf = plain.leaf_of(rows[0])
    single = build_manifest(make_df(spark, SCHEMA, rows[:1]), str(tmp_path / "single"))
    assert collect_sorted_tuples(single.proofs()) == [
        (rows[0][0], leaf, leaf, leaf, [])
    ]
    empty = build_manifest(make_df(spark, SCHEMA, []), str(tmp_path / "empty"))
    assert (empty.root, empty.proofs().collect()) == (None, [])
    assert [
        row.verified for row in empty.verify(make_df(spark, SCHEMA, rows[:1])).collect()
    ] == [False]
    assert collect_sorted_rows(empty.differences(make_df(spark, SCHEMA, rows[:1]))) == [
        (rows[0][0], "added", 0, 1)
    ]
    assert collect_sorted_rows(single.differences(make_df(spark, SCHEMA, []))) == [
        (rows[0][0], "removed", 1, 0)
    ]
    assert single.faults().union(empty.faults()).collect() == []
