"""Tests for scratch tables, output publishing and incrementally updated batch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from snpwinnow.scratch import (
    get_checkpoint_dir,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from snpwinnow.session import run_concurrently
from snpwinnow.sources.batch_table import BatchTable, summed
from snpwinnow.sources.storage import SUPERSEDED_NAME, published
from tests.support import make_df, collect_sorted_rows


def _to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def _mock_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir_and_collects_metrics(spark):
    materialized, metrics = materialize_with_metrics(spark.range(10), total="sum(id)")
    assert metrics == {"total": 45}
    assert _to_local_path(materialized.inputFiles()[0]).is_relative_to(
        _to_local_path(get_checkpoint_dir(spark))
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_tables = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(4)),
        )
        paths = [_to_local_path(table.inputFiles()[0]) for table in scoped_tables]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert outer_table.count() == 3


def test_failed_write_preserves_existing_output(spark, tmp_path):
    (tmp_path / "result").write_text("old")
    with pytest.raises(InterruptedError), published(
        spark, str(tmp_path / "result")
    ) as staging_path:
        Path(staging_path).write_text("half")
        raise InterruptedError
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "result": "old"
    }


def test_overwrite_archives_previous_output(spark, tmp_path):
    (tmp_path / "result").write_text("old")
    with published(spark, str(tmp_path / "result")) as staging_path:
        Path(staging_path).write_text("new")
    assert (tmp_path / "result").read_text() == "new"
    assert [path.read_text() for path in (tmp_path / SUPERSEDED_NAME).iterdir()] == [
        "old"
    ]


def test_batches_merge_across_snapshots_and_retries(spark, tmp_path, tight):
    schema = "key string, n bigint"
    table = BatchTable(spark, str(tmp_path / "t[1]"), schema, summed("key"))
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.commit(
            batch_id,
            make_df(spark, schema, [("all", 1), (f"batch{batch_id}", batch_id)]),
        )
    assert collect_sorted_rows(table.read()) == [
        ("all", 5),
        *((f"batch{n}", n) for n in range(5)),
    ]
    assert collect_sorted_rows(
        table.read(before=3, keys=make_df(spark, "key string", [("all",)]))
    ) == [("all", 3)]
    assert table.next_batch_id() == 5


def test_batches_older_than_snapshot_are_expired(spark, tmp_path, tight):
    schema = "key string, n bigint"
    table = BatchTable(spark, str(tmp_path), schema, summed("key"), cluster_by="key")
    for batch_id in range(6):
        table.commit(batch_id, make_df(spark, schema, [("all", 1)]))
    assert {path.name[:15] for path in tmp_path.glob("batch=*")} == {
        f"batch={n:09d}" for n in (3, 4, 5)
    }
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.read(before=3)),
    ) == ([("all", 6)], [("all", 3)])
    with pytest.raises(LookupError, match="retired"):
        table.read(before=2)
