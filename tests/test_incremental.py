"""Tests for incremental stores and streaming jobs with duplicate, late-arriving and interrupted batches."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snpwinnow.operators.selection.evaluation import CausalVariants
from snpwinnow.plans.incremental import CatalogStore, GenotypeStore
from snpwinnow.sources.batch_table import BatchTable
from snpwinnow.streaming.base import StreamingJob
from snpwinnow.streaming.catalog import AnnotationStream
from snpwinnow.streaming.genotypes import AlleleFrequencyStream, DosageStream
from snpwinnow.streaming.network import DegreeStream
from snpwinnow.streaming.replicates import ReplicateStream
from tests.support import make_df, make_ped_line, collect_sorted_rows

LINES_SCHEMA = "shard string, sample_id string, line_no bigint, tokens string"
MAP_LINES = [("a", 0, "1", "rs1", None, 10)]


@pytest.fixture
def folders(spark, tmp_path):
    return spark, str(tmp_path / "inbox"), str(tmp_path / "output")


def _deliver(job: StreamingJob, *rows: tuple) -> None:
    make_df(job.spark, job.source, rows).coalesce(1).write.parquet(
        f"{job.inbox}/{uuid.uuid4().hex}"
    )
    job.catch_up()


def _deliver_and_crash(job: StreamingJob, *rows: tuple) -> None:
    """Process the rows and fail the job after a table commit, but before Spark checkpoints the batch as complete."""
    original_commit = BatchTable.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "commit", commit_and_crash)
        _deliver(job, *rows)


def test_genotype_upsert_ignores_stale_and_duplicate_lines(spark, tmp_path):
    store = GenotypeStore(spark, str(tmp_path))
    store.upsert(
        make_df(spark, LINES_SCHEMA, [("a", "s1", 5, "A A"), ("a", "s2", 1, "A A")])
    )
    updates_df = make_df(
        spark,
        LINES_SCHEMA,
        [("a", "s1", 4, "G G"), ("a", "s2", 6, "0 G"), ("a", "s3", 7, "G G")],
    )
    expected = [
        ("a", "s1", 5, "kept", 0),
        ("a", "s2", 6, "updated", 1),
        ("a", "s3", 7, "inserted", 0),
    ]
    assert collect_sorted_rows(store.report(store.upsert(updates_df))) == expected
    assert collect_sorted_rows(
        store.report(store.upsert(updates_df)), "line_no", "outcome"
    ) == [(n, "kept") for n in (5, 6, 7)]


def test_upsert_prunes_buckets_by_shard(spark, tmp_path):
    store = GenotypeStore(spark, str(tmp_path))
    store.upsert(
        make_df(spark, LINES_SCHEMA, [(f"shard{n}", "s1", 5, "A A") for n in range(40)])
    )
    unrelated_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "shard7" not in pq.read_table(path)["shard"].to_pylist()
    ]
    assert len(unrelated_files) > 8
    for path in unrelated_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    batch_id = store.upsert(
        make_df(
            spark,
            LINES_SCHEMA,
            [("shard7", "s1", 4, "G G"), ("shard7", "s2", 6, "G G")],
        )
    )
    assert collect_sorted_rows(store.table.batch(batch_id)) == [
        ("shard7", "s2", 6, "G G")
    ]


def test_failed_upsert_leaves_genotype_store_readable(spark, tmp_path):
    store = GenotypeStore(spark, str(tmp_path))
    lines = [("a", "s1", 5, "A A")]
    store.upsert(make_df(spark, LINES_SCHEMA, lines))
    failing_expr = "if(id = 7, raise_error('disk lost'), 'G G') AS tokens"
    with pytest.raises(Exception, match="disk lost"):
        store.upsert(
            spark.range(8).selectExpr(
                "'a' AS shard", "string(id) AS sample_id", "id AS line_no", failing_expr
            )
        )
    assert collect_sorted_rows(store.table.read()) == lines


def test_applying_catalog_release_is_idempotent(spark, tmp_path):
    transcript = (
        "T",
        "G",
        "chr1",
        "+",
        0,
        100,
        0,
        100,
        [{"exon_start": 0, "exon_end": 100}],
    )
    store = CatalogStore(
        spark, str(tmp_path), make_df(spark, "transcripts", [transcript])
    )
    store.apply(
        make_df(
            spark,
            "snp_catalog",
            [("a", "chr2", 5, 5, "A", None), ("b", "chr2", 5, 5, "A", "T")],
        )
    )
    release_df = make_df(
        spark,
        "snp_catalog",
        [("a", "chr1", 5, 5, "A", "G"), ("c", "chr2", 5, 5, "A", None)],
    )
    assert collect_sorted_rows(store.apply(release_df), "variant_id", "outcome") == [
        ("a", "updated"),
        ("c", "inserted"),
    ]
    assert collect_sorted_rows(store.apply(release_df), "variant_id", "outcome") == [
        ("a", "kept"),
        ("c", "kept"),
    ]
    assert collect_sorted_rows(store.entries.read()) == [
        ("a", "G", 2, True),
        ("b", "T", 1, False),
        ("c", None, 1, False),
    ]


def test_degree_stream_recovers_from_mid_batch_failure(folders):
    _deliver(DegreeStream(*folders), ("ppi", "A", "B"), ("ppi", "L", "L"))
    _deliver_and_crash(DegreeStream(*folders), ("ppi", "B", "A"), ("ppi", "A", "C"))
    job = DegreeStream(*folders)
    _deliver(job, ("ppi", "C", "A"))
    assert collect_sorted_rows(job.result(), "node", "degree") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
        ("L", 0),
    ]
    assert collect_sorted_rows(job.edges.read()) == [
        ("ppi", "A", "B"),
        ("ppi", "A", "C"),
    ]


def test_superseded_allele_counts_are_retracted_exactly_once(spark, folders):
    job = AlleleFrequencyStream(*folders, make_df(spark, "map_lines", MAP_LINES))
    _deliver(
        job, make_ped_line("a", 1, "s1", "T T"), make_ped_line("a", 2, "s2", "A A")
    )
    _deliver_and_crash(job, make_ped_line("a", 3, "s1", "A G"))
    _deliver(
        job, make_ped_line("a", 0, "s1", "C C"), make_ped_line("a", 3, "s1", "A G")
    )
    assert collect_sorted_rows(job.result()) == [
        ("rs1", "A", 3, 0.75),
        ("rs1", "G", 1, 0.25),
    ]


def test_missing_call_supersedes_dosage_and_malformed_lines_are_quarantined(
    spark, folders
):
    alleles_df = make_df(spark, "variant_id string, alt_allele string", [("rs1", "G")])
    job = DosageStream(*folders, make_df(spark, "map_lines", MAP_LINES), alleles_df)
    # The truncated line is synthetic test data.
    malformed_line = make_ped_line("a", 9, "s1", "G")
    _deliver(job, make_ped_line("a", 5, "s1", "G 0"), malformed_line)
    _deliver(job, make_ped_line("a", 1, "s1", "G G"), malformed_line)
    assert collect_sorted_rows(job.result()) == [("rs1", "s1", None, 5)]
    assert collect_sorted_rows(job.quarantine.read(), "line_no", "fault") == [
        (9, "short")
    ]


def test_annotations_are_partitioned_by_chromosome(spark, folders):
    job = AnnotationStream(*folders, make_df(spark, "transcripts", []))
    _deliver(job, ("a", "chr1", 5, 5, "A", "G"), ("a", "01", 5, 5, "A", "G"))
    _deliver(job, ("a", "chr1", 5, 5, "A", "T"))
    assert collect_sorted_rows(job.result(), "chrom", "gene") == [
        ("01", "NONE,NONE"),
        ("chr1", "NONE,NONE"),
    ]
    assert sorted(
        path.name for path in Path(job.annotations.folder).glob("*/chrom=*")
    ) == ["chrom=01", "chrom=chr1"]


def test_replicate_stream_handles_late_headers_and_updates(spark, folders):
    matrix = [
        (1, 0, "x\ta\tb\tc\td"),
        (1, 1, "causal\t0\t0\t2\t2"),
        (1, 2, "noise\t0\t2\t0\t2"),
    ]
    job = ReplicateStream(
        *folders, make_df(spark, "matrix_lines", matrix), CausalVariants(["causal"], [])
    )
    _deliver(job, (1, 7, "rep\t0\t1\t0\t1"), (1, 8, "other\t0"))
    assert job.result().isEmpty()
    _deliver(job, (1, 0, "x\ta\tb\tc\td"))
    assert collect_sorted_rows(job.result()) == [(1, 1, 0, 0, 1)]
    _deliver(job, (1, 3, "rep\t0\t0\t1\t1"))
    assert collect_sorted_rows(job.result()) == [(1, 1, 1, 0, 0)]
