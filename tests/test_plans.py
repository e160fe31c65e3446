"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from snpwinnow.operators.annotation.regions import resolve_variant_ids
from snpwinnow.operators.genotypes.calls import decode_calls
from snpwinnow.operators.genotypes.lines import validate_lines
from snpwinnow.operators.genotypes.maps import expected_token_counts, measured_ids
from snpwinnow.operators.selection.sheets import parse_headers, deduplicated_data_lines
from snpwinnow.queries import annotation, genotypes, network, selection
from snpwinnow.scratch import materialize
from tests.support import make_df

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(rows: DataFrame) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield ``id, key, text`` rows with a third on one hot key, and configure AQE to detect that as skew."""
    original_conf = {name: spark.conf.get(name) for name in SKEW_SETTINGS}
    for name, value in SKEW_SETTINGS.items():
        spark.conf.set(name, value)
    yield spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 9) AS key", "md5(string(id)) AS text"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def _run_variant_id_skew(rows: DataFrame) -> DataFrame:
    columns = [
        "id AS start_pos",
        "id AS end_pos",
        "text AS ref_allele",
        "'A' AS alt_allele",
        "'chr1' AS chrom",
    ]
    catalog = rows.selectExpr("string(key) AS variant_id", *columns)
    return resolve_variant_ids(measured_ids(catalog), catalog)


def _run_shard_skew(rows: DataFrame) -> DataFrame:
    lines = rows.selectExpr("string(key) AS shard", "id AS line_no", "text AS alleles")
    return validate_lines(lines, expected_token_counts(lines))


def _run_study_skew(rows: DataFrame) -> DataFrame:
    lines = rows.selectExpr("key AS study_id", "id AS line_no", "text AS line_text")
    return deduplicated_data_lines(lines, parse_headers(lines))


@pytest.mark.parametrize(
    "job", [_run_variant_id_skew, _run_shard_skew, _run_study_skew]
)
def test_skew_join_splits_hot_key_across_tasks(skewed, plan_of, job):
    result = job(skewed)
    result.collect()
    assert "skew=true" in plan_of(result)


def test_large_shard_is_decoded_in_parallel(spark):
    lines = spark.range(60_000).selectExpr(
        "'a' AS shard", "id AS line_no", "hex(id) AS sample_id", "'A G' AS alleles"
    )
    variants = make_df(
        spark, "shard string, ordinal bigint, line_no bigint", [("a", 0, 0)]
    )
    variants_with_ids = variants.withColumnRenamed("line_no", "variant_id")
    calls = decode_calls(
        materialize(lines), expected_token_counts(variants), variants_with_ids
    )
    partition_sizes = [
        row["count"] for row in calls.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 20_000


@pytest.mark.parametrize(
    "query",
    [
        annotation.annotate_variants,
        annotation.selected_variants,
        genotypes.dosage_additive,
        genotypes.pairwise_ld,
        network.candidate_variant_pairs,
        network.transition_matrix,
        selection.evaluate_relieff,
    ],
)
def test_plans_have_no_cross_join_row_udf_or_single_task_stage(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython|SinglePartition",
        plan_of(query(spark, sample_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(genotypes.dosage_additive(spark, sample_dir))
    assert "struct<shard:string,line_no:bigint,sample_id:string,alleles:string>" in plan
    assert "struct<variant_id:string,alt_allele:string>" in plan
    assert "In(layer" in plan_of(network.simplify_edges(spark, sample_dir))


@pytest.mark.parametrize(
    "query, scanned, most",
    [
        (network.transition_matrix, "src:string", 2),
        (selection.read_matrix_files, "line_text:string", 3),
        (selection.l2_normalize, "line_text:string", 1),
    ],
)
def test_shared_intermediates_are_not_recomputed(
    spark, sample_dir, plan_of, query, scanned, most
):
    assert plan_of(query(spark, sample_dir)).count(scanned) <= most


def test_genotype_lines_are_tokenized_once(spark, sample_dir, plan_of):
    assert (
        plan_of(genotypes.allele_frequencies(spark, sample_dir)).count(
            "regexp_replace(alleles"
        )
        == 1
    )
