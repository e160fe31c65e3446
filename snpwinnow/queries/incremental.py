"""Queries that build a table incrementally, using batch upserts or streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snpwinnow.operators.annotation.regions import filter_by_variant_ids
from snpwinnow.operators.genotypes.lines import current_lines
from snpwinnow.plans.incremental import CatalogStore, GenotypeStore
from snpwinnow.queries.annotation import selected_variants
from snpwinnow.queries.settings import CAUSAL_VARIANTS, load_genotypes
from snpwinnow.scratch import new_scratch_path
from snpwinnow.sources.tables import Tables
from snpwinnow.streaming.base import StreamingJob, backfill
from snpwinnow.streaming.catalog import AnnotationStream
from snpwinnow.streaming.genotypes import (
    AlleleFrequencyStream,
    DailyIntakeStream,
    DosageStream,
)
from snpwinnow.streaming.network import DegreeStream
from snpwinnow.streaming.replicates import ReplicateStream

SECOND_DELIVERY_START = "2025-02-10 00:00:00Z"
NEW_RELEASE = 138


def upsert_genotype_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the PED lines in two batches, split by `typed_at`, and report the outcome for each stored line."""
    genotypes = load_genotypes(spark, data_dir)
    store = GenotypeStore(spark, new_scratch_path(spark, "genotype-store"))
    in_first_batch = expr(f"(typed_at < TIMESTAMP '{SECOND_DELIVERY_START}') IS TRUE")
    store.upsert(
        current_lines(genotypes.ped_lines.filter(in_first_batch), genotypes.expected)
    )
    return store.report(
        store.upsert(
            current_lines(
                genotypes.ped_lines.filter(~in_first_batch), genotypes.expected
            )
        )
    )


def apply_catalog_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older catalog releases, apply the latest release, and report the changes."""
    tables = Tables(spark, data_dir)
    store = CatalogStore(
        spark, new_scratch_path(spark, "catalog-store"), tables["transcripts"]
    )
    store.apply(tables["snp_catalog"].filter(f"build < {NEW_RELEASE}"))
    return store.apply(tables["snp_catalog"].filter(f"build >= {NEW_RELEASE}"))


def _replay_stream(
    tables: Tables, job_cls: type[StreamingJob], *static_inputs: object
) -> DataFrame:
    base_dir = new_scratch_path(tables.spark, "stream")
    return backfill(
        job_cls(
            tables.spark, f"{base_dir}/inbox", f"{base_dir}/output", *static_inputs
        ),
        tables[job_cls.source],
    )


def stream_keyword_dosages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the additive dosages of the keyword-selected variants from a stream of PED lines."""
    tables = Tables(spark, data_dir)
    alleles_df = filter_by_variant_ids(
        tables["snp_catalog"], selected_variants(spark, data_dir)
    )
    return _replay_stream(tables, DosageStream, tables["map_lines"], alleles_df)


def stream_allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update allele counts and frequencies as PED lines arrive and supersede earlier ones."""
    tables = Tables(spark, data_dir)
    return _replay_stream(tables, AlleleFrequencyStream, tables["map_lines"])


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count PED lines, malformed lines and missing calls per genotyping date."""
    tables = Tables(spark, data_dir)
    return _replay_stream(tables, DailyIntakeStream, tables["map_lines"])


def stream_annotate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each catalog site the first time it appears in the stream."""
    tables = Tables(spark, data_dir)
    return _replay_stream(tables, AnnotationStream, tables["transcripts"])


def stream_network_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each node's degree per layer from a stream of edges."""
    return _replay_stream(Tables(spark, data_dir), DegreeStream)


def stream_replicate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each study's mean ReliefF selection metrics from a stream of phenotype replicates."""
    tables = Tables(spark, data_dir)
    return _replay_stream(
        tables, ReplicateStream, tables["matrix_lines"], CAUSAL_VARIANTS
    )
