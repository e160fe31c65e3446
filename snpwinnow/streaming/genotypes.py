"""Streaming jobs for genotype lines. Variant maps are static; lines may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from snpwinnow.functions.genotype import missing_call_count
from snpwinnow.operators.genotypes.calls import encode_dosages, genotype_counts
from snpwinnow.operators.genotypes.frequencies import allele_copies
from snpwinnow.operators.genotypes.lines import (
    LINE_KEY,
    SAMPLE_KEY,
    validate_lines,
    current_lines,
)
from snpwinnow.operators.genotypes.maps import (
    counted_alleles,
    expected_token_counts,
    measured_variants,
)
from snpwinnow.plans.incremental import GenotypeStore
from snpwinnow.scratch import materialize
from snpwinnow.session import run_concurrently
from snpwinnow.sources.batch_table import BatchTable, summed
from snpwinnow.sources.tables import SCHEMAS
from snpwinnow.streaming.base import StreamingJob


def _get_latest_dosages(dosages: DataFrame) -> DataFrame:
    return dosages.groupBy("variant_id", "sample_id").agg(
        expr("max_by(dosage, line_no) AS dosage"), expr("max(line_no) AS line_no")
    )


class DosageStream(StreamingJob):
    """Maintains additive dosages for the variants in ``alleles`` and writes invalid lines to a quarantine table."""

    source = "ped_lines"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        map_lines: DataFrame,
        alleles: DataFrame,
    ):
        super().__init__(spark, inbox, folder)
        schema = "variant_id string, sample_id string, dosage int, line_no bigint"
        self.dosages = BatchTable(
            spark, f"{folder}/dosages", schema, _get_latest_dosages
        )
        schema = f"{SCHEMAS[self.source]}, fault string"
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", schema, lambda df: df.distinct()
        )
        self._expected = materialize(expected_token_counts(map_lines))
        self._counted = materialize(
            counted_alleles(measured_variants(map_lines), alleles)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = validate_lines(batch_df, self._expected).filter(
            "fault IS NOT NULL"
        )
        dosages = encode_dosages(batch_df, self._expected, self._counted, "additive")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.commit(batch_id, invalid_df),
            lambda: self.dosages.commit(batch_id, dosages),
        )

    def result(self) -> DataFrame:
        """Return ``variant_id, sample_id, dosage, line_no``."""
        return self.dosages.read()


class AlleleFrequencyStream(StreamingJob):
    """Maintains running allele counts. When a line is replaced, its counts are retracted and the new ones added."""

    source = "ped_lines"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, map_lines: DataFrame
    ):
        super().__init__(spark, inbox, folder)
        schema = "variant_id string, allele string, copies bigint"
        self.counts = BatchTable(
            spark, f"{folder}/counts", schema, summed("variant_id", "allele")
        )
        self._store = GenotypeStore(spark, f"{folder}/lines")
        self._expected = materialize(expected_token_counts(map_lines))
        self._variants = materialize(
            measured_variants(map_lines).select("variant_id", "shard", "ordinal")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.upsert(current_lines(batch_df, self._expected), batch_id)
        upserted_df = self._store.table.batch(batch_id)
        replaced_df = self._store.table.read(
            before=batch_id, keys=upserted_df.select(*SAMPLE_KEY)
        )
        changes_df = upserted_df.withColumn("sign", lit(1)).union(
            replaced_df.withColumn("sign", lit(-1))
        )
        deltas_df = allele_copies(genotype_counts(changes_df, weight="sign")).filter(
            "allele IS NOT NULL AND copies != 0"
        )
        self.counts.commit(
            batch_id, deltas_df.join(self._variants, ["shard", "ordinal"])
        )

    def result(self) -> DataFrame:
        """Return ``variant_id, allele, copies, frequency``."""
        frequency = "copies / sum(copies) OVER (PARTITION BY variant_id) AS frequency"
        return self.counts.read().filter("copies > 0").selectExpr("*", frequency)


class DailyIntakeStream(StreamingJob):
    """Aggregates ingestion volume, invalid lines and missing calls by genotyping date (UTC)."""

    source = "ped_lines"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, map_lines: DataFrame
    ):
        super().__init__(spark, inbox, folder)
        schema = "typed_on date, n_lines bigint, n_unsound bigint, n_calls bigint, n_missing bigint"
        self.days = BatchTable(spark, f"{folder}/days", schema, summed("typed_on"))
        self._expected = materialize(expected_token_counts(map_lines))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = validate_lines(
            stream_df.filter("typed_at IS NOT NULL"), self._expected
        )
        return validated_df.select(
            *LINE_KEY,
            expr(
                "date_from_unix_date(int(floor(unix_seconds(typed_at) / 86400))) AS typed_on"
            ),
            expr("1L AS n_lines"),
            expr("if(fault IS NULL, 0L, 1L) AS n_unsound"),
            expr("if(fault IS NULL, n_tokens div 2, 0) AS n_calls"),
            when(isnull("fault"), missing_call_count("tokens"))
            .otherwise(0)
            .alias("n_missing"),
        ).dropDuplicates(LINE_KEY)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.commit(batch_id, self.days.merge(batch_df.drop(*LINE_KEY)))

    def result(self) -> DataFrame:
        """Return ``typed_on, n_lines, n_unsound, n_calls, n_missing``."""
        return self.days.read()
