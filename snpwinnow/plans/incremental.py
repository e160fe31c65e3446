"""Tables that are updated incrementally by batch upserts. Only new and changed rows are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snpwinnow.functions.genotype import missing_call_count
from snpwinnow.operators.annotation.filters import filter_region
from snpwinnow.operators.annotation.regions import SITE_KEY, genic_sites
from snpwinnow.operators.genotypes.lines import SAMPLE_KEY, latest_lines
from snpwinnow.scratch import materialize
from snpwinnow.sources.batch_table import BatchTable


class GenotypeStore:
    """Stores the latest line per shard and sample across all batches.

    An upsert reads the stored line numbers only for the shards in the incoming batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "shard string, sample_id string, line_no bigint, tokens string"
        self.table = BatchTable(spark, folder, schema, latest_lines, cluster_by="shard")

    def upsert(self, lines: DataFrame, batch_id: int | None = None) -> int:
        """Upsert a batch's current lines and return its batch id. A lower ``line_no`` never overwrites a higher one."""
        batch_id = self.table.next_batch_id() if batch_id is None else batch_id
        existing = self._line_numbers(before=batch_id, keys=lines.select(*SAMPLE_KEY))
        changes = lines.join(existing, SAMPLE_KEY, "left").filter(
            "stored_no IS NULL OR line_no > stored_no"
        )
        self.table.commit(batch_id, changes)
        return batch_id

    def report(self, batch_id: int) -> DataFrame:
        """Return ``shard, sample_id, line_no, outcome, n_missing`` for every line stored as of the given batch."""
        outcome = "CASE WHEN stored_no IS NULL THEN 'inserted' WHEN line_no > stored_no THEN 'updated' ELSE 'kept' END"
        return (
            self.table.read(before=batch_id + 1)
            .join(self._line_numbers(before=batch_id), SAMPLE_KEY, "left")
            .withColumns(
                {"outcome": expr(outcome), "n_missing": missing_call_count("tokens")}
            )
            .drop("tokens", "stored_no")
        )

    def _line_numbers(self, before: int, keys: DataFrame | None = None) -> DataFrame:
        return self.table.read(before, keys).selectExpr(
            *SAMPLE_KEY, "line_no AS stored_no"
        )


def _latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per variant.

    Releases are append-only, so each column changes monotonically and its min or max is the latest value.
    """
    return entries.groupBy("variant_id").agg(
        expr("min(allele) AS allele"),
        expr("max(n_sites) AS n_sites"),
        expr("any(exonic) AS exonic"),
    )


class CatalogStore:
    """Stores the counted ``allele``, ``n_sites`` and whether any site is ``exonic`` for each variant id."""

    def __init__(self, spark: SparkSession, folder: str, transcripts: DataFrame):
        schema = "variant_id string, allele string, n_sites int, exonic boolean"
        self.entries = BatchTable(spark, f"{folder}/entries", schema, _latest_entries)
        self._sites = BatchTable(
            spark,
            f"{folder}/sites",
            "variant_id string, chrom string, start_pos bigint",
        )
        self._transcripts = transcripts

    def apply(self, release: DataFrame) -> DataFrame:
        """Upsert a catalog release and return its variants' entries, marked ``inserted``, ``updated`` or ``kept``.

        Only new sites are annotated, and only changed entries are written. The entries are committed last, so a
        partially applied release is safe to retry.
        """
        batch_id = self.entries.next_batch_id()
        self._sites.commit(
            batch_id,
            release.select(*SITE_KEY)
            .distinct()
            .join(self._sites.read(batch_id), SITE_KEY, "left_anti"),
        )
        new_sites = self._sites.batch(batch_id)
        exonic = filter_region(genic_sites(new_sites, self._transcripts)).selectExpr(
            "variant_id", "true AS exonic"
        )
        updates = (
            release.select("variant_id", "alt_allele")
            .unionByName(
                new_sites.select("variant_id", "start_pos"), allowMissingColumns=True
            )
            .unionByName(exonic, allowMissingColumns=True)
            .groupBy("variant_id")
            .agg(
                expr(
                    "struct(min(alt_allele) AS allele, count(start_pos) AS n_sites, any(exonic) AS exonic) AS new"
                )
            )
        )
        existing = self.entries.read(batch_id, keys=release.select("variant_id"))
        existing = existing.selectExpr(
            "variant_id", "struct(allele, n_sites, exonic) AS old"
        )
        merged = materialize(
            updates.join(existing, "variant_id", "left").selectExpr(
                "variant_id",
                "least(old.allele, new.allele) AS allele",
                "int(coalesce(old.n_sites, 0) + new.n_sites) AS n_sites",
                "(old.exonic OR new.exonic) IS TRUE AS exonic",
                """CASE WHEN old IS NULL THEN 'inserted'
                        WHEN old = struct(allele, n_sites, exonic) THEN 'kept' ELSE 'updated' END AS outcome""",
            )
        )
        self.entries.commit(batch_id, merged.filter("outcome != 'kept'"))
        return merged
