"""Validate and ingest a batch of genotype lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snpwinnow.operators.genotypes.audits import sample_call_counts
from snpwinnow.operators.genotypes.dataset import Genotypes
from snpwinnow.operators.genotypes.lines import LINE_KEY, classify_lines
from snpwinnow.scratch import materialize
from snpwinnow.session import run_concurrently
from snpwinnow.sources import genotype_files
from snpwinnow.sources.storage import Storage, published

_TABLES = ("clean", "superseded", "quarantine")
_TARGET_TABLE_SQL = "CASE status WHEN 'current' THEN 'clean' WHEN 'superseded' THEN 'superseded' ELSE 'quarantine' END"


def validate_ped_lines(genotypes: Genotypes, folder: str) -> DataFrame:
    """Split the PED lines into three tables in ``folder``: ``clean``, ``superseded`` and ``quarantine`` (malformed).

    Returns ``shard, line_no, sample_id, n_tokens, n_expected, status`` for every line.
    """
    lines = classify_lines(genotypes.ped_lines, genotypes.expected)
    spark = lines.sparkSession
    storage = Storage(spark, folder)
    with published(spark, folder) as staging_dir:
        lines.selectExpr("*", f"{_TARGET_TABLE_SQL} AS table").write.partitionBy(
            "table"
        ).parquet(staging_dir)
        for table in _TABLES:
            storage.make_folder(f"{staging_dir}/table={table}")
            storage.rename(f"{staging_dir}/table={table}", f"{staging_dir}/{table}")
    written = spark.read.schema(lines.schema).parquet(
        *(f"{folder}/{table}" for table in _TABLES)
    )
    return written.select(*LINE_KEY, "sample_id", "n_tokens", "n_expected", "status")


def import_genotypes(genotypes: Genotypes, folder: str) -> DataFrame:
    """Publish each shard's map and current lines, single-spaced, to ``folder``. Malformed lines go to ``quarantine``.

    Returns a summary per ``sample_id``: the line counts ``n_current``, ``n_superseded`` and ``n_rejected``, plus
    ``n_calls``, ``n_missing``, ``n_heterozygous`` and ``call_rate`` over the measured variants.
    """
    spark = genotypes.ped_lines.sparkSession
    lines = materialize(classify_lines(genotypes.ped_lines, genotypes.expected))
    current = lines.filter("status = 'current'")
    is_rejected = "status NOT IN ('current', 'superseded')"
    with published(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            lambda: genotype_files.write_genotypes(
                Genotypes(current, genotypes.map_lines), staging_dir
            ),
            lambda: lines.filter(is_rejected).write.parquet(
                f"{staging_dir}/quarantine"
            ),
        )
    status_counts = lines.groupBy("sample_id").agg(
        expr("count_if(status = 'current') AS n_current"),
        expr("count_if(status = 'superseded') AS n_superseded"),
        expr(f"count_if({is_rejected}) AS n_rejected"),
    )
    call_counts = sample_call_counts(current, genotypes.map_lines)
    summary = status_counts.join(call_counts, "sample_id", "left").fillna(0)
    return summary.selectExpr("*", "1 - try_divide(n_missing, n_calls) AS call_rate")


def import_genotype_folder(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Run :func:`import_genotypes` on the files in ``source``. Any mix of tabs and spaces may delimit the fields."""
    return import_genotypes(genotype_files.read_genotypes(spark, source), folder)
