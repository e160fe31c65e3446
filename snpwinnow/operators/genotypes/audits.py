"""Data quality checks for catalog consistency, dosage coding and per-sample calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, shiftright

from snpwinnow.functions.genotype import (
    dosage,
    heterozygous_call_count,
    missing_call_count,
    single_spaced,
    token_count,
)
from snpwinnow.operators.genotypes.calls import (
    PAGE_KEY,
    VARIANT_KEY,
    split_into_pages,
    with_page_offsets,
)
from snpwinnow.operators.genotypes.frequencies import summarize_alleles
from snpwinnow.operators.genotypes.maps import flag_first_entries, map_entries
from snpwinnow.partitioning import skew_join


def audit_against_catalog(
    variants: DataFrame, counts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Validate each measured variant against the catalog entries with the same ID.

    Returns ``variant_id, chrom, pos, n_sites, n_alts, status``. The status is the first match among ``unknown`` (not
    in the catalog), ``unplaced`` (no map position), ``moved`` (the catalog has a different position),
    ``allele_mismatch`` (a called allele is missing from the catalog) and ``ok``.

    Sites and alleles from both sources are unioned and compared by aggregation. This avoids collecting all rows of a
    skewed ID, one with very many catalog entries, in a single task.
    """
    catalog_records = catalog.selectExpr(
        "variant_id",
        "true AS cataloged",
        """stack(3, chrom, start_pos, NULL, false, NULL, NULL, ref_allele, false, NULL, NULL, alt_allele, true)
           AS (chrom, pos, allele, is_alt)""",
    )
    measured_sites = variants.selectExpr(
        "variant_id", "false", "'chr' || chrom", "pos", "NULL", "false"
    )
    called_alleles = (
        counts.selectExpr(*VARIANT_KEY, "explode(array(a1, a2)) AS allele")
        .filter("allele != '0'")
        .distinct()
        .join(variants.hint("shuffle_hash"), VARIANT_KEY)
        .selectExpr("variant_id", "false", "NULL", "NULL", "allele", "false")
    )
    status_expr = """CASE WHEN n_sites = 0 THEN 'unknown' WHEN pos <= 0 THEN 'unplaced' WHEN moved THEN 'moved'
                     WHEN mismatched THEN 'allele_mismatch' ELSE 'ok' END AS status"""
    return (
        catalog_records.union(measured_sites)
        .union(called_alleles)
        .groupBy("variant_id", "chrom", "pos", "allele")
        .agg(
            expr("any(cataloged) AS cataloged"),
            expr("any(NOT cataloged) AS measured"),
            expr("any(is_alt) AS is_alt"),
        )
        .groupBy("variant_id")
        .agg(
            expr("substring(max(if(measured, chrom, NULL)), 4) AS chrom"),
            expr("max(if(measured, pos, NULL)) AS pos"),
            expr("int(count_if(cataloged AND pos IS NOT NULL)) AS n_sites"),
            expr("int(count_if(is_alt AND allele IS NOT NULL)) AS n_alts"),
            expr("any(NOT cataloged AND pos IS NOT NULL) AS moved"),
            expr("any(NOT cataloged AND allele IS NOT NULL) AS mismatched"),
        )
        .filter("pos IS NOT NULL")
        .selectExpr("variant_id", "chrom", "pos", "n_sites", "n_alts", status_expr)
    )


def audit_dosage_coding(counts: DataFrame, effect_alleles: DataFrame) -> DataFrame:
    """Count the calls per variant where ordered and additive dosage coding disagree.

    Returns ``variant_id, n_calls, n_hidden, n_inflated, counted_is_minor``. ``n_hidden`` counts missing calls that
    ordered coding converts to a number; ``n_inflated`` counts heterozygous calls that it encodes as 2.
    """
    return (
        counts.join(effect_alleles.hint("shuffle_hash"), VARIANT_KEY)
        .withColumns({"ordered": dosage("ordered"), "additive": dosage("additive")})
        .groupBy(*VARIANT_KEY, "variant_id", "allele")
        .agg(
            expr("sum(n) AS n_calls"),
            expr("sum(if(additive IS NULL, n, 0)) AS n_hidden"),
            expr("sum(if(additive != ordered, n, 0)) AS n_inflated"),
        )
        .join(summarize_alleles(counts).hint("shuffle_hash"), VARIANT_KEY)
        .selectExpr(
            "variant_id",
            "n_calls",
            "n_hidden",
            "n_inflated",
            "allele = minor AS counted_is_minor",
        )
    )


def sample_call_counts(current_ped_lines: DataFrame, map_lines: DataFrame) -> DataFrame:
    """Return ``sample_id, n_calls, n_missing, n_heterozygous`` over the measured variants.

    Counts are computed on whole pages without splitting them. The few calls at unnamed or duplicate variants are then
    subtracted.
    """
    excluded = with_page_offsets(
        flag_first_entries(map_entries(map_lines)).filter("NOT is_first")
    )
    excluded = excluded.groupBy(*PAGE_KEY).agg(collect_list("place").alias("places"))
    pages = split_into_pages(
        current_ped_lines.select(
            "shard", "sample_id", single_spaced("alleles").alias("tokens")
        )
    )
    excluded_calls_expr = "array_join(transform(places, place -> parts[2 * place] || ' ' || parts[2 * place + 1]), ' ')"
    sign = col("sign")
    return (
        skew_join(pages, excluded, PAGE_KEY, "left")
        # A single-row generator makes Spark split the page once instead of once per offset.
        .selectExpr(
            "*", "explode(array(if(places IS NULL, NULL, split(page, ' ')))) AS parts"
        )
        .selectExpr(
            "sample_id",
            f"stack(2, 1, page, -1, {excluded_calls_expr}) AS (sign, tokens)",
        )
        .filter("tokens IS NOT NULL")
        .groupBy("sample_id")
        .agg(
            F.sum(sign * shiftright(token_count("tokens"), 1)).alias("n_calls"),
            F.sum(sign * missing_call_count("tokens")).alias("n_missing"),
            F.sum(sign * heterozygous_call_count("tokens")).alias("n_heterozygous"),
        )
    )
