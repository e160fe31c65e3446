"""Variant map operators. The i-th line of a shard's map identifies the variant of each sample line's i-th call."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.operators.numbering import number_lines


def map_entries(map_lines: DataFrame) -> DataFrame:
    """Return ``shard, ordinal, chrom, variant_id, cm, pos`` per distinct map line, with zero-based ordinals."""
    numbered = number_lines(map_lines, "shard", "ordinal")
    return numbered.select("shard", "ordinal", "chrom", "variant_id", "cm", "pos")


def measured_ids(map_lines: DataFrame) -> DataFrame:
    """Return the distinct non-null ``variant_id`` values in the maps."""
    return map_lines.select("variant_id").filter("variant_id IS NOT NULL").distinct()


def measured_variants(map_lines: DataFrame) -> DataFrame:
    """Return ``variant_id, shard, ordinal, chrom, pos``, deduplicated to the first map entry per non-null ID."""
    return _first_entries(number_lines(map_lines.drop("cm"), "shard", "ordinal"))


def flag_first_entries(entries: DataFrame) -> DataFrame:
    """Add ``is_first``, which marks the first map entry of each variant (the one kept by deduplication)."""
    first_entries = _first_entries(entries).selectExpr(
        "shard", "ordinal", "true AS is_first"
    )
    return entries.join(first_entries, ["shard", "ordinal"], "left").fillna(
        {"is_first": False}
    )


def _first_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("variant_id IS NOT NULL")
        .groupBy("variant_id")
        .agg(expr("min(struct(shard, ordinal, chrom, pos)) AS entry"))
        .select("variant_id", "entry.*")
    )


def expected_token_counts(map_lines: DataFrame) -> DataFrame:
    """Return ``shard, n_expected``: the number of allele tokens on a valid sample line in each shard."""
    return map_lines.groupBy("shard").agg(
        expr("2 * count(DISTINCT line_no) AS n_expected")
    )


def counted_alleles(variants: DataFrame, alleles: DataFrame) -> DataFrame:
    """Return ``variant_id, shard, ordinal, allele, n_alts``, where ``allele`` is the effect allele that dosages count.

    The effect allele is the variant's minimum ``alt_allele`` in ``alleles``; variants without one are dropped.
    """
    alt_alleles = (
        alleles.filter("alt_allele IS NOT NULL")
        .groupBy("variant_id")
        .agg(
            expr("min(alt_allele) AS allele"),
            expr("int(count(DISTINCT alt_allele)) AS n_alts"),
        )
    )
    return variants.select("variant_id", "shard", "ordinal").join(
        alt_alleles, "variant_id"
    )
