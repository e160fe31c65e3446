"""Annotate variants and haplotype blocks with gene models. A *site* is a distinct ``variant_id, chrom, start_pos``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.functions.genome import explode_bins, position_bin, transcript_region
from snpwinnow.partitioning import skew_join

POSITION_KEY = ["chrom", "start_pos"]
SITE_KEY = ["variant_id", *POSITION_KEY]
ALLELE_COLUMNS = [
    "chrom",
    "start_pos",
    "end_pos",
    "ref_allele",
    "alt_allele",
    "variant_id",
]
ANNOTATION_COLUMNS = ["region", "gene", *ALLELE_COLUMNS]

FLANK_BP = 1000
NO_GENE = "NONE"

# Regions from highest to lowest precedence; regions in the same group rank equally.
REGION_PRECEDENCE = (
    ("exonic", "splicing"),
    ("ncRNA_exonic", "ncRNA_splicing"),
    ("ncRNA_intronic",),
    ("UTR5", "UTR3"),
    ("intronic",),
    ("upstream", "downstream"),
)

# The nearest-gene search is partitioned into zones of 2**ZONE_BITS bases, with a summary row per zone as a fallback.
ZONE_BITS = 22


def filter_by_variant_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``variant_id`` appears in ``ids``."""
    return skew_join(df, ids.select("variant_id"), "variant_id", "left_semi")


def resolve_variant_ids(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each ``variant_id`` in the catalog, returning one row per position and alternate allele."""
    matched_variants = filter_by_variant_ids(
        catalog.filter("alt_allele IS NOT NULL"), ids
    )
    return matched_variants.select(*ALLELE_COLUMNS).distinct()


def join_transcripts(
    variants: DataFrame,
    transcripts: DataFrame,
    flank_bp: int = FLANK_BP,
    how: str = "inner",
) -> DataFrame:
    """Join each ``chrom, start_pos`` to the transcripts within ``flank_bp`` bases of it, and add the ``region``."""
    binned = transcripts.distinct().select(
        "*", explode_bins(f"tx_start - {flank_bp} + 1", f"tx_end + {flank_bp}")
    )
    join_condition = f"chrom = tx_chrom AND bin = tx_bin AND tx_start - {flank_bp} < start_pos AND start_pos <= tx_end + {flank_bp}"
    return (
        variants.select("*", position_bin("start_pos"))
        .join(
            binned.withColumnsRenamed({"chrom": "tx_chrom", "bin": "tx_bin"}),
            expr(join_condition),
            how,
        )
        .withColumn("region", transcript_region("start_pos"))
        .drop("bin", "tx_chrom", "tx_bin")
    )


def transcript_regions(variants: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return each site with ``gene, transcript_id, region`` for every transcript it overlaps or is within 1 kb of."""
    overlaps = join_transcripts(variants.select(*SITE_KEY).distinct(), transcripts)
    return overlaps.select(*SITE_KEY, "gene", "transcript_id", "region").distinct()


def _resolve_region_precedence(overlaps: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate transcript overlaps into one ``region, gene`` per key; both are null if no transcript matched.

    Only the highest-precedence regions are kept. Tied regions are concatenated with ``;`` and their genes with ``,``.
    """
    region_groups = [
        ", ".join(f"'{region}'" for region in group) for group in REGION_PRECEDENCE
    ]
    rank_cases = " ".join(
        f"WHEN region IN ({group}) THEN {rank}"
        for rank, group in enumerate(region_groups)
    )
    regions_sql = f"array_intersect(array({', '.join(region_groups)}), best.region)"
    return (
        overlaps.selectExpr(*keys, "region", "gene", f"CASE {rank_cases} END AS rank")
        .groupBy(*keys)
        .agg(
            expr("min(rank) AS best_rank"),
            expr("collect_set(struct(rank, region, gene)) AS met"),
        )
        .selectExpr(
            *keys,
            "if(best_rank IS NULL, NULL, filter(met, m -> m.rank = best_rank)) AS best",
        )
        .selectExpr(
            *keys,
            f"array_join({regions_sql}, ';') AS region",
            "array_join(sort_array(array_distinct(best.gene)), ',') AS gene",
        )
    )


def genic_sites(variants: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return the non-intergenic rows of :func:`annotate_variants`, avoiding the cost of the nearest-gene search."""
    return _resolve_region_precedence(
        join_transcripts(variants.select(*SITE_KEY).distinct(), transcripts), SITE_KEY
    )


def _with_nearest_genes(
    positions: DataFrame, variants: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Add the nearest genes to ``positions``, the distinct positions of ``variants``.

    ``left_gene`` is the last gene to end before the position, and ``right_gene`` the first to start after it.
    Positions and transcript boundaries are sorted together within each zone, so no task sorts a whole chromosome.
    """
    zone_sql = f"shiftright(start_pos, {ZONE_BITS}) AS zone"
    boundaries = transcripts.selectExpr(
        "chrom",
        "stack(2, tx_end, gene, NULL, tx_start, NULL, gene) AS (start_pos, ending, starting)",
    )

    def previous_non_null(column: str, partition_by: str, order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last({column}, true) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    nearest_outside_zone = (
        variants.select(*POSITION_KEY)
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("chrom", expr(zone_sql))
        .agg(
            expr(
                "min_by(ending, struct(-start_pos, ending)) FILTER (WHERE ending IS NOT NULL) AS ending"
            ),
            expr(
                "min_by(starting, struct(start_pos, starting)) FILTER (WHERE starting IS NOT NULL) AS starting"
            ),
        )
        .selectExpr(
            "chrom",
            "zone",
            f"{previous_non_null('ending', 'chrom', 'zone')} AS far_left",
            f"{previous_non_null('starting', 'chrom', 'zone DESC')} AS far_right",
        )
    )
    unique_boundaries = boundaries.groupBy(*POSITION_KEY).agg(
        expr("min(ending) AS ending"), expr("min(starting) AS starting")
    )
    return (
        positions.unionByName(unique_boundaries, allowMissingColumns=True)
        .selectExpr("*", zone_sql)
        .selectExpr(
            "*",
            f"{previous_non_null('ending', 'chrom, zone', 'start_pos, ending')} AS near_left",
            f"{previous_non_null('starting', 'chrom, zone', 'start_pos DESC, starting')} AS near_right",
        )
        .filter("ending IS NULL AND starting IS NULL")
        .join(nearest_outside_zone, ["chrom", "zone"], "left")
        .selectExpr(
            *positions.columns,
            "coalesce(near_left, far_left) AS left_gene",
            "coalesce(near_right, far_right) AS right_gene",
        )
    )


def _annotate_positions(variants: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return ``chrom, start_pos, region, gene``, annotating each position once even if several variants share it."""
    overlaps = join_transcripts(
        variants.select(*POSITION_KEY).distinct(), transcripts, how="left"
    )
    nearest_genes_sql = (
        f"coalesce(left_gene, '{NO_GENE}') || ',' || coalesce(right_gene, '{NO_GENE}')"
    )
    return _with_nearest_genes(
        _resolve_region_precedence(overlaps, POSITION_KEY), variants, transcripts
    ).selectExpr(
        *POSITION_KEY,
        "coalesce(region, 'intergenic') AS region",
        f"coalesce(gene, {nearest_genes_sql}) AS gene",
    )


def annotate_variants(variants: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return every site with its ``region`` and ``gene``; ``intergenic`` sites list the nearest gene on each side."""
    sites = variants.select(*SITE_KEY).distinct()
    return sites.join(
        _annotate_positions(variants, transcripts), POSITION_KEY, "left"
    ).select(*SITE_KEY, "region", "gene")


def annotate_alleles(alleles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Prepend each site's ``region`` and ``gene`` columns to the output of :func:`resolve_variant_ids`."""
    return alleles.join(
        _annotate_positions(alleles, transcripts), POSITION_KEY, "left"
    ).select(*ANNOTATION_COLUMNS)


def variant_gene_links(
    ids: DataFrame, catalog: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Return ``variant_id, gene, exonic, n_sites`` for each gene annotated at the given variants' genic sites."""
    return (
        genic_sites(filter_by_variant_ids(catalog, ids), transcripts)
        .selectExpr(
            "variant_id", "region", "explode(array_distinct(split(gene, ','))) AS gene"
        )
        .groupBy("variant_id", "gene")
        .agg(
            expr("any(startswith(region, 'exonic')) AS exonic"),
            expr("int(count(*)) AS n_sites"),
        )
    )


def block_gene_overlap(blocks: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return ``tag, gene, n_transcripts, coding`` for each gene that overlaps a haplotype block by at least one base."""
    block_intervals = blocks.selectExpr(
        "variant_ids[0] AS tag", "'chr' || chrom AS chrom", "bp1", "bp2"
    )
    binned = transcripts.distinct().select("*", explode_bins("tx_start + 1", "tx_end"))
    overlaps_cds_sql = """exists(exons, e -> greatest(bp1 - 1, tx_start, cds_start, e.exon_start)
                                   < least(bp2, tx_end, cds_end, e.exon_end) AND e.exon_start < e.exon_end)"""
    return (
        block_intervals.select("*", explode_bins("bp1", "bp2"))
        .join(binned, ["chrom", "bin"])
        .filter("greatest(bp1 - 1, tx_start) < least(bp2, tx_end)")
        .groupBy("tag", "gene")
        .agg(
            expr("int(count(DISTINCT transcript_id)) AS n_transcripts"),
            expr(f"any({overlaps_cds_sql} IS TRUE) AS coding"),
        )
    )
