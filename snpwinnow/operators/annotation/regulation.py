"""Extend a selection of exonic variants with the non-coding variants that regulate the same genes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from snpwinnow.functions.genome import explode_bins, position_bin
from snpwinnow.functions.text import sorted_names
from snpwinnow.operators.annotation.filters import exonic_variant_genes, filter_region
from snpwinnow.operators.annotation.regions import (
    SITE_KEY,
    genic_sites,
    join_transcripts,
)
from snpwinnow.partitioning import skew_join
from snpwinnow.scratch import materialize

# Transcript regions in which a variant is considered regulatory for the gene.
REGULATORY_REGIONS = ("upstream", "UTR5", "UTR3", "splicing")


def _join_regulatory_elements(
    sites: DataFrame, elements: DataFrame, genes: DataFrame
) -> DataFrame:
    """Return ``variant_id, gene, element_id, element_type`` for each site in an element that targets one of ``genes``."""
    gene_elements = skew_join(
        elements.withColumnRenamed("target_gene", "gene"), genes, "gene", "left_semi"
    )
    valid_elements = gene_elements.filter("element_start < element_end").distinct()
    binned = valid_elements.select(
        "*", explode_bins("element_start + 1", "element_end")
    )
    candidates = skew_join(
        sites.select("*", position_bin("start_pos")), binned, ["chrom", "bin"]
    )
    overlaps = candidates.filter(
        "element_start < start_pos AND start_pos <= element_end"
    )
    return overlaps.selectExpr(
        "variant_id",
        "gene",
        "element_id",
        "coalesce(element_type, 'untyped') AS element_type",
    )


def find_regulatory_variants(
    alleles: DataFrame, transcripts: DataFrame, genes: DataFrame, elements: DataFrame
) -> DataFrame:
    """Return ``variant_id, gene, exonic, regions, element_types, n_elements`` for variants affecting one of ``genes``.

    ``exonic`` is true if the variant has an exonic annotation for the gene. A non-exonic site is regulatory if it lies
    in one of the :data:`REGULATORY_REGIONS` of the gene's transcripts, or in one of the ``elements`` that target the
    gene, at any distance. ``regions`` and ``element_types`` are comma-separated lists of those regions and element
    types, and ``n_elements`` counts the distinct elements.
    """
    genes = materialize(genes.select("gene").distinct())
    sites = materialize(alleles.select(*SITE_KEY).distinct())
    exonic_sites = materialize(filter_region(genic_sites(sites, transcripts)))
    non_coding_sites = sites.join(exonic_sites, SITE_KEY, "left_anti")
    overlaps = join_transcripts(
        non_coding_sites, skew_join(transcripts, genes, "gene", "left_semi")
    )
    return (
        overlaps.filter(col("region").isin(*REGULATORY_REGIONS))
        .select("variant_id", "gene", "region")
        .unionByName(
            _join_regulatory_elements(non_coding_sites, elements, genes),
            allowMissingColumns=True,
        )
        .unionByName(
            exonic_variant_genes(exonic_sites, genes), allowMissingColumns=True
        )
        .groupBy("variant_id", "gene")
        .agg(
            expr("count(whole_match) > 0 AS exonic"),
            sorted_names("region").alias("regions"),
            sorted_names("element_type").alias("element_types"),
            expr("count(DISTINCT element_id) AS n_elements"),
        )
    )
