"""Queries that map variants to genes, search genes by keyword, and select variants using both."""

from pyspark.sql import DataFrame, SparkSession

from snpwinnow.operators import inventory
from snpwinnow.operators.annotation import (
    codons,
    consequences,
    filters,
    ontology,
    regions,
    regulation,
    term_search,
)
from snpwinnow.operators.genotypes.blocks import haplotype_blocks, tag_assignments
from snpwinnow.operators.genotypes.maps import measured_ids
from snpwinnow.queries.settings import KEYWORDS, load_keyword_genes, load_genotypes
from snpwinnow.sources.tables import Tables


def resolve_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog coordinates and alleles of all measured variants."""
    tables = Tables(spark, data_dir)
    return regions.resolve_variant_ids(
        measured_ids(tables["map_lines"]), tables["snp_catalog"]
    )


def transcript_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region of every catalog site in each transcript that overlaps it or is within 1 kb."""
    tables = Tables(spark, data_dir)
    return regions.transcript_regions(tables["snp_catalog"], tables["transcripts"])


def annotate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every catalog site with its highest-precedence region and genes, or its nearest genes if intergenic."""
    tables = Tables(spark, data_dir)
    return regions.annotate_variants(tables["snp_catalog"], tables["transcripts"])


def variant_gene_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each measured variant to the genes in its annotation."""
    tables = Tables(spark, data_dir)
    return regions.variant_gene_links(
        measured_ids(tables["map_lines"]), tables["snp_catalog"], tables["transcripts"]
    )


def block_gene_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes that each haplotype block overlaps."""
    blocks = haplotype_blocks(load_genotypes(spark, data_dir))
    return regions.block_gene_overlap(blocks, Tables(spark, data_dir)["transcripts"])


def coding_consequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each coding catalog allele per transcript, with the amino acids for single-base substitutions."""
    tables = Tables(spark, data_dir)
    return codons.codon_changes(
        tables["snp_catalog"], tables["transcripts"], tables["coding_sequences"]
    )


def protein_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codon and amino acid changes of each coding catalog allele.

    Includes multi-base alleles and those that cross an exon boundary.
    """
    tables = Tables(spark, data_dir)
    return consequences.coding_consequences(
        tables["snp_catalog"], tables["transcripts"], tables["coding_sequences"]
    )


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ontology terms that contain each keyword."""
    return ontology.search_terms(Tables(spark, data_dir)["ontology_terms"], KEYWORDS)


def ranked_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ontology terms that match each keyword's words in any inflection, ranked by relevance."""
    return term_search.ranked_term_search(
        Tables(spark, data_dir)["ontology_terms"], KEYWORDS
    )


def genes_for_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gene lists for all keywords in one DataFrame."""
    term_genes = ontology.genes_for_terms(
        search_terms(spark, data_dir), Tables(spark, data_dir)["gene_terms"]
    )
    return ontology.summarize_genes(term_genes)


def selected_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured exonic variants in the keyword's genes, including those in overlapping genes."""
    sites = regions.genic_sites(
        resolve_variant_ids(spark, data_dir), Tables(spark, data_dir)["transcripts"]
    )
    return filters.selected_variants(sites, load_keyword_genes(spark, data_dir))


def tag_selection_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the keyword's exonic variants are in the default matrix and why the others are excluded."""
    assignments = tag_assignments(load_genotypes(spark, data_dir))
    return filters.selection_losses(selected_variants(spark, data_dir), assignments)


def regulatory_variant_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured variants that are exonic in or regulate the keyword's genes, with their regions and elements."""
    tables = Tables(spark, data_dir)
    alleles = resolve_variant_ids(spark, data_dir)
    genes = load_keyword_genes(spark, data_dir)
    return regulation.find_regulatory_variants(
        alleles, tables["transcripts"], genes, tables["regulatory_elements"]
    )


def regulatory_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured variant's most direct role for the keyword's genes and its distance from the gene start."""
    tables = Tables(spark, data_dir)
    alleles = resolve_variant_ids(spark, data_dir)
    genes = load_keyword_genes(spark, data_dir)
    return filters.regulatory_variants(
        alleles, tables["transcripts"], genes, tables["regulatory_elements"]
    )


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of shards, samples, measured and cataloged variants, genes and studies."""
    tables = Tables(spark, data_dir)
    return inventory.distinct_counts(
        n_shards=tables["map_lines"].select("shard"),
        n_samples=tables["ped_lines"].select("sample_id"),
        n_measured=tables["map_lines"].select("variant_id"),
        n_cataloged=tables["snp_catalog"].select("variant_id"),
        n_genes=tables["transcripts"].select("gene"),
        n_studies=tables["matrix_lines"].select("study_id"),
    )


def dataset_counts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of measured variants, catalog variants and genes per chromosome."""
    tables = Tables(spark, data_dir)
    return inventory.estimate_counts(
        tables["map_lines"], tables["snp_catalog"], tables["transcripts"]
    )
