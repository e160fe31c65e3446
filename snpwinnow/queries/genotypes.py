"""Genotype queries: parsing, validation, dosage encoding, shard merging and linkage disequilibrium (LD)."""

from pyspark.sql import DataFrame, SparkSession

from snpwinnow.functions.genotype import Coding
from snpwinnow.operators.genotypes import (
    audits,
    blocks,
    calls,
    frequencies,
    lines,
    linkage,
    maps,
    merge,
)
from snpwinnow.operators.genotypes.matrix import dosage_matrix
from snpwinnow.plans import intake, variant_filter
from snpwinnow.queries.settings import load_genotypes
from snpwinnow.scratch import new_scratch_path
from snpwinnow.sources import genotype_files
from snpwinnow.sources.matrix_files import MATRIX_SUFFIX, write_matrix
from snpwinnow.sources.tables import Tables


def read_map_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one MAP file per shard and read them back, adding each line's ordinal and a first-occurrence flag."""
    export_dir = new_scratch_path(spark, "maps")
    genotype_files.write_map_files(Tables(spark, data_dir)["map_lines"], export_dir)
    return maps.flag_first_entries(
        maps.map_entries(genotype_files.read_map_lines(spark, export_dir))
    )


def read_ped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a PED/MAP file pair per shard and decode the files into one call per variant and sample."""
    export_dir = new_scratch_path(spark, "genotypes")
    genotype_files.write_genotypes(load_genotypes(spark, data_dir), export_dir)
    genotypes = genotype_files.read_genotypes(spark, export_dir, dense=False)
    calls_df = calls.decode_calls(
        genotypes.ped_lines, genotypes.expected, genotypes.variants.drop("chrom", "pos")
    )
    return calls_df.select("variant_id", "sample_id", "shard", "a1", "a2")


def validate_ped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PED line's status, writing current lines to a clean table and quarantining malformed ones."""
    return intake.validate_ped_lines(
        load_genotypes(spark, data_dir), new_scratch_path(spark, "intake")
    )


def shard_sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which samples are missing from some shards and how much of their data a left merge would drop."""
    return merge.sample_gaps(load_genotypes(spark, data_dir))


def repeat_line_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discordance between each sample's repeat measurements and its current PED line."""
    genotypes = load_genotypes(spark, data_dir)
    return lines.repeat_concordance(genotypes.ped_lines, genotypes.expected)


def audit_map_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag measured variants that are missing from the catalog or have mismatched positions or alleles."""
    genotypes = load_genotypes(spark, data_dir)
    catalog_df = Tables(spark, data_dir)["snp_catalog"]
    return audits.audit_against_catalog(
        genotypes.variants, calls.genotype_counts(genotypes.lines), catalog_df
    )


def counted_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured variant's ordinal in the PED lines and the counted allele used for its dosages."""
    tables = Tables(spark, data_dir)
    return maps.counted_alleles(
        maps.measured_variants(tables["map_lines"]), tables["snp_catalog"]
    )


def _dosages(spark: SparkSession, data_dir: str, coding: Coding) -> DataFrame:
    genotypes = load_genotypes(spark, data_dir)
    alleles_df = counted_alleles(spark, data_dir)
    return calls.encode_dosages(
        genotypes.ped_lines, genotypes.expected, alleles_df, coding
    ).drop("line_no")


def dosage_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each call as 0, 1 or 2 using the default coding, which depends on allele order."""
    return _dosages(spark, data_dir, "ordered")


def dosage_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each call as the number of copies of the counted allele; missing calls are null."""
    return _dosages(spark, data_dir, "additive")


def dosage_coding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the default coding per variant: masked missing calls, inflated dosages and if the minor allele is counted."""
    counts_df = calls.genotype_counts(load_genotypes(spark, data_dir).lines)
    return audits.audit_dosage_coding(counts_df, counted_alleles(spark, data_dir))


def merge_shards_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-merge the ordered dosages of all shards, keeping only the samples in the latest shard."""
    catalog_df = Tables(spark, data_dir)["snp_catalog"]
    return dosage_matrix(
        load_genotypes(spark, data_dir), catalog_df, "ordered", "left"
    ).dosages()


def merge_shards_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the additive dosage matrix for all variants and samples as part files, and return its rows."""
    catalog_df = Tables(spark, data_dir)["snp_catalog"]
    matrix = dosage_matrix(
        load_genotypes(spark, data_dir), catalog_df, "additive", "full"
    ).stored()
    write_matrix(
        matrix,
        f"{new_scratch_path(spark, 'matrix')}/dosages{MATRIX_SUFFIX}",
        in_parts=True,
    )
    return matrix.rows()


def allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's major allele, minor allele and minor allele frequency (MAF)."""
    genotypes = load_genotypes(spark, data_dir)
    return frequencies.allele_frequencies(
        calls.genotype_counts(genotypes.lines), genotypes.variants
    )


def pair_genotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joint genotype counts and r-squared for all pairs of common variants within 200 kb."""
    return linkage.pair_counts(load_genotypes(spark, data_dir))


def pairwise_ld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute D' confidence bounds and the LD class for each pair of nearby common variants."""
    return linkage.pairwise_ld(load_genotypes(spark, data_dir))


def ld_decay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate LD decay per chromosome in 10 kb distance bins."""
    return linkage.ld_decay(pair_genotype_counts(spark, data_dir))


def _key_blocks_by_tag(blocks_df: DataFrame) -> DataFrame:
    variant_ids_expr = "array_join(variant_ids, '|') AS variant_ids"
    return blocks_df.selectExpr(
        "variant_ids[0] AS tag",
        "chrom",
        "bp1",
        "bp2",
        "kb",
        "n_variants",
        variant_ids_expr,
    )


def call_haplotype_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call haplotype blocks and write the block files."""
    return _key_blocks_by_tag(
        variant_filter.call_haplotype_blocks(
            load_genotypes(spark, data_dir), new_scratch_path(spark, "blocks")
        )
    )


def block_file_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each block's bounds and size from the maps and the block files, which list only variant IDs."""
    genotypes = load_genotypes(spark, data_dir)
    blocks_dir = new_scratch_path(spark, "blocks")
    variant_filter.call_haplotype_blocks(genotypes, blocks_dir)
    return _key_blocks_by_tag(
        blocks.block_details(
            genotype_files.read_blocks(spark, blocks_dir), genotypes.variants
        )
    )


def block_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured variant's block tag, or the reason it has none."""
    return blocks.tag_assignments(load_genotypes(spark, data_dir))
