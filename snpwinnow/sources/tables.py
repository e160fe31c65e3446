"""Input table schemas and reader. Each table is a Parquet dataset under a common directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ped_lines": (
        "shard string, line_no bigint, family_id string, sample_id string, father_id string, mother_id string, "
        "sex int, phenotype string, alleles string, typed_at timestamp"
    ),
    "map_lines": "shard string, line_no bigint, chrom string, variant_id string, cm double, pos bigint",
    "snp_catalog": (
        "variant_id string, chrom string, start_pos bigint, end_pos bigint, ref_allele string, alt_allele string, "
        "build int"
    ),
    "transcripts": (
        "transcript_id string, gene string, chrom string, strand string, tx_start bigint, tx_end bigint, "
        "cds_start bigint, cds_end bigint, exons array<struct<exon_start: bigint, exon_end: bigint>>"
    ),
    "coding_sequences": "transcript_id string, chrom string, bases string",
    "regulatory_elements": (
        "element_id bigint, chrom string, element_start bigint, element_end bigint, element_type string, "
        "target_gene string"
    ),
    "ontology_terms": "term_id string, term_label string, description string, synonyms array<string>",
    "gene_terms": "term_id string, chrom string, gene string, evidence string",
    "network_edges": "layer string, src string, dst string",
    "gene_diseases": "hgnc_symbol string, mim_morbid string",
    "variant_contacts": "variant_a string, variant_b string, probability double",
    "walk_runs": (
        "run_id bigint, start_nodes array<string>, r double, delta double, tau array<double>, k int, lam double, "
        "eta double"
    ),
    "matrix_lines": "study_id bigint, line_no bigint, line_text string",
    "phenotype_lines": "study_id bigint, line_no bigint, line_text string",
}


@dataclass(frozen=True)
class Tables:
    """Input table reader: ``tables["name"]`` reads ``<folder>/name.parquet`` with its predefined schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
