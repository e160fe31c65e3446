"""Settings and input table loaders for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from snpwinnow.operators.annotation.ontology import gene_list
from snpwinnow.operators.genotypes.dataset import Genotypes
from snpwinnow.operators.network.graph import Network
from snpwinnow.operators.selection.evaluation import CausalVariants
from snpwinnow.sources.tables import Tables

# The workflow's keyword, and the keywords for multi-keyword queries.
KEYWORD = "immune"
KEYWORDS = ("immune", "lipid", "synapse", "DNA repair")

# Restart probability of the long-range random walk from the keyword's genes.
DIFFUSION_RESTARTS = 0.05

# Ground-truth causal variants for the study traits.
CAUSAL_VARIANTS = CausalVariants(
    additive=("snp156", "snp615"), epistatic=("snp420", "snp583")
)

# Fixed ReliefF score thresholds, and the feature indices in a study's matrix whose scores are looked up.
LOW_THRESHOLD, HIGH_THRESHOLD = 0.07, 0.08
FEATURE_POSITIONS = (0, 27, 63, 105, 278, 434, 590)


def load_genotypes(spark: SparkSession, data_dir: str) -> Genotypes:
    tables = Tables(spark, data_dir)
    return Genotypes(tables["ped_lines"], tables["map_lines"])


def load_network(spark: SparkSession, data_dir: str) -> Network:
    tables = Tables(spark, data_dir)
    return Network(tables["network_edges"], tables["gene_diseases"])


def load_keyword_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``chrom, gene`` rows for :data:`KEYWORD`."""
    tables = Tables(spark, data_dir)
    return gene_list(tables["ontology_terms"], tables["gene_terms"], KEYWORD)
