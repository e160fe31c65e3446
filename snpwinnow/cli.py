"""Spark jobs for filtering and selecting genetic variants for modelling."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from snpwinnow.functions.genotype import Coding
from snpwinnow.operators.genotypes.dataset import Genotypes
from snpwinnow.operators.genotypes.linkage import PairRules
from snpwinnow.operators.genotypes.merge import Merge
from snpwinnow.operators.network.graph import Network
from snpwinnow.operators.network.transitions import WalkParameters
from snpwinnow.operators.selection.evaluation import CausalVariants
from snpwinnow.plans import (
    folder_check,
    gene_ranking,
    intake,
    named_studies,
    screening,
    selector_benchmark,
    variant_filter,
    wider_selections,
)
from snpwinnow.plans.keyword_workflow import KeywordWorkflow
from snpwinnow.plans.variant_filter import FolderLayout, MatrixRules
from snpwinnow.scratch import scratch_scope
from snpwinnow.session import build_session
from snpwinnow.sources import genotype_files, network_files
from snpwinnow.sources.storage import Storage, published
from snpwinnow.sources.tables import Tables
from snpwinnow.sources.text import FileNames

_FILE_KINDS = ("ped", "map", "alleles", "annotations")

_OPTIONS = {
    "output": {"required": True, "help": "where to publish the result"},
    "tables": {
        "required": True,
        "help": "folder of the Parquet tables of variants, gene models and ontology terms",
    },
    "keyword": {"required": True, "help": "text to look for in the ontology terms"},
    "keywords": {
        "required": True,
        "nargs": "+",
        "help": "texts to look for in the ontology terms",
    },
    "genotypes": {
        "required": True,
        "help": "folder with a .ped and a .map file per shard",
    },
    "shards": {
        "nargs": "+",
        "help": "the shards to read, oldest first (default: all, in byte order)",
    },
    **{
        f"{kind}-names": {
            "nargs": 2,
            "metavar": ("PREFIX", "SUFFIX"),
            "default": tuple(getattr(FolderLayout, kind)),
            "help": f"what surrounds the shard in the names of the {kind} files (default: %(default)s)",
        }
        for kind in _FILE_KINDS
    },
    "name": {
        "required": True,
        "help": "the matrix is written beside the genotypes as NAME.epiq",
    },
    "blocks": {"required": True, "help": "folder of block files"},
    "max-distance": {
        "type": int,
        "default": PairRules.max_distance,
        "help": "longest pair of variants, in bases",
    },
    "min-maf": {
        "type": float,
        "default": PairRules.min_maf,
        "help": "least minor allele frequency",
    },
    "coding": {
        "choices": get_args(Coding),
        "default": MatrixRules.coding,
        "help": "how a call becomes a dosage",
    },
    "merge": {
        "choices": get_args(Merge),
        "default": MatrixRules.merge,
        "help": "which samples stay",
    },
    "split-genes": {
        "action": "store_true",
        "help": "also match variants that lie in several genes",
    },
    "in-parts": {
        "action": "store_true",
        "help": "write each file as a folder of parts",
    },
    "skip-broken": {
        "action": "store_true",
        "help": "go on after broken map, allele and annotation lines",
    },
    "all-variants": {
        "action": "store_true",
        "help": "annotate every variant, not only the block tags",
    },
    "resume": {
        "action": "store_true",
        "help": "reuse the stages that an earlier run completed",
    },
    "layer": {
        "required": True,
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "FILE"),
        "help": "gene edge list",
    },
    "diseases": {"required": True, "help": "edge list of similar diseases"},
    "links": {
        "required": True,
        "help": "tab-separated file with the columns hgnc_symbol and mim_morbid",
    },
    "delta": {
        "type": float,
        "default": WalkParameters.delta,
        "help": "weight of changing between gene layers",
    },
    "seeds": {
        "required": True,
        "help": "file with a start gene or disease on each line",
    },
    "parameters": {"help": "file with a header and the six walk parameters"},
    "selector": {"required": True, "choices": list(selector_benchmark.SELECTORS)},
    "study": {
        "required": True,
        "action": "append",
        "nargs": 2,
        "metavar": ("MATRIX", "PHENOTYPES"),
    },
    "studies": {"required": True, "help": "folder of matrix and phenotype files"},
    "phenotype-suffix": {
        "default": named_studies.PHENOTYPE_SUFFIX,
        "help": "how the names of phenotype files end",
    },
    "additive": {
        "nargs": "*",
        "default": [],
        "help": "the variants that are causal on their own",
    },
    "epistatic": {
        "nargs": "*",
        "default": [],
        "help": "the variants that are causal by interacting",
    },
}
_GENOTYPE_OPTIONS = ("genotypes", "shards", "ped-names", "map-names", "skip-broken")
_RULE_OPTIONS = ("coding", "merge", "split-genes", "in-parts")
_NETWORK_OPTIONS = ("layer", "diseases", "links")


def _read_genotypes(spark: SparkSession, args: Namespace) -> Genotypes:
    patterns = FileNames(*args.ped_names), FileNames(*args.map_names)
    return genotype_files.read_genotypes(
        spark, args.genotypes, args.shards, *patterns, args.skip_broken
    )


def _build_folder_layout(args: Namespace) -> FolderLayout:
    return FolderLayout(
        *(FileNames(*getattr(args, f"{kind}_names")) for kind in _FILE_KINDS)
    )


def _build_matrix_rules(args: Namespace) -> MatrixRules:
    return MatrixRules(args.coding, args.merge, args.split_genes, args.in_parts)


def _read_network(spark: SparkSession, args: Namespace) -> Network:
    return gene_ranking.read_network(spark, dict(args.layer), args.diseases, args.links)


def _build_walk_parameters(spark: SparkSession, args: Namespace) -> WalkParameters:
    if args.parameters:
        return network_files.read_parameters(spark, args.parameters)
    return WalkParameters(tau=[1.0] * len(args.layer))


def workflow(spark: SparkSession, args: Namespace) -> None:
    """Build a reduced dosage matrix from raw genotypes and a keyword, via haplotype block calling and annotation."""
    inputs = args.keyword, _read_genotypes(spark, args), Tables(spark, args.tables)
    KeywordWorkflow(
        *inputs, args.output, _build_matrix_rules(args), tags_only=not args.all_variants
    ).run(args.resume)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Classify genotype lines as valid, superseded or malformed."""
    intake.validate_ped_lines(_read_genotypes(spark, args), args.output)


def tidy(spark: SparkSession, args: Namespace) -> None:
    """Rewrite genotype files with only the latest lines and normalized spacing, and write a per-sample report."""
    network_files.write_table(
        intake.import_genotypes(_read_genotypes(spark, args), args.output),
        f"{args.output}/samples",
    )


def genes(spark: SparkSession, args: Namespace) -> None:
    """Write the list of genes whose ontology terms match a keyword."""
    variant_filter.keyword_to_gene_list(
        Tables(spark, args.tables), args.keyword, args.output
    )


def blocks(spark: SparkSession, args: Namespace) -> None:
    """Call haplotype blocks and write the block files."""
    rules = PairRules(args.max_distance, args.min_maf)
    variant_filter.call_haplotype_blocks(
        _read_genotypes(spark, args), args.output, rules, args.in_parts
    )


def annotate(spark: SparkSession, args: Namespace) -> None:
    """Annotate the first variant of each block with its gene region and genes."""
    variant_filter.annotate_block_tags(
        Tables(spark, args.tables), args.blocks, args.output, args.in_parts
    )


def matrix(spark: SparkSession, args: Namespace) -> None:
    """Write the dosage matrix of a gene list's exonic variants, reading all inputs from one folder."""
    settings = _build_folder_layout(args), _build_matrix_rules(args), args.skip_broken
    variant_filter.filter_genotypes_to_matrix(
        spark, args.genotypes, args.name, args.shards, *settings
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Report every missing file and malformed line in the input folder of the matrix job."""
    layout = _build_folder_layout(args)
    file_names = Storage(spark, args.genotypes).names(args.genotypes)
    shards = args.shards or sorted(
        {*layout.ped.ids_among(file_names), *layout.map.ids_among(file_names)}
    )
    with published(spark, args.output) as target:
        network_files.write_table(
            folder_check.check_filter_folder(spark, args.genotypes, shards, layout),
            target,
        )


def matrices(spark: SparkSession, args: Namespace) -> None:
    """Write an additive matrix per keyword, keeping every exonic variant, overlapping gene and sample."""
    tables = Tables(spark, args.tables)
    wider_selections.keywords_to_matrices(
        args.keywords, _read_genotypes(spark, args), tables, args.output, args.in_parts
    )


def expand(spark: SparkSession, args: Namespace) -> None:
    """Write the additive matrix for a keyword's genes and the genes closest to them in the network."""
    inputs = (
        _read_genotypes(spark, args),
        Tables(spark, args.tables),
        _read_network(spark, args),
    )
    parameters = _build_walk_parameters(spark, args)
    wider_selections.expanded_keyword_matrix(
        args.keyword, *inputs, args.output, parameters, args.in_parts
    )


def network(spark: SparkSession, args: Namespace) -> None:
    """Build sparse matrices from gene layers, disease similarities and gene-disease links."""
    gene_ranking.build_network(
        spark, dict(args.layer), args.diseases, args.links, args.output, args.delta
    )


def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank genes by proximity to the seed nodes, using random walk with restart."""
    gene_ranking.rank_genes_from_start_nodes(
        _read_network(spark, args),
        args.seeds,
        args.output,
        _build_walk_parameters(spark, args),
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Measure how well a feature selector recovers known causal variants; studies are numbered from 1."""
    selector = selector_benchmark.SELECTORS[args.selector]
    causal = CausalVariants(args.additive, args.epistatic)
    rates_df = selector_benchmark.evaluate_files(
        spark, selector, dict(enumerate(args.study, 1)), causal
    )
    with published(spark, args.output) as target:
        network_files.write_table(rates_df, target)


def compare(spark: SparkSession, args: Namespace) -> None:
    """List and evaluate each feature selector's selected variants for each study_<id>.epiq and study_<id>.pheno."""
    causal = CausalVariants(args.additive, args.epistatic)
    selector_benchmark.evaluate_study_folder(spark, args.studies, args.output, causal)


def discover(spark: SparkSession, args: Namespace) -> None:
    """Match arbitrarily named phenotype and matrix files in a directory tree, and evaluate a selector on each pair."""
    selector = selector_benchmark.SELECTORS[args.selector]
    causal = CausalVariants(args.additive, args.epistatic)
    named_studies.evaluate_named_studies(
        spark, args.studies, args.output, selector, causal, args.phenotype_suffix
    )


def screen(spark: SparkSession, args: Namespace) -> None:
    """Score the exonic variants of a keyword's genes against the case status, with all three selectors."""
    screening.screen_keyword_variants(
        args.keyword,
        _read_genotypes(spark, args),
        Tables(spark, args.tables),
        args.output,
    )


_JOBS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    workflow: (
        "keyword",
        *_GENOTYPE_OPTIONS,
        "tables",
        "output",
        *_RULE_OPTIONS,
        "all-variants",
        "resume",
    ),
    validate: (*_GENOTYPE_OPTIONS, "output"),
    tidy: (*_GENOTYPE_OPTIONS, "output"),
    genes: ("keyword", "tables", "output"),
    blocks: (*_GENOTYPE_OPTIONS, "output", "max-distance", "min-maf", "in-parts"),
    annotate: ("blocks", "tables", "output", "in-parts"),
    matrix: (
        *_GENOTYPE_OPTIONS,
        "alleles-names",
        "annotations-names",
        "name",
        *_RULE_OPTIONS,
    ),
    check: (
        "genotypes",
        "shards",
        *(f"{kind}-names" for kind in _FILE_KINDS),
        "output",
    ),
    matrices: ("keywords", *_GENOTYPE_OPTIONS, "tables", "output", "in-parts"),
    expand: (
        "keyword",
        *_GENOTYPE_OPTIONS,
        "tables",
        *_NETWORK_OPTIONS,
        "output",
        "parameters",
        "in-parts",
    ),
    network: (*_NETWORK_OPTIONS, "output", "delta"),
    rank: (*_NETWORK_OPTIONS, "seeds", "output", "parameters"),
    evaluate: ("selector", "study", "additive", "epistatic", "output"),
    compare: ("studies", "additive", "epistatic", "output"),
    discover: (
        "selector",
        "studies",
        "phenotype-suffix",
        "additive",
        "epistatic",
        "output",
    ),
    screen: ("keyword", *_GENOTYPE_OPTIONS, "tables", "output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="snpwinnow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and remove its intermediate tables afterwards."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.job(spark, args)
