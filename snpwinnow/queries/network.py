"""Queries on the gene, disease and variant network."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from snpwinnow.operators.genotypes.maps import measured_ids
from snpwinnow.operators.network import (
    components,
    disease_genes,
    graph,
    ranking,
    transitions,
    variants,
)
from snpwinnow.operators.network.graph import DISEASE_LAYER, GENE_LAYERS
from snpwinnow.operators.network.walk import walk_from_genes
from snpwinnow.plans import gene_ranking
from snpwinnow.queries.annotation import selected_variants, variant_gene_links
from snpwinnow.queries.settings import (
    DIFFUSION_RESTARTS,
    load_keyword_genes,
    load_network,
)
from snpwinnow.scratch import materialize, new_scratch_path
from snpwinnow.session import run_concurrently
from snpwinnow.sources import network_files
from snpwinnow.sources.tables import Tables


def simplify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four layers as simple undirected graphs."""
    edges_df = Tables(spark, data_dir)["network_edges"]
    return graph.simplify_edges(
        graph.filter_layers(edges_df, [*GENE_LAYERS, DISEASE_LAYER])
    )


def layer_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric adjacency matrices of the four layers, one row per node, neighbor and layer."""
    edges_df = Tables(spark, data_dir)["network_edges"]
    return graph.adjacency(graph.filter_layers(edges_df, [*GENE_LAYERS, DISEASE_LAYER]))


def index_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a node label and matrix index to each (gene, layer) pair."""
    return load_network(spark, data_dir).index_nodes()


def gene_disease_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gene-disease links with both endpoints in the network."""
    return load_network(spark, data_dir).links.withColumn("weight", lit(1.0))


def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report links to unknown diseases and network genes missing from the link table."""
    return load_network(spark, data_dir).link_report()


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges in each layer and in the combined gene network."""
    return graph.network_counts(Tables(spark, data_dir)["network_edges"])


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each gene and disease."""
    return components.network_components(load_network(spark, data_dir))


def _export_network(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[dict[str, str], str, str]:
    """Write the network to files and return the paths of the gene layers, disease layer and link file."""
    network = load_network(spark, data_dir)
    links_path = f"{output_dir}/links.txt"
    layer_paths = {
        layer: f"{output_dir}/{layer}{network_files.EDGE_LIST_SUFFIX}"
        for layer in [*GENE_LAYERS, DISEASE_LAYER]
    }
    run_concurrently(
        spark,
        lambda: network_files.write_edges(network.edges, layer_paths),
        lambda: network_files.write_table(network.relation, links_path),
    )
    disease_path = layer_paths.pop(DISEASE_LAYER)
    return layer_paths, disease_path, links_path


def build_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the network as edge lists and a link file, then build its sparse matrices from those files."""
    export_dir = new_scratch_path(spark, "network")
    return gene_ranking.build_network(
        spark, *_export_network(spark, data_dir, export_dir), f"{export_dir}/built"
    )


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random walk transition probabilities with the default parameters."""
    return transitions.transition_matrix(load_network(spark, data_dir))


def variant_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the variant layer: contacts between measured variants and their links to network genes."""
    tables = Tables(spark, data_dir)
    contacts_df = variants.contact_pairs(
        tables["variant_contacts"], measured_ids(tables["map_lines"])
    )
    return variants.variant_layer(
        contacts_df,
        variant_gene_links(spark, data_dir),
        load_network(spark, data_dir).genes,
    )


def validate_walk_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed node counts and validation status of each ranking request."""
    return ranking.validate_runs(
        Tables(spark, data_dir)["walk_runs"], load_network(spark, data_dir)
    )


def walk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random walk score of every gene and disease for each valid request."""
    runs_df = Tables(spark, data_dir)["walk_runs"]
    return ranking.walk_scores(
        load_network(spark, data_dir), runs_df, validate_walk_runs(spark, data_dir)
    )


def rank_genes_by_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each valid request's top genes; also write their subnetwork and an invalid-request report."""
    runs_df = Tables(spark, data_dir)["walk_runs"]
    return gene_ranking.rank_genes_by_walk(
        load_network(spark, data_dir), runs_df, new_scratch_path(spark, "rankings")
    )


def rank_genes_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the network and requests, then use only those files to return each ranking or rejection reason."""
    runs_df = Tables(spark, data_dir)["walk_runs"]
    export_dir = new_scratch_path(spark, "requests")
    network_paths, _, run_ids = run_concurrently(
        spark,
        lambda: _export_network(spark, data_dir, export_dir),
        lambda: network_files.write_requests(runs_df, export_dir),
        runs_df.select("run_id").collect,
    )
    file_patterns = (network_files.SEED_FILES, network_files.PARAMETER_FILES)
    request_paths = {
        run_id: tuple(
            f"{export_dir}/{prefix}{run_id}{suffix}" for prefix, suffix in file_patterns
        )
        for (run_id,) in run_ids
    }
    return gene_ranking.rank_genes_from_files(
        spark, *network_paths, request_paths, f"{export_dir}/rankings"
    )


def top_gene_subnetwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between each valid request's top-ranked genes."""
    network = load_network(spark, data_dir)
    runs_df = Tables(spark, data_dir)["walk_runs"]
    return ranking.top_subnetwork(
        network,
        ranking.rank_genes(network, runs_df, validate_walk_runs(spark, data_dir)),
    )


def keyword_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gene by network proximity, using a random walk seeded with the keyword genes."""
    scores_df = walk_from_genes(
        load_network(spark, data_dir), load_keyword_genes(spark, data_dir)
    )
    return scores_df.filter("kind = 'gene'").selectExpr(
        "node AS gene", "score", "is_start AS listed"
    )


def keyword_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all genes and diseases with a long-range (low restart probability) random walk from the keyword genes."""
    walk_params = transitions.WalkParameters(r=DIFFUSION_RESTARTS)
    return walk_from_genes(
        load_network(spark, data_dir), load_keyword_genes(spark, data_dir), walk_params
    )


def rank_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measured variants by the network proximity of their genes to the keyword genes."""
    scores_df, links_df = run_concurrently(
        spark,
        lambda: keyword_walk(spark, data_dir),
        lambda: materialize(variant_gene_links(spark, data_dir)),
    )
    return variants.rank_variants(scores_df, links_df)


def variant_layer_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score variants directly with a random walk from the keyword genes that also traverses variant contacts."""
    layer_df = materialize(variant_layer(spark, data_dir))
    scores_df = walk_from_genes(
        replace(load_network(spark, data_dir), variants=layer_df),
        load_keyword_genes(spark, data_dir),
    )
    degrees_df = layer_df.groupBy(expr("src AS variant_id")).agg(
        expr("int(count_if(kind = 'contact')) AS n_contacts"),
        expr("int(count_if(kind = 'link')) AS n_genes"),
    )
    return (
        scores_df.filter("kind = 'variant'")
        .selectExpr("node AS variant_id", "score")
        .join(degrees_df, "variant_id")
    )


def disease_gene_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disease's top-scoring genes from a random walk seeded with only that disease."""
    return disease_genes.disease_gene_candidates(load_network(spark, data_dir))


def keyword_neighbor_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct neighbors of the keyword genes, excluding the keyword genes themselves."""
    return graph.neighbor_genes(
        Tables(spark, data_dir)["network_edges"], load_keyword_genes(spark, data_dir)
    )


def candidate_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of selected variants that have interacting genes or a spatial contact."""
    tables = Tables(spark, data_dir)
    variant_genes_df = selected_variants(spark, data_dir).selectExpr(
        "variant_id", "explode(split(genes, ',')) AS gene"
    )
    return variants.candidate_pairs(
        variant_genes_df, tables["network_edges"], tables["variant_contacts"]
    )
