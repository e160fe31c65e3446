"""Build the gene-disease network from files and rank its genes by random walk from given start nodes."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from snpwinnow.operators.network import ranking
from snpwinnow.operators.network.graph import DISEASE_LAYER, Network
from snpwinnow.operators.network.transitions import WalkParameters
from snpwinnow.scratch import materialize
from snpwinnow.session import run_concurrently
from snpwinnow.sources import network_files
from snpwinnow.sources.storage import published
from snpwinnow.sources.tables import SCHEMAS


def read_network(
    spark: SparkSession,
    gene_layers: Mapping[str, str],
    disease_path: str,
    relation_path: str,
) -> Network:
    """Read a network from one edge list per gene layer, a disease similarity edge list and a gene-disease file."""
    edges = network_files.read_edges(
        spark, {**gene_layers, DISEASE_LAYER: disease_path}
    )
    return Network(
        edges, network_files.read_relation(spark, relation_path), list(gene_layers)
    )


def build_network(
    spark: SparkSession,
    gene_layers: Mapping[str, str],
    disease_path: str,
    relation_path: str,
    folder: str,
    delta: float = 0.5,
) -> DataFrame:
    """Publish the network's sparse ``matrices`` to ``folder`` and return them.

    Also writes the ``link_report`` and the ``unreadable_lines`` of the edge lists.
    """
    if not 0 <= delta <= 1:
        raise ValueError(f"delta must lie between 0 and 1, not {delta}")
    network = read_network(spark, gene_layers, disease_path, relation_path)
    matrices = network.matrices(delta)
    malformed = network_files.unreadable_edge_lines(
        spark, {**gene_layers, DISEASE_LAYER: disease_path}
    )
    reports = {"link_report": network.link_report(), "unreadable_lines": malformed}
    with published(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            lambda: matrices.write.parquet(f"{staging_dir}/matrices"),
            lambda: network_files.write_tables(reports, staging_dir),
        )
    return spark.read.schema(matrices.schema).parquet(f"{folder}/matrices")


def walk_request(
    spark: SparkSession,
    start_nodes: Sequence[str] | str,
    parameters: WalkParameters = WalkParameters(),
) -> DataFrame:
    """Build a single run with the ``walk_runs`` schema from a list of start nodes or a file with one per line."""
    if isinstance(start_nodes, str):
        seeds = network_files.read_seeds(spark, {1: start_nodes}, first_field=True)
        run = seeds.agg(collect_set("node").alias("start_nodes"))
    else:
        run = spark.range(1).select(lit(list(start_nodes)).alias("start_nodes"))
    values = {**asdict(parameters), "tau": list(parameters.tau), "run_id": 1}
    run = run.withColumns({name: lit(value) for name, value in values.items()})
    return run.to(StructType.fromDDL(SCHEMAS["walk_runs"]))


def _rank_and_publish(
    network: Network, runs: DataFrame, folder: str, **reports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Publish the rankings and their reports, and return the validated runs and the rankings."""
    validated_runs = materialize(ranking.validate_runs(runs, network))
    top_genes = ranking.rank_genes(network, runs, validated_runs)
    unknown_nodes = ranking.classify_start_nodes(runs, network).filter(
        "NOT is_gene AND NOT is_disease"
    )
    outputs = {
        "ranking": top_genes.sortWithinPartitions("run_id", "gene_rank"),
        "subnetwork": ranking.top_subnetwork(network, top_genes),
        "rejected_runs": validated_runs.filter("status != 'ok'"),
        "unknown_start_nodes": unknown_nodes.select("run_id", "node"),
    }
    with published(runs.sparkSession, folder) as staging_dir:
        network_files.write_tables(outputs | reports, staging_dir)
    return validated_runs, top_genes


def rank_genes_by_walk(network: Network, runs: DataFrame, folder: str) -> DataFrame:
    """Rank the genes for each valid run and return the rankings.

    Publishes the ``ranking``, the ``subnetwork`` induced by its genes, and the ``rejected_runs`` and
    ``unknown_start_nodes`` reports to ``folder``. An invalid run does not fail the others.
    """
    return _rank_and_publish(network, runs, folder)[1]


def rank_genes_from_files(
    spark: SparkSession,
    gene_layers: Mapping[str, str],
    disease_path: str,
    relation_path: str,
    requests: Mapping[int, tuple[str, str]],
    folder: str,
) -> DataFrame:
    """Run :func:`rank_genes_by_walk` on the network files, with one seed file and one parameter file per run id.

    Also reports the ``unreadable_lines`` of the edge lists and parameter files. Returns ``run_id, status, gene_rank,
    gene, score, is_start``. A run with no ranked genes, whether rejected or not, gets a single row with rank 0.
    """
    network, seeds, parameter_lines = run_concurrently(
        spark,
        lambda: read_network(spark, gene_layers, disease_path, relation_path),
        lambda: network_files.read_seeds(
            spark, {run_id: paths[0] for run_id, paths in requests.items()}
        ),
        lambda: network_files.read_parameter_lines(
            spark, {run_id: paths[1] for run_id, paths in requests.items()}
        ),
    )
    runs = (
        spark.createDataFrame(
            pa.table({"run_id": pa.array(list(requests), pa.int64())})
        )
        .join(
            seeds.groupBy("run_id").agg(collect_set("node").alias("start_nodes")),
            "run_id",
            "left",
        )
        .join(network_files.gather_parameters(parameter_lines), "run_id", "left")
    )
    edges, runs = run_concurrently(
        spark, lambda: materialize(network.edges), lambda: materialize(runs)
    )
    malformed = network_files.unreadable_edge_lines(
        spark, {**gene_layers, DISEASE_LAYER: disease_path}
    )
    malformed = parameter_lines.filter("NOT readable").unionByName(
        malformed, allowMissingColumns=True
    )
    malformed = malformed.select("run_id", "layer", "line_text")
    validated_runs, top_genes = _rank_and_publish(
        replace(network, edges=edges), runs, folder, unreadable_lines=malformed
    )
    ranked = validated_runs.select("run_id", "status").join(top_genes, "run_id", "left")
    return ranked.selectExpr(
        "run_id",
        "status",
        "coalesce(gene_rank, 0) AS gene_rank",
        "gene",
        "score",
        "is_start",
    )


def rank_genes_from_start_nodes(
    network: Network,
    start_nodes: Sequence[str] | str,
    folder: str,
    parameters: WalkParameters = WalkParameters(),
) -> DataFrame:
    """Run :func:`rank_genes_by_walk` for a single list or file of start nodes."""
    return rank_genes_by_walk(
        network,
        walk_request(network.edges.sparkSession, start_nodes, parameters),
        folder,
    )
