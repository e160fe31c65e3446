"""Validate ranking runs, compute random walks from their start nodes, and report the top-ranked genes."""

from collections.abc import Iterator, Mapping
from dataclasses import fields
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from snpwinnow.operators.network.graph import (
    DISEASE_LAYER,
    Network,
    filter_layers,
    canonicalize_edges,
)
from snpwinnow.operators.network.transitions import WalkParameters
from snpwinnow.operators.network.walk import (
    TOLERANCE,
    Walk,
    WalkGraph,
    random_walk,
    significant_digits,
)
from snpwinnow.operators.numbering import running_total
from snpwinnow.scratch import materialize_with_metrics

RUNS_PER_WALK = 16

# Round scores to this many significant digits for ranking, so that true ties are broken by gene name.
RANKING_DIGITS = 6
_RANKING_ACCURACY = 1e-7

# Up to this k, Spark pushes the limit down and keeps only each task's top k rows before the window shuffle.
MAX_PUSHED_DOWN_K = 1000


def validate_runs(runs: DataFrame, network: Network) -> DataFrame:
    """Validate runs with the ``walk_runs`` schema, returning ``run_id, n_genes, n_diseases, n_unknown, status``.

    The status is the first match among ``bad_parameter``, ``bad_tau``, ``no_start`` and ``ok``.
    """
    counts = (
        classify_start_nodes(runs, network)
        .groupBy("run_id")
        .agg(
            expr("int(count_if(is_gene)) AS n_genes"),
            expr("int(count_if(is_disease)) AS n_diseases"),
            expr("int(count_if(NOT is_gene AND NOT is_disease)) AS n_unknown"),
        )
    )
    range_check = " AND ".join(
        f"{name} BETWEEN 0 AND 1" for name in ("r", "delta", "lam", "eta")
    )
    tau_check = "forall(tau, t -> t >= 0 AND t < double('inf')) AND array_max(tau) > 0"
    status_sql = f"""CASE WHEN ({range_check} AND r > 0 AND k >= 1) IS NOT TRUE THEN 'bad_parameter'
                      WHEN (size(tau) = {len(network.gene_layers)} AND {tau_check}) IS NOT TRUE THEN 'bad_tau'
                      WHEN n_genes + n_diseases = 0 THEN 'no_start' ELSE 'ok' END AS status"""
    runs_with_counts = runs.join(counts, "run_id", "left").fillna(0, counts.columns)
    return runs_with_counts.selectExpr(*counts.columns, status_sql)


def start_nodes(runs: DataFrame) -> DataFrame:
    """Return ``run_id, node`` for each run's distinct, non-null start nodes."""
    return runs.selectExpr(
        "run_id", "explode(array_distinct(array_compact(start_nodes))) AS node"
    )


def _candidate_start_nodes(runs: DataFrame) -> DataFrame:
    """Emit each start node as both a gene and a disease, since runs do not specify the node kind."""
    return start_nodes(runs).selectExpr(
        "*", "explode(array('gene', 'disease')) AS kind"
    )


def classify_start_nodes(runs: DataFrame, network: Network) -> DataFrame:
    """Return ``run_id, node, is_gene, is_disease`` for each distinct start node."""
    starts = start_nodes(runs)
    node_kinds = (
        network.edges.selectExpr("layer", "explode(array(src, dst)) AS node")
        .join(starts, "node", "left_semi")
        .groupBy("node")
        .agg(
            bool_or(col("layer").isin(list(network.gene_layers))).alias("is_gene"),
            expr(f"any(layer = '{DISEASE_LAYER}') AS is_disease"),
        )
    )
    return starts.join(node_kinds, "node", "left").fillna(False)


def _batch_valid_runs(
    runs: DataFrame, run_statuses: DataFrame
) -> Iterator[dict[int, WalkParameters]]:
    """Yield the parameters of valid runs in batches that share one walk, without collecting their start nodes."""
    param_names = [field.name for field in fields(WalkParameters)]
    valid_runs = runs.join(
        run_statuses.filter("status = 'ok'"), "run_id", "left_semi"
    ).select("run_id", *param_names)
    rows = valid_runs.toLocalIterator()
    while batch := {
        row.run_id: WalkParameters(*row[1:]) for row in islice(rows, RUNS_PER_WALK)
    }:
        yield batch


def _union_all(dfs: list[DataFrame], session_df: DataFrame, schema: str) -> DataFrame:
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else session_df.sparkSession.createDataFrame([], schema)
    )


def walk_scores(
    network: Network, runs: DataFrame, run_statuses: DataFrame
) -> DataFrame:
    """Return ``run_id, kind, node, score`` of every gene and disease, for runs that passed :func:`validate_runs`."""
    graph = WalkGraph.of(network)
    dfs = [
        random_walk(graph, _candidate_start_nodes(runs), batch)
        for batch in _batch_valid_runs(runs, run_statuses)
    ]
    return _union_all(
        dfs, runs, "run_id bigint, kind string, node string, score double"
    ).drop("is_start")


def rank_genes(network: Network, runs: DataFrame, run_statuses: DataFrame) -> DataFrame:
    """Return ``run_id, gene, gene_rank, score, is_start`` for the top ``k`` genes of each valid run."""
    graph = WalkGraph.of(network)
    dfs = [
        closest_genes(graph, _candidate_start_nodes(runs), batch)
        for batch in _batch_valid_runs(runs, run_statuses)
    ]
    return _union_all(
        dfs,
        runs,
        "run_id bigint, gene string, gene_rank int, score double, is_start boolean",
    )


def top_genes(scores: DataFrame, runs: Mapping[int, WalkParameters]) -> DataFrame:
    """Return each run's top ``k`` rows with a positive ``score``, adding ``gene_rank``. Ties are broken by ``gene``."""
    rounded = scores.filter("score > 0").selectExpr(
        "*", f"{significant_digits('-score', RANKING_DIGITS)} AS negated"
    )
    max_k = max(run.k for run in runs.values())
    if max_k <= MAX_PUSHED_DOWN_K:
        rank_sql = "row_number() OVER (PARTITION BY run_id ORDER BY negated, gene) AS gene_rank"
        ranked = rounded.selectExpr("*", rank_sql).filter(f"gene_rank <= {max_k}")
    else:
        ranked = running_total(
            rounded,
            ["run_id"],
            "floor(-1000 * ln(-negated))",
            ["negated", "gene"],
            "1",
            "n_better",
        )
        ranked = ranked.selectExpr(
            *rounded.columns, "try_cast(n_better + 1 AS int) AS gene_rank"
        )
    k_by_run_sql = " ".join(
        f"WHEN {run_id} THEN {run.k}" for run_id, run in runs.items()
    )
    return ranked.filter(f"gene_rank <= CASE run_id {k_by_run_sql} END").drop("negated")


def closest_genes(
    graph: WalkGraph,
    starts: DataFrame,
    runs: Mapping[int, WalkParameters],
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return ``run_id, gene, gene_rank, score, is_start`` for each run's top ``k`` genes, omitting ``excluded``.

    Ranking requires relative accuracy, however small the lowest ranked score is. The walk therefore iterates until its
    error is negligible relative to that score, and continues while a ranking with fewer than ``k`` genes can grow.
    """
    tolerance = TOLERANCE
    with Walk(graph, starts, runs) as walk:
        while True:
            walk.advance(tolerance)
            scores = (
                walk.scores().filter("kind = 'gene'").withColumnRenamed("node", "gene")
            )
            if excluded is not None:
                scores = scores.join(excluded, "gene", "left_anti")
            ranking, metrics = materialize_with_metrics(
                top_genes(scores, runs),
                n_genes="count(*)",
                least_mass="coalesce(min(least_mass), 1)",
            )
            tolerance = _RANKING_ACCURACY * metrics["least_mass"]
            if walk.spreading and metrics["n_genes"] < sum(
                run.k for run in runs.values()
            ):
                tolerance = min(tolerance, walk.error * _RANKING_ACCURACY)
            elif walk.error <= tolerance:
                return ranking.select(
                    "run_id", "gene", "gene_rank", "score", "is_start"
                )


def top_subnetwork(network: Network, ranking: DataFrame) -> DataFrame:
    """Return ``run_id, layer, src, dst, src_rank, dst_rank`` for the edges between each run's ranked genes."""
    return (
        canonicalize_edges(
            filter_layers(network.edges, network.gene_layers).filter("src != dst")
        )
        .join(
            ranking.selectExpr("run_id", "gene AS src", "gene_rank AS src_rank"), "src"
        )
        .join(
            ranking.selectExpr("run_id", "gene AS dst", "gene_rank AS dst_rank"),
            ["run_id", "dst"],
        )
        .select("run_id", "layer", "src", "dst", "src_rank", "dst_rank")
        .distinct()
    )
