"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from snpwinnow.operators.network.graph import DISEASE_LAYER, Network, filter_layers
from snpwinnow.partitioning import skew_join
from snpwinnow.scratch import materialize, materialize_with_metrics

# At or below this many edges, a single-task union-find is cheaper than more Spark jobs to contract the graph.
LAST_PAIRS = 100_000


def _materialize_simple_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(distinct_edges, n_pairs="count(*)")
    return materialized, metrics["n_pairs"]


def _assign_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Return ``id, leader``: the node with the lowest hash among each node and its neighbours, salted by level."""
    return (
        edges.selectExpr(
            "a",
            "b",
            f"if(xxhash64({level}, a) <= xxhash64({level}, b), a, b) AS leader",
        )
        .selectExpr("explode(array(a, b)) AS id", "leader")
        .groupBy("id")
        .agg(expr(f"min_by(leader, xxhash64({level}, leader)) AS leader"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a small edge list and yield ``leader, label`` for each endpoint."""
    parents = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pa.record_batch(
            {"leader": list(parents), "label": [find_root(node) for node in parents]}
        )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a connected component ``label`` to nodes with a string or long ``id``, given undirected ``a, b`` edges.

    Each contraction level merges every node into its leader, shrinking the graph by a constant fraction. The number
    of levels is therefore logarithmic in the graph's size, regardless of its diameter.
    """
    leaders_by_level = []
    edges, n_edges = _materialize_simple_edges(edges)
    while not leaders_by_level or n_edges > LAST_PAIRS:
        leaders = materialize(_assign_leaders(edges, len(leaders_by_level)))
        leaders_by_level.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.withColumnRenamed("id", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, n_edges = _materialize_simple_edges(edges)

    labels = edges.coalesce(1).mapInArrow(
        _union_find, edges.toDF("leader", "label").schema
    )
    for leaders in reversed(leaders_by_level):
        labels = skew_join(leaders, labels, "leader", "left")
        labels = labels.selectExpr("id AS leader", "coalesce(label, leader) AS label")
    labelled = nodes.join(labels.withColumnRenamed("leader", "id"), "id", "left")
    return labelled.withColumn("label", coalesce("label", "id"))


def network_components(network: Network) -> DataFrame:
    """Return ``kind, node, component, n_nodes``, identifying each component by its minimum ``<kind>:<node>``."""
    prefix = f"if(layer = '{DISEASE_LAYER}', 'disease:', 'gene:')"
    edges = filter_layers(network.edges, [*network.gene_layers, DISEASE_LAYER])
    prefixed_edges = edges.selectExpr(f"{prefix} || src AS a", f"{prefix} || dst AS b")
    nodes = prefixed_edges.selectExpr("explode(array(a, b)) AS id").distinct()
    links = network.links.selectExpr("'gene:' || gene", "'disease:' || disease")
    labelled = materialize(label_components(nodes, prefixed_edges.union(links)))
    components = labelled.groupBy("label").agg(
        expr("min(id) AS component"), expr("count(*) AS n_nodes")
    )
    return skew_join(labelled, components, "label").selectExpr(
        "substring_index(id, ':', 1) AS kind",
        "substring(id, instr(id, ':') + 1) AS node",
        "component",
        "n_nodes",
    )
