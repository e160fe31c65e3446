"""Build the variant layer from spatial contacts and gene links, rank variants, and generate candidate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.operators.network.graph import layer_masks
from snpwinnow.operators.numbering import number_rows
from snpwinnow.partitioning import skew_join, repartition_for_compute
from snpwinnow.scratch import materialize


def contact_pairs(contacts: DataFrame, variants: DataFrame) -> DataFrame:
    """Return ``v1, v2, contact``: the maximum valid contact probability per unordered pair of the given variants."""
    pairs = (
        contacts.filter(
            "variant_a != variant_b AND probability > 0 AND probability <= 1"
        )
        .groupBy(
            expr("least(variant_a, variant_b) AS v1"),
            expr("greatest(variant_a, variant_b) AS v2"),
        )
        .agg(expr("max(probability) AS contact"))
    )
    for join_key in ("v1", "v2"):
        pairs = skew_join(
            pairs,
            variants.selectExpr(f"variant_id AS {join_key}"),
            join_key,
            "left_semi",
        )
    return pairs.select("v1", "v2", "contact")


def variant_layer(contacts: DataFrame, links: DataFrame, genes: DataFrame) -> DataFrame:
    """Return ``kind, src, dst, weight``: each ``contact`` in both directions, and each ``link`` to a known gene."""
    contact_arcs = contacts.selectExpr(
        "'contact' AS kind",
        "stack(2, v1, v2, v2, v1) AS (src, dst)",
        "contact AS weight",
    )
    matched_links = skew_join(links, genes, "gene", "left_semi")
    return contact_arcs.union(
        matched_links.selectExpr("'link'", "variant_id", "gene", "1D")
    )


def rank_variants(gene_scores: DataFrame, links: DataFrame) -> DataFrame:
    """Dense-rank variants by their highest gene score into ``variant_id, score, n_genes, best_gene, variant_rank``."""
    variant_scores = materialize(
        links.join(gene_scores, "gene")
        .groupBy("variant_id")
        .agg(
            expr("max(score) AS score"),
            expr("int(count(*)) AS n_genes"),
            expr("min_by(gene, struct(-score, gene)) AS best_gene"),
        )
    )
    ranks, _ = number_rows(
        variant_scores.selectExpr("score", "-score AS descending").distinct(),
        ["descending"],
        "place",
    )
    return variant_scores.join(ranks, "score").selectExpr(
        "variant_id", "score", "n_genes", "best_gene", "place + 1 AS variant_rank"
    )


def candidate_pairs(
    variant_genes: DataFrame, edges: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return ``v1, v2, n_layers, contact`` for variant pairs that are in contact or whose genes interact.

    ``variant_genes`` has ``variant_id, gene``. Pairs are generated from edges and contacts rather than a cross join,
    so the cost scales with the output size.
    """
    variant_genes = materialize(variant_genes.select("variant_id", "gene").distinct())
    src_variant_edges = (
        layer_masks(edges)
        .join(variant_genes.selectExpr("gene AS dst"), "dst", "left_semi")
        .join(variant_genes.selectExpr("gene AS src", "variant_id AS a"), "src")
    )
    interacting_pairs = (
        repartition_for_compute(src_variant_edges, "a", "dst")
        .join(variant_genes.selectExpr("gene AS dst", "variant_id AS b"), "dst")
        .filter("a != b")
        .selectExpr("least(a, b) AS v1", "greatest(a, b) AS v2", "layers")
    )
    return (
        interacting_pairs.unionByName(
            contact_pairs(contacts, variant_genes), allowMissingColumns=True
        )
        .groupBy("v1", "v2")
        .agg(
            expr("bit_count(coalesce(bit_or(layers), 0)) AS n_layers"),
            expr("max(contact) AS contact"),
        )
    )
