"""A heterogeneous network made of a multiplex gene network, a disease network and gene-disease links."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, explode, expr, lit

from snpwinnow.operators.numbering import number_rows
from snpwinnow.partitioning import skew_join

GENE_LAYERS = ("ppi", "pathway", "coexpression")
DISEASE_LAYER = "disease"
VARIANT_LAYER_NO = -1


def filter_layers(edges: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Filter ``layer, src, dst`` edges to the given layers."""
    return edges.filter(col("layer").isin(list(layers)))


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints so that ``src <= dst``."""
    return edges.selectExpr(
        "layer", "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges, returning ``layer, src, dst`` and the count ``n_rows``."""
    return (
        canonicalize_edges(edges.filter("src != dst"))
        .groupBy("layer", "src", "dst")
        .agg(expr("count(*) AS n_rows"))
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Return ``layer, src, dst`` for both directions of each simple edge."""
    return simplify_edges(edges).selectExpr(
        "layer", "stack(2, src, dst, dst, src) AS (src, dst)"
    )


def distinct_nodes(edges: DataFrame, name: str = "node") -> DataFrame:
    """Return the distinct edge endpoints, including nodes that only have a self-loop."""
    return edges.selectExpr(f"explode(array(src, dst)) AS {name}").distinct()


def network_counts(
    edges: DataFrame, gene_layers: Sequence[str] = GENE_LAYERS
) -> DataFrame:
    """Return ``network, n_rows, n_nodes, n_edges, max_degree, n_isolated`` per layer and for the pooled ``genes``."""
    layers = [*gene_layers, DISEASE_LAYER]
    network_sql = f"explode(if(layer = '{DISEASE_LAYER}', array(layer), array(layer, 'genes'))) AS network"
    node_stats = (
        canonicalize_edges(filter_layers(edges, layers))
        .selectExpr(network_sql, "src", "dst")
        .groupBy("network", "src", "dst")
        .count()
        .selectExpr(
            "network",
            "src != dst AS is_edge",
            "stack(2, src, count, dst, 0L) AS (node, n_rows)",
        )
        .groupBy("network", "node")
        .agg(expr("sum(n_rows) AS n_rows"), expr("count_if(is_edge) AS degree"))
    )
    networks = edges.sparkSession.range(1, numPartitions=1).select(
        explode(lit([*layers, "genes"])).alias("network")
    )
    return (
        node_stats.unionByName(networks, allowMissingColumns=True)
        .groupBy("network")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(node) AS n_nodes"),
            expr("sum(degree) div 2 AS n_edges"),
            expr("max(degree) AS max_degree"),
            expr("count_if(degree = 0) AS n_isolated"),
        )
        .fillna(0)
    )


def neighbor_genes(
    edges: DataFrame, genes: DataFrame, gene_layers: Sequence[str] = GENE_LAYERS
) -> DataFrame:
    """Return ``gene, n_listed, n_neighbors, n_layers`` for the neighbours of ``genes``, excluding ``genes``."""
    listed_genes = genes.select("gene").distinct()
    neighbors = layer_masks(edges, gene_layers).selectExpr(
        "layers", "stack(2, src, dst, dst, src) AS (gene, neighbor)"
    )
    return (
        skew_join(
            neighbors,
            listed_genes.selectExpr("gene AS neighbor", "true AS listed"),
            "neighbor",
            "left",
        )
        .groupBy("gene")
        .agg(
            expr("count(listed) AS n_listed"),
            expr("count(*) AS n_neighbors"),
            expr("bit_count(bit_or(if(listed, layers, 0))) AS n_layers"),
        )
        .filter("n_listed > 0")
        .join(listed_genes, "gene", "left_anti")
    )


def layer_masks(edges: DataFrame, layers: Sequence[str] = GENE_LAYERS) -> DataFrame:
    """Return ``src, dst, layers``: one row per undirected edge, with a bitmask of its layers. Drops self-loops."""
    return (
        canonicalize_edges(filter_layers(edges, layers).filter("src != dst"))
        .withColumn("layer_no", layer_number(layers))
        .groupBy("src", "dst")
        .agg(expr("bit_or(shiftleft(1L, layer_no)) AS layers"))
    )


def layer_number(layers: Sequence[str]) -> Column:
    """Return the 1-based index of a row's ``layer`` in ``layers``, or 0 if it is not listed."""
    return array_position(lit(list(layers)), col("layer")).cast("int")


@dataclass(frozen=True)
class Network:
    """A network backed by DataFrames with the schemas of the ``network_edges`` and ``gene_diseases`` tables.

    Every gene has a copy in each gene layer, whether or not it has an edge there. Gene layers are numbered from 1,
    and diseases are in layer 0. ``variants`` is an optional variant layer, as built by
    :func:`snpwinnow.operators.network.variants.variant_layer`.
    """

    edges: DataFrame
    relation: DataFrame
    gene_layers: Sequence[str] = GENE_LAYERS
    variants: DataFrame | None = None

    @cached_property
    def genes(self) -> DataFrame:
        """The distinct ``gene`` values across all gene layers."""
        return distinct_nodes(filter_layers(self.edges, self.gene_layers), "gene")

    @cached_property
    def diseases(self) -> DataFrame:
        """The distinct ``disease`` values in the disease layer."""
        return distinct_nodes(filter_layers(self.edges, [DISEASE_LAYER]), "disease")

    @cached_property
    def known_relation(self) -> DataFrame:
        """The ``gene, disease`` rows of ``relation`` whose gene is in the network, including duplicates and nulls."""
        return self._relation_of(self.genes)

    @cached_property
    def links(self) -> DataFrame:
        """The distinct ``gene, disease`` links with both endpoints in the network."""
        return self.links_among(self.genes, self.diseases)

    def links_among(self, genes: DataFrame, diseases: DataFrame) -> DataFrame:
        """Return the distinct ``gene, disease`` links between the given genes and diseases."""
        matched_links = skew_join(
            self._relation_of(genes), diseases, "disease", "left_semi"
        )
        return matched_links.select("gene", "disease").distinct()

    def _relation_of(self, genes: DataFrame) -> DataFrame:
        relation = self.relation.selectExpr(
            "hgnc_symbol AS gene", "mim_morbid AS disease"
        )
        return skew_join(relation, genes, "gene", "left_semi")

    def copies(self, name: str) -> str:
        """Return a SQL generator expression that emits one row per gene layer, with its number in column ``name``."""
        return f"explode(sequence(1, {len(self.gene_layers)})) AS {name}"

    def link_report(self) -> DataFrame:
        """Return ``kind, node, message`` for each link to an unknown disease and each gene not in ``relation``."""
        unmatched = skew_join(
            self.known_relation.filter("disease IS NOT NULL"),
            self.diseases,
            "disease",
            "left_anti",
        )
        unlinked = self.genes.join(
            self.relation.selectExpr("hgnc_symbol AS gene").distinct(),
            "gene",
            "left_anti",
        )
        return (
            unmatched.selectExpr(
                "'MIM_CODE' AS kind",
                "disease AS node",
                "'0;No phenotype found' AS finding",
            )
            .union(unlinked.selectExpr("'HGNC_Symbol'", "gene", "'No HGNC found'"))
            .selectExpr(
                "kind", "node", "concat_ws(';', kind, node, finding) AS message"
            )
        )

    def index_nodes(self) -> DataFrame:
        """Return ``gene, layer_no, node_label, idx``: the label and 1-based matrix index of each gene copy."""
        indexed_genes, n_genes = number_rows(self.genes, ["gene"], "place")
        return indexed_genes.selectExpr("*", self.copies("layer_no")).selectExpr(
            "gene",
            "layer_no",
            "concat(gene, '_', layer_no) AS node_label",
            f"place + 1 + (layer_no - 1) * {n_genes}L AS idx",
        )

    def layer_edges(self) -> DataFrame:
        """Return the ``layer, src, dst`` edges of the gene layers and the disease layer."""
        return filter_layers(self.edges, [*self.gene_layers, DISEASE_LAYER])

    def arcs(self) -> DataFrame:
        """Return ``src, src_layer, dst, dst_layer, kind, weight`` for both directions of every connection.

        An ``edge`` arc is intra-layer, a ``copy`` arc couples two copies of a gene, and a ``link`` connects a copy and
        a disease. The weights of a node's outgoing ``copy`` arcs sum to 1; all other arcs have weight 1.
        """
        connections = self.connections(simplify_edges(self.layer_edges())).union(
            self.ties(self.genes, self.links)
        )
        forward = "src, src_layer, dst, dst_layer"
        reverse = "dst, dst_layer, src, src_layer"
        return connections.selectExpr(
            f"stack(2, {forward}, {reverse}) AS ({forward})", "kind", "weight"
        )

    def connections(self, edges: DataFrame) -> DataFrame:
        """Convert ``layer, src, dst`` edges to the schema of :meth:`arcs`, without adding the reverse direction."""
        endpoint_cols = "src", "layer AS src_layer", "dst", "layer AS dst_layer"
        numbered_edges = edges.withColumn("layer", layer_number(self.gene_layers))
        return numbered_edges.selectExpr(
            *endpoint_cols, "'edge' AS kind", "1D AS weight"
        )

    def ties(self, genes: DataFrame, links: DataFrame) -> DataFrame:
        """Return one direction of the :meth:`arcs` not in the edge list: layer couplings, links and variant arcs."""
        coupling = (
            genes.selectExpr("gene", self.copies("src_layer"))
            .selectExpr("*", self.copies("dst_layer"))
            .filter("src_layer < dst_layer")
            .selectExpr(
                "gene",
                "src_layer",
                "gene",
                "dst_layer",
                "'copy'",
                f"1D / {max(len(self.gene_layers) - 1, 1)}",
            )
        )
        arcs = self._link_arcs(links.selectExpr("gene", "disease AS node"), 0).union(
            coupling
        )
        if self.variants is None:
            return arcs
        contacts = self.variants.filter("kind = 'contact' AND src < dst").withColumn(
            "layer", lit(VARIANT_LAYER_NO)
        )
        links = self.variants.filter("kind = 'link'").selectExpr(
            "dst AS gene", "src AS node"
        )
        arcs = arcs.union(
            contacts.selectExpr("src", "layer", "dst", "layer", "'edge'", "weight")
        )
        return arcs.union(self._link_arcs(links, VARIANT_LAYER_NO))

    def _link_arcs(self, links: DataFrame, layer: int) -> DataFrame:
        """Build an arc from every copy of each ``gene`` to its ``node`` in the given layer."""
        endpoint_cols = (
            "gene AS src",
            self.copies("src_layer"),
            "node AS dst",
            f"{layer} AS dst_layer",
        )
        return links.selectExpr(*endpoint_cols, "'link' AS kind", "1D AS weight")

    def matrices(self, delta: float = 0.5) -> DataFrame:
        """Return ``matrix_name, row_label, col_label, weight``: the non-zero entries of three sparse matrices.

        ``multiplex`` connects gene copies, scaling intra-layer edges by ``1 - delta`` and inter-layer arcs by
        ``delta``. ``disease`` connects diseases, and ``bipartite`` has gene copies as rows and diseases as columns.
        """
        name_sql = "CASE WHEN kind = 'link' THEN 'bipartite' WHEN src_layer = 0 THEN 'disease' ELSE 'multiplex' END"
        return (
            self.arcs()
            .filter("kind != 'link' OR src_layer > 0")
            .selectExpr(
                f"{name_sql} AS matrix_name",
                "concat_ws('_', src, nullif(src_layer, 0)) AS row_label",
                "concat_ws('_', dst, nullif(dst_layer, 0)) AS col_label",
                f"weight * {arc_scale_sql('kind', 'src_layer', delta)} AS weight",
            )
            .filter("weight > 0")
        )


def arc_scale_sql(kind: str, layer: str, delta: float) -> str:
    """Return SQL for the factor by which ``delta`` scales an arc's weight, given its kind and source layer."""
    return f"CASE WHEN {kind} = 'copy' THEN {delta}D WHEN {kind} = 'edge' AND {layer} > 0 THEN 1 - {delta}D ELSE 1 END"
