"""Merkle manifest of a dataset: a root digest that covers every row, with a short inclusion proof for each.

Each row is a *leaf*. The leaves of a *partition*, such as a language, are sorted by ``doc_id`` and form a tree whose
root is the partition's *subroot*. The subroots, sorted by partition value with null first, form the top-level tree
that yields the *root*. A manifest is stored as a directory and can be reopened later to prove or verify any rows.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
)

from snpwinnow.llm.merkle_trees import (
    PROOF_SCHEMA,
    MerkleTreeStore,
    TreeShape,
    compute_root_from_proof,
    find_mismatched_nodes,
)
from snpwinnow.operators.numbering import number_rows
from snpwinnow.partitioning import broadcast_if_small, skew_join
from snpwinnow.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
    temporary_table,
)
from snpwinnow.sources.storage import published

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_SCHEMA = "root string, fields array<string>, fan_in int, stride int, row_levels int, part_levels int"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None for an empty dataset."""

    root: str | None
    fields: Sequence[str]
    rows: MerkleTreeStore
    parts: MerkleTreeStore

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        summary = spark.read.schema(_SUMMARY_SCHEMA).json(f"{path}/summary").first()
        shape = TreeShape(summary.fan_in, summary.stride)
        row_store = MerkleTreeStore(spark, f"{path}/rows", shape, summary.row_levels)
        part_store = MerkleTreeStore(spark, f"{path}/parts", shape, summary.part_levels)
        return cls(summary.root, summary.fields, row_store, part_store)

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, leaf, subroot, root, proof`` for all leaves, or for those whose ``doc_id`` is in ``ids``."""
        leaves = self._leaves()
        if ids is not None:
            requested_ids = ids.selectExpr("doc_id AS wanted").distinct()
            leaves = materialize(
                skew_join(leaves, requested_ids, expr("doc_id <=> wanted"), "left_semi")
            )
        return self._prove(leaves).select("doc_id", "leaf", "subroot", "root", "proof")

    def verify(self, documents: DataFrame) -> DataFrame:
        """Check whether each row is unchanged since the manifest was built.

        Each row is matched to a leaf by digest, falling back to the first leaf with its ``doc_id``. The result has the
        :meth:`proofs` columns for that leaf, ``folded_root`` (the root computed from the row's digest and that proof)
        and ``verified`` (whether it equals the manifest root). A row with an unknown id has no leaf or proof and fails
        verification. Duplicate rows each get a result, and columns outside ``fields`` are ignored. Proofs cannot detect
        missing or duplicated rows; use :meth:`differences` for that.
        """
        leaves = self._leaves()
        first_leaf = expr("min(struct(tree, index, leaf))")
        by_digest = leaves.groupBy(col("leaf").alias("presented")).agg(
            first_leaf.alias("same_digest")
        )
        by_id = leaves.groupBy(col("doc_id").alias("known_id")).agg(
            first_leaf.alias("same_id")
        )
        rows = documents.select("doc_id", leaf_digest(self.fields).alias("presented"))
        rows = skew_join(
            skew_join(rows, by_digest, "presented", "left"),
            by_id,
            expr("doc_id <=> known_id"),
            "left",
        )
        rows = rows.selectExpr(
            "doc_id", "presented", "coalesce(same_digest, same_id) AS place"
        )
        with releasing_shuffles(documents.sparkSession):
            rows = materialize(rows.select("doc_id", "presented", "place.*"))
        unmatched = rows.filter("leaf IS NULL").withColumn(
            "root", lit(self.root).cast("string")
        )
        with_proofs = self._prove(rows.filter("leaf IS NOT NULL")).unionByName(
            unmatched, allowMissingColumns=True
        )
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(col("presented"), col("proof"))
        )
        verified_expr = "(folded_root = root) IS TRUE AS verified"
        return with_roots.selectExpr(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified_expr
        )

    def differences(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, change, n_missing, n_surplus`` for each id whose rows differ from the manifest.

        ``n_missing`` counts the id's leaves with no matching row, and ``n_surplus`` its rows with no matching leaf.
        ``change`` is "removed" if there are only missing rows, "added" if only surplus rows, and "changed" if both.
        Duplicates count individually, null is treated as a regular id, and columns outside ``fields`` are ignored. The
        result is empty if and only if ``documents`` has the same rows, in any order. Only digest counts are shuffled.
        """
        actual = documents.select(
            "doc_id", leaf_digest(self.fields).alias("leaf"), lit(1).alias("n")
        )
        combined = actual.union(self._leaves().selectExpr("doc_id", "leaf", "-1 AS n"))
        deltas = (
            combined.groupBy("doc_id", "leaf")
            .agg(F.sum("n").alias("n"))
            .filter("n != 0")
        )
        counts = expr("sum(greatest(-n, 0)) AS n_missing"), expr(
            "sum(greatest(n, 0)) AS n_surplus"
        )
        change_expr = "CASE WHEN n_surplus = 0 THEN 'removed' WHEN n_missing = 0 THEN 'added' ELSE 'changed' END AS change"
        return (
            deltas.groupBy("doc_id")
            .agg(*counts)
            .selectExpr("doc_id", change_expr, "n_missing", "n_surplus")
        )

    def faults(self) -> DataFrame:
        """Return ``trees, tree, level, index`` for each node that is missing or inconsistent with the level below.

        ``trees`` is "rows", "parts" or, for the summary, "root". This detects missing files and corrupt digests in a
        copy of the manifest without reading any documents. An empty manifest returns no rows.
        """
        subroots = self.rows.tops().selectExpr("0L AS tree", "tree AS index", "digest")
        tree_root = self.parts.tops().selectExpr("tree", "0L AS index", "digest")
        summary_node = self.rows.spark.range(int(self.root is not None)).selectExpr(
            "id AS tree", "id AS index"
        )
        mismatches = [
            ("rows", self.rows.faults()),
            (
                "parts",
                find_mismatched_nodes(subroots, self.parts.leaves(), 0).union(
                    self.parts.faults()
                ),
            ),
            (
                "root",
                find_mismatched_nodes(
                    tree_root,
                    summary_node.withColumn("digest", lit(self.root).cast("string")),
                    0,
                ),
            ),
        ]
        return reduce(
            DataFrame.union,
            (nodes.select(lit(name).alias("trees"), "*") for name, nodes in mismatches),
        )

    def _leaves(self) -> DataFrame:
        return self.rows.leaves().selectExpr(
            "tree", "index", "doc_id", "digest AS leaf"
        )

    def _prove(self, leaves: DataFrame) -> DataFrame:
        root_proof = self.parts.tops().select(
            "tree",
            col("digest").alias("root"),
            array().cast(PROOF_SCHEMA).alias("proof"),
        )
        subroots = self.parts.prove(
            self.parts.leaves().select("tree", "index", "digest"), root_proof
        )
        return self.rows.prove(
            leaves,
            subroots.selectExpr("index AS tree", "digest AS subroot", "root", "proof"),
        )


def _index_leaves(digests: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the indexed leaves (one tree per partition), the number of trees, and the largest tree's leaf count.

    No step requires a whole partition to fit in a single task.
    """
    with temporary_table(
        digests.selectExpr("*", "isnull(doc_id) AS nameless")
    ) as staged:
        leaves, _ = number_rows(staged, ["part", "nameless", "doc_id", "digest"], "n")
    sizes = leaves.groupBy(col("part").alias("name")).agg(
        F.min("n").alias("first"), count("*").alias("n_leaves")
    )
    sizes, metrics = materialize_with_metrics(
        sizes, most_leaves="coalesce(max(n_leaves), 0)"
    )
    partitions, n_partitions = number_rows(sizes, ["first"], "tree")
    indexed = skew_join(
        leaves, broadcast_if_small(partitions, n_partitions), expr("part <=> name")
    )
    indexed = indexed.selectExpr(
        "tree", "n_leaves", "n - first AS index", "digest", "doc_id"
    )
    return indexed, n_partitions, metrics["most_leaves"]


def build_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    partition_by: str = "lang",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest over ``fields`` of all rows and publish it to ``path``. Only digests are shuffled and stored.

    Every row becomes a leaf, including duplicates. Null ids sort last within their partition, and ties on id are broken
    by digest. A null field hashes differently from an empty one. A single-row partition has that leaf as its subroot,
    and a single-partition dataset has that subroot as its root. An empty table has no root and no proofs.
    """
    spark = documents.sparkSession
    digests = documents.select(
        "doc_id", col(partition_by).alias("part"), leaf_digest(fields).alias("digest")
    )
    with releasing_shuffles(spark), published(spark, path) as target:
        leaves, n_partitions, max_leaves = _index_leaves(digests)
        row_store = MerkleTreeStore.write(leaves, max_leaves, f"{target}/rows", shape)
        subroots = row_store.tops().selectExpr(
            "0L AS tree", f"{n_partitions}L AS n_leaves", "tree AS index", "digest"
        )
        part_store = MerkleTreeStore.write(
            subroots, n_partitions, f"{target}/parts", shape
        )
        metadata = dict(
            fields=list(fields),
            **asdict(shape),
            row_levels=row_store.last_level,
            part_levels=part_store.last_level,
        )
        summary = part_store.tops().agg(F.max("digest").alias("root"))
        summary.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        ).write.json(f"{target}/summary")
    return Manifest.open(spark, path)
