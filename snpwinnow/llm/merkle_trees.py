"""A forest of Merkle trees that stores only every few levels. Uses only built-in Spark functions.

A node is the SHA-256 of its children's hex digests. Levels are hashed until a single node, the *root*, remains. A
trailing group with only one child is hashed like any other.

Between two stored levels, a tree is split into aligned *subtrees* of bounded size. To build a node's proof, the
intermediate levels of its subtree are recomputed from the stored level below, used to extract the sibling digests, and
then discarded. No row or group holds more than one subtree, regardless of tree size.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, concat, concat_ws, expr, lit, sha2

from snpwinnow.partitioning import skew_join

# One step per level, from leaf to root: the sibling digests before and after the path node, in left-to-right order.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"

_NODE_SCHEMA = "tree long, n_leaves long, index long, digest string"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: each node has up to ``fan_in`` children, and one in every ``stride`` levels is stored."""

    fan_in: int = 8
    stride: int = 3

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.stride < 1 or self.subtree_width > 1 << 16:
            raise ValueError(
                "fan_in must be at least 2, stride at least 1, and fan_in ** stride at most 65,536"
            )

    @property
    def subtree_width(self) -> int:
        return self.fan_in**self.stride

    def last_stored_level(self, n_leaves: int) -> int:
        level = 0
        while self.fan_in**level < n_leaves:
            level += self.stride
        return level


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf digest and its proof (see :data:`PROOF_SCHEMA`). A null proof yields null."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat_ws("", step.before, node, step.after), 256),
    )


def find_mismatched_nodes(
    expected: DataFrame, actual: DataFrame, level: int
) -> DataFrame:
    """Return ``tree, level, index`` for nodes that are missing or duplicated on either side, or differ in ``digest``."""
    sides = [
        nodes.selectExpr("tree", "index", "digest", f"{n} AS side")
        for n, nodes in enumerate((expected, actual))
    ]
    is_match = expr(
        "(count(digest) = 2 AND count(*) = 2 AND sum(side) = 1 AND min(digest) = max(digest)) AS agrees"
    )
    compared = sides[0].union(sides[1]).groupBy("tree", "index").agg(is_match)
    return compared.filter("NOT agrees").select(
        "tree", lit(level).alias("level"), "index"
    )


@dataclass(frozen=True)
class MerkleTreeStore:
    """Levels 0, ``stride``, ... ``last_level`` of a Merkle forest, stored as Parquet tables in ``folder``.

    Each level has ``tree, n_leaves, index, digest``. The root of a shorter tree is copied unchanged to higher levels.
    """

    spark: SparkSession
    folder: str
    shape: TreeShape
    last_level: int

    @classmethod
    def write(
        cls, leaves: DataFrame, max_leaves: int, path: str, shape: TreeShape
    ) -> Self:
        """Build and write the trees over ``leaves``, keeping extra leaf columns. No tree may exceed ``max_leaves``."""
        store = cls(
            leaves.sparkSession, path, shape, shape.last_stored_level(max_leaves)
        )
        leaves.write.parquet(store._path(0))
        for level in range(0, store.last_level, shape.stride):
            store._hashed_from(level).write.parquet(store._path(level + shape.stride))
        return store

    def leaves(self) -> DataFrame:
        return self.spark.read.parquet(self._path(0))

    def tops(self) -> DataFrame:
        """Return the root of each tree as ``tree, digest``."""
        return self._level(self.last_level).select("tree", "digest")

    def prove(
        self, nodes: DataFrame, root_proofs: DataFrame, level: int = 0
    ) -> DataFrame:
        """Add a ``proof`` column to nodes keyed by ``tree, index``. Only the subtrees containing them are hashed.

        ``root_proofs`` holds, for each ``tree``, the ``proof`` steps to append after its root and any columns to add.
        """
        if level == self.last_level:
            return skew_join(nodes, root_proofs, "tree")
        join_keys = ["tree", "subtree"]
        subtree_id = expr(f"index div {self.shape.subtree_width}")
        parents = nodes.select("tree", subtree_id.alias("index")).distinct()
        parent_proofs = self.prove(
            parents, root_proofs, level + self.shape.stride
        ).withColumnRenamed("index", "subtree")
        # Force sort-merge joins: Spark underestimates the size of these wide rows and would otherwise broadcast them.
        subtrees = self._subtrees(
            self._level(level), level, parent_proofs.hint("merge")
        ).hint("merge")
        joined = skew_join(nodes.withColumn("subtree", subtree_id), subtrees, join_keys)
        joined = joined.withColumn("proof", concat(self._steps(level), "proof"))
        return joined.select(*nodes.columns, *root_proofs.drop("tree").columns)

    def faults(self) -> DataFrame:
        """Recompute each stored level from the one below and compare the two with :func:`find_mismatched_nodes`."""
        mismatches = self.spark.createDataFrame([], "tree long, level int, index long")
        for level in range(0, self.last_level, self.shape.stride):
            next_level = level + self.shape.stride
            mismatches = mismatches.union(
                find_mismatched_nodes(
                    self._hashed_from(level), self._level(next_level), next_level
                )
            )
        return mismatches

    def _hashed_from(self, level: int) -> DataFrame:
        """Compute the next stored level above ``level``."""
        subtrees = self._subtrees(self._level(level), level)
        return subtrees.selectExpr(
            "tree",
            "n_leaves",
            "subtree AS index",
            f"nodes_{self.shape.stride}[0] AS digest",
        )

    def _path(self, level: int) -> str:
        return f"{self.folder}/level-{level}"

    def _level(self, level: int) -> DataFrame:
        return self.spark.read.schema(_NODE_SCHEMA).parquet(self._path(level))

    def _has_several(self, level: int) -> str:
        return f"n_leaves > {self.shape.fan_in**level}"

    def _subtrees(
        self, nodes: DataFrame, level: int, requested: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per subtree, or per ``requested`` subtree, with a digest array per level from ``nodes_0`` up."""
        fan_in = self.shape.fan_in
        subtree_id = expr(f"index div {self.shape.subtree_width} AS subtree")
        subtrees = nodes.groupBy("tree", subtree_id).agg(
            expr("max(n_leaves) AS n_leaves"),
            expr("sort_array(collect_list(struct(index, digest))).digest AS nodes_0"),
        )
        if requested is not None:
            subtrees = subtrees.join(requested, ["tree", "subtree"])
        for height in range(self.shape.stride):
            children_col = f"nodes_{height}"
            digest_expr = (
                f"sha2(array_join(slice({children_col}, first, {fan_in}), ''), 256)"
            )
            parents_expr = f"transform(sequence(1, size({children_col}), {fan_in}), first -> {digest_expr})"
            next_level_expr = f"if({self._has_several(level + height)}, {parents_expr}, {children_col}) AS nodes_{height + 1}"
            subtrees = subtrees.selectExpr("*", next_level_expr)
        return subtrees

    def _steps(self, level: int) -> Column:
        """Return the proof steps for the node at ``index`` within its subtree, stopping early at the tree's root."""
        fan_in = self.shape.fan_in
        heights = range(self.shape.stride)
        steps = []
        for height in heights:
            position = f"int(index % {self.shape.subtree_width} div {fan_in**height})"
            before = f"slice(nodes_{height}, {position} - {position} % {fan_in} + 1, {position} % {fan_in})"
            after = f"slice(nodes_{height}, {position} + 2, {fan_in - 1} - {position} % {fan_in})"
            steps.append(f"struct({before} AS before, {after} AS after)")
        n_steps = " + ".join(
            f"int({self._has_several(level + height)})" for height in heights
        )
        return expr(f"slice(array({', '.join(steps)}), 1, {n_steps})")
