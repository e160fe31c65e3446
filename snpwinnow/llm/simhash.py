"""Near-duplicate detection: cluster documents whose SimHash fingerprints are within a small Hamming distance.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An inverted index on
(position, byte) therefore finds every edge: count the posting lists that each pair shares, keep the candidate pairs
that reach that threshold, and verify their distance.

A single posting list holds 1/256 of the corpus, which is too large to count pairs over. The index is therefore sharded
by the first few bytes that a pair has in common, and each shard counts matches only at the later positions.

A large cluster of near-duplicates skews its shards. Oversized shards are split into blocks, which are first searched
independently. That pass connects most of the cluster, so only the remaining fingerprints need to be compared against
the whole shard.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, row_number, struct, to_json

from snpwinnow.llm.batches import add_columns, unique_column_name, map_group_batches
from snpwinnow.llm.documents import DOCUMENT_KEY, join_results, select_keyed_text, text
from snpwinnow.llm.kernels.arrays import flag_group_starts, make_struct_array
from snpwinnow.llm.kernels.fingerprints import (
    FINGERPRINT_BYTES,
    compute_simhashes,
    cluster_by_hamming_distance,
)
from snpwinnow.llm.kernels.texts import TextBatch
from snpwinnow.operators.network.components import label_components
from snpwinnow.partitioning import (
    broadcast_if_small,
    skew_join,
    repartition_for_compute,
)
from snpwinnow.scratch import materialize, materialize_with_metrics

# Larger shards are split into blocks of roughly this size. Each task searches tiles of one or two blocks.
FINGERPRINTS_PER_BLOCK = 2048

# The first pass over an oversized shard only needs its largest component, so its blocks are this many times smaller.
_FIRST_CUTS = 4

_BATCH_ROWS = 1 << 14
_TILE = ("shard", "low_block", "high_block")


def _choose_shard_key_bytes(n_fingerprints: int, min_matching_bytes: int) -> int:
    """Choose a shard key length that fits a typical shard in one block but leaves at least one byte to match on."""
    key_bytes = 2
    while n_fingerprints > FINGERPRINTS_PER_BLOCK * 256**key_bytes:
        key_bytes += 1
    return min(key_bytes, min_matching_bytes - 1)


def _assign_shards(
    fingerprints: DataFrame, key_bytes: int, max_distance: int
) -> DataFrame:
    """Return a ``fingerprint, shard, last_key`` row for each shard that a fingerprint belongs to.

    For a pair within distance ``d``, the first ``k`` matching bytes are always among the first ``d + k`` bytes.
    """
    shard_structs = []
    for index, positions in enumerate(
        combinations(range(max_distance + key_bytes), key_bytes)
    ):
        shard_expr = f"{index}L"
        for position in positions:
            shard_expr = f"({shard_expr}) * 256 + (shiftright(fingerprint, {8 * position}) & 255)"
        shard_structs.append(
            f"struct({shard_expr} AS shard, {max(positions, default=-1)} AS last_key)"
        )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(shard_structs)}))"
    )


def _n_blocks(count_expr: str) -> str:
    return f"int(ceil(({count_expr}) / {FINGERPRINTS_PER_BLOCK}))"


def _assign_diagonal_blocks(
    entries: DataFrame, oversized_shards: DataFrame
) -> DataFrame:
    """Add each entry's block as both ``own`` and ``other``, so that each block is compared only with itself."""
    block_expr = f"pmod(xxhash64(shard, fingerprint), coalesce({_FIRST_CUTS} * n_blocks, 1)) AS own"
    return skew_join(entries, oversized_shards, "shard", "left").selectExpr(
        *entries.columns, block_expr, "own AS other"
    )


def _assign_unresolved_block_pairs(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``own`` and one row per ``other`` block, covering all pairs in a shard except those within its ``core``.

    The ``core`` is the shard's largest connected component under ``edges``. Its blocks are numbered last.
    """
    labelled = materialize(
        label_components(entries.withColumn("id", col("fingerprint")), edges).drop("id")
    )
    component_sizes = labelled.groupBy("shard", "label").agg(count("*").alias("n"))
    shard_stats = component_sizes.groupBy("shard").agg(
        expr("max(struct(n, label)).label AS core"),
        expr(f"{_n_blocks('max(n)')} AS n_core"),
        expr(f"{_n_blocks('sum(n) - max(n)')} AS n_loose"),
    )
    return skew_join(labelled, shard_stats.filter("n_loose > 0"), "shard").selectExpr(
        *entries.columns,
        "if(label = core, n_loose + pmod(hash(fingerprint), n_core), pmod(hash(fingerprint), n_loose)) AS own",
        "explode(sequence(0, n_loose + if(label = core, 0, n_core) - 1)) AS other",
    )


def _partition_by_tile(blocks: DataFrame) -> DataFrame:
    """Repartition entries by tile. ``side`` is 0 in a single-block tile, otherwise 1 or 2 for the low or high block."""
    tiles = blocks.selectExpr(
        "* EXCEPT (own, other)",
        "least(own, other) AS low_block",
        "greatest(own, other) AS high_block",
        "CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END AS side",
    )
    return repartition_for_compute(tiles, *_TILE).sortWithinPartitions(*_TILE, "side")


def _link_tiles(
    min_matching_bytes: int, max_distance: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    fingerprints, sides, last_key = (
        batch[name].to_numpy() for name in ("fingerprint", "side", "last_key")
    )
    tile_ids = np.cumsum(flag_group_starts(*(batch[name].to_numpy() for name in _TILE)))
    roots = fingerprints[
        cluster_by_hamming_distance(
            fingerprints, tile_ids, sides, last_key, min_matching_bytes, max_distance
        )
    ]
    return pa.record_batch(
        {"a": fingerprints[fingerprints != roots], "b": roots[fingerprints != roots]}
    )


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a, b`` that give the same connected components as all pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct. Each tile emits at most one edge per fingerprint, so a dense cluster
    never expands into all of its pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}")
    min_matching_bytes = FINGERPRINT_BYTES - max_distance
    key_bytes = _choose_shard_key_bytes(fingerprints.count(), min_matching_bytes)
    kernel = partial(_link_tiles, min_matching_bytes - key_bytes, max_distance)

    def find_edges(blocks: DataFrame) -> DataFrame:
        return map_group_batches(
            _partition_by_tile(blocks), _TILE, kernel, "a long, b long", _BATCH_ROWS
        )

    entries = _assign_shards(fingerprints, key_bytes, max_distance)
    shard_sizes = entries.groupBy("shard").agg(
        expr(f"{_n_blocks('count(*)')} AS n_blocks")
    )
    oversized_shards, metrics = materialize_with_metrics(
        shard_sizes.filter("n_blocks > 1"), n_shards="count(*)"
    )
    oversized_shards = broadcast_if_small(oversized_shards, metrics["n_shards"])
    edges = find_edges(_assign_diagonal_blocks(entries, oversized_shards))
    if not metrics["n_shards"]:
        return edges
    edges = materialize(edges)
    return edges.union(
        find_edges(
            _assign_unresolved_block_pairs(
                skew_join(entries, oversized_shards, "shard", "left_semi"), edges
            )
        )
    )


def add_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash: the bits set in more than half of the text's shingle hashes.

    ASCII letters are lowercased. A shingle is ``shingle_words`` words joined by spaces, and every occurrence counts.
    A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """

    def kernel(column: pa.Array) -> pa.StructArray:
        return make_struct_array(
            fingerprint=compute_simhashes(TextBatch.of(column), shingle_words)
        )

    return add_columns(documents, kernel, [text()], "fingerprint long")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``fingerprint``, ``n_rows`` and ``leader`` (the smallest key in its component) per document key."""
    fingerprinted = add_fingerprints(select_keyed_text(documents), shingle_words)
    members = materialize(
        fingerprinted.groupBy(*DOCUMENT_KEY, "fingerprint").agg(
            count("*").alias("n_rows")
        )
    )
    min_key = F.min(struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY))
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(min_key.alias("first"))
    )
    edges = find_spanning_edges(distinct_fingerprints, max_distance)
    labelled = materialize(
        label_components(
            distinct_fingerprints.withColumnRenamed("fingerprint", "id"), edges
        )
    )
    representatives = labelled.groupBy("label").agg(F.min("first").alias("leader"))
    components = skew_join(labelled, representatives, "label").selectExpr(
        "id AS fingerprint", "leader"
    )
    return skew_join(members, components, "fingerprint")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are grouped like any other. Null ids sort last, so ``component_id`` is null only if every id in
    the component is null. Identical fingerprints are deduplicated before the search, however many there are.
    """
    joined, result_col = join_results(
        documents, _assign_components(documents, shingle_words, max_distance)
    )
    output_cols = {
        "fingerprint": col(result_col)["fingerprint"],
        "component_id": col(result_col)["leader"]["doc_id"],
    }
    return joined.withColumns(output_cols).drop(result_col)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` component: the one with the smallest ``doc_id``.

    Ties between different texts are broken by hash, and ties between rows of one document by their other columns.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    members = members.selectExpr(
        *DOCUMENT_KEY,
        "n_rows",
        "doc_id <=> leader.doc_id AND version = leader.version AS leads",
    )
    # Most documents have no duplicates, so only the keys that need deduplication are joined back to the texts.
    duplicate_keys, metrics = materialize_with_metrics(
        members.filter("n_rows > 1 OR NOT leads"),
        n_keys="count(*)",
        n_repeated="count_if(leads)",
    )
    unique_rows, _ = join_results(
        documents,
        broadcast_if_small(duplicate_keys.select(*DOCUMENT_KEY), metrics["n_keys"]),
        "left_anti",
    )
    if not metrics["n_repeated"]:
        return unique_rows
    representative_keys = broadcast_if_small(
        duplicate_keys.filter("leads").select(*DOCUMENT_KEY), metrics["n_repeated"]
    )
    duplicate_rows, key_col = join_results(documents, representative_keys, "inner")
    rank_col = unique_column_name(duplicate_rows, "_place")
    ranked = duplicate_rows.withColumn(rank_col, to_json(struct("*")))
    ranked = ranked.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return unique_rows.union(ranked.filter(col(rank_col) == 1).drop(key_col, rank_col))
