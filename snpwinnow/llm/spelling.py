"""Group the spelling variants in a corpus by mapping each rare word to a much more frequent word at edit distance 1.

Words are compared all-pairs, block against block, using the lengths of their common prefixes and suffixes. Bucketing
avoids comparing every pair of blocks. A single edit falls in one half of a word and leaves the rest unchanged, so words
are compared only within a *bucket*: words that match everywhere outside the same range of positions, the *gap*. An
oversized bucket is split by halving its gap, which loses no pairs and stops at buckets about the size of the alphabet.
The work therefore grows roughly linearly with the vocabulary, even if a third of it shares a prefix. Each tile emits
one row per word rather than one per pair.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from snpwinnow.llm.batches import map_group_batches
from snpwinnow.llm.documents import text
from snpwinnow.llm.expressions import lower_ascii
from snpwinnow.llm.kernels.arrays import flag_group_starts, group_sizes
from snpwinnow.llm.kernels.single_edits import CodePoints, Tiles, find_single_edit_pairs
from snpwinnow.operators.numbering import number_rows
from snpwinnow.partitioning import skew_join, repartition_for_compute
from snpwinnow.scratch import materialize, materialize_with_metrics, releasing_shuffles

# Western European letters: A to Z in both cases, plus U+00C0 to U+00FF from Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Buckets with more than FAMILY_WORDS words are split. A block holds at most BLOCK_WORDS words, or fewer if a tile
# would otherwise compare more than TILE_CELLS code points.
FAMILY_WORDS = 2048
BLOCK_WORDS, TILE_CELLS = 256, 1 << 22

_BATCH_ROWS = 1 << 15

# ``length`` is the length of the longer word in a pair, the gap covers positions ``low`` to ``high - 1``, and ``rest``
# hashes everything outside the gap. Whole words are compared, so hash collisions cost time but not correctness.
_BUCKET_KEY = ["length", "low", "high", "rest"]
_TILE = [*_BUCKET_KEY, "left_block", "right_block"]


def extract_word_occurrences(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` :data:`LETTER_PATTERN` characters.

    ASCII letters are lowercased. Null texts produce no rows, and duplicate input rows produce duplicate words.
    """
    tokens = regexp_extract_all(
        text(), lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}+"), 0
    )
    token = col("run")
    # Character translation is slow, so skip it for words that are already lowercase, as most are.
    word = when(lower(token) == token, token).otherwise(lower_ascii(token))
    return documents.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each ``rank, word`` to two buckets, one for each half of its gap. A single-position gap is not split."""
    midpoint_expr = "shiftright(low + high, 1)"
    return (
        members.selectExpr(
            "rank",
            "word",
            "length",
            f"stack(2, low, {midpoint_expr}, {midpoint_expr}, high) AS (low, high)",
        )
        .filter("low < high")
        .selectExpr(
            "*", "xxhash64(left(word, low), right(word, length - high)) AS rest"
        )
    )


def _build_candidate_buckets(words: DataFrame) -> DataFrame:
    """Return ``rank, word``, bucket key and ``size`` for buckets that can hold a pair, splitting oversized ones."""
    members = words.selectExpr(
        "rank", "word", "explode(array(length(word), length(word) + 1)) AS length"
    )
    members = members.selectExpr("*", "0 AS low", "length AS high")
    final_buckets = []
    is_oversized = f"size > {FAMILY_WORDS} AND high - low > 1"
    while True:
        members = _split_buckets(members)
        bucket_sizes = members.groupBy(*_BUCKET_KEY).agg(
            expr("count(*) AS size"), expr("max(length(word)) AS longest")
        )
        candidates = skew_join(
            members,
            bucket_sizes.filter("size > 1 AND longest = length").drop("longest"),
            _BUCKET_KEY,
        )
        candidates, metrics = materialize_with_metrics(
            candidates, n_crowded=f"count_if({is_oversized})"
        )
        final_buckets.append(candidates.filter(f"NOT ({is_oversized})"))
        if not metrics["n_crowded"]:
            return reduce(DataFrame.union, final_buckets)
        members = candidates.filter(is_oversized)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each bucket into blocks, and replicate each word to every tile (pair of blocks) that includes its block."""
    block_size_expr = (
        f"greatest(1, least({BLOCK_WORDS}, floor(sqrt({TILE_CELLS} / length))))"
    )
    tiles = (
        members.selectExpr("*", f"int(ceil(size / {block_size_expr})) AS n_blocks")
        .selectExpr(
            "*",
            "pmod(hash(rank), n_blocks) AS own",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(own, other) AS left_block",
            "greatest(own, other) AS right_block",
        )
        .selectExpr(*_TILE, "int(own > other) AS on_right", "rank", "word")
    )
    return repartition_for_compute(tiles, *_TILE).sortWithinPartitions(
        *_TILE, "on_right"
    )


def _compare_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return ``rank, n_near, best`` for words with neighbors in these tiles; ``best`` is the minimum neighbor rank."""
    rank, length, low, high = (
        batch[name].to_numpy() for name in ("rank", "length", "low", "high")
    )
    is_tile_start = flag_group_starts(*(batch[name].to_numpy() for name in _TILE))
    start = np.flatnonzero(is_tile_start)
    size = group_sizes(is_tile_start)
    n_left = size - np.add.reduceat(batch["on_right"].to_numpy(), start)
    right_offset = (
        n_left
        * (batch["left_block"].to_numpy() != batch["right_block"].to_numpy())[start]
    )
    tiles = Tiles(
        start, n_left, start + right_offset, size - right_offset, length[start]
    )

    n_near = np.zeros(len(batch), np.int64)
    best_rank = np.full(len(batch), np.iinfo(np.int64).max)
    for left, right, edit_position in find_single_edit_pairs(
        CodePoints.of(batch["word"]), tiles
    ):
        # A doubled letter has several possible insert positions. Count the pair only where the gap has the first mismatch.
        in_gap = (low[left] <= edit_position) & (edit_position < high[left])
        for word, neighbor in (
            (left[in_gap], right[in_gap]),
            (right[in_gap], left[in_gap]),
        ):
            np.add.at(n_near, word, 1)
            np.minimum.at(best_rank, word, rank[neighbor])
    return pa.record_batch({"rank": rank, "n_near": n_near, "best": best_rank}).filter(
        n_near > 0
    )


def _add_canonical_forms(words: DataFrame, min_ratio: float) -> DataFrame:
    """Return ``word, form, n, n_near, form_n`` given ``rank, word, n`` ranked by descending ``n``, then by word."""
    tiles = _assign_tiles(_build_candidate_buckets(words))
    tile_results = map_group_batches(
        tiles, _TILE, _compare_tiles, "rank long, n_near long, best long", _BATCH_ROWS
    )
    neighbor_stats = tile_results.groupBy("rank").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    candidate_forms = skew_join(
        neighbor_stats,
        words.selectExpr("rank AS best", "word AS form", "n AS form_n"),
        "best",
    )
    meets_min_ratio = col("form_n") >= min_ratio * col("n")
    return words.join(candidate_forms, "rank", "left").select(
        "word",
        when(meets_min_ratio, col("form")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(meets_min_ratio, col("form_n")).alias("form_n"),
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve ``word, root`` links to their final roots by pointer jumping, in a logarithmic number of passes."""
    while True:
        next_links = skew_join(
            links, links.selectExpr("word AS root", "root AS further"), "root", "left"
        )
        next_links = next_links.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        links, metrics = materialize_with_metrics(next_links, n_moved="count_if(moved)")
        if not metrics["n_moved"]:
            return links.drop("moved")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Return one row per ``word`` that has at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are *neighbors* if they differ by one inserted, deleted or substituted code point. Output columns:

    * ``word``, its count ``n``, and its number of neighbors ``n_near``;
    * ``form`` and ``form_n``: the most frequent neighbor (ties broken by code point order) and its count, if it is at
      least ``min_ratio`` times as frequent as the word; otherwise null;
    * ``root``: the last word in the chain of ``form`` links, or the word itself if it has no ``form``.

    Null, empty and invalid UTF-8 words are skipped, duplicate rows are all counted, and other columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    words = occurrences.select(col("word").cast("string")).filter(
        F.length("word") >= max(min_length, 1)
    )
    counts = (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )
    counts = counts.filter("is_valid_utf8(word)").selectExpr("*", "-n AS rarity")
    with releasing_shuffles(occurrences.sparkSession):
        ranked, _ = number_rows(counts, ["rarity", "word"], "rank")
        with_forms = materialize(_add_canonical_forms(ranked, min_ratio))
        roots = _resolve_roots(
            with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
        )
    with_roots = with_forms.join(roots, "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def spelling_variants(
    documents: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: float = 2
) -> DataFrame:
    """Run :func:`group_spelling_variants` on the :func:`extract_word_occurrences` of each document's full text."""
    return group_spelling_variants(
        extract_word_occurrences(documents, min_length),
        min_length,
        min_count,
        min_ratio,
    )
