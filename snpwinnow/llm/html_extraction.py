"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A word's score is the probability that a word with the same features belongs to an article. A tag is penalized in
proportion to the probability that it does not. The article is the contiguous token sequence with the highest total
score, found in a single pass.

That pass alone determines the article boundaries; boilerplate inside them is removed afterwards. A class name that
merely contains a boilerplate keyword is not conclusive: each keyword has its own weight, learned like the others.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snpwinnow.llm.batches import add_columns, map_text_batches
from snpwinnow.llm.kernels.arrays import make_struct_array
from snpwinnow.llm.kernels.markup import BOILERPLATE_WORDS, Token, tokenize

# Token weights, keyed by (kind, zone, role) or by (kind, side of the article boundary, boilerplate keyword).
Weights = Mapping[tuple[str, str, str], float]

# Penalty for a tag that never occurs in articles, relative to the score of a word that always does.
TAG_COST = 3.25

# Prior probability that a token is in the article, keyed by (kind, zone), with one value per role. Each prior
# carries the weight of a few labeled tokens.
_TOKEN_ROLES = ("paragraph", "inline", "list", "layout", "link")
_PRIORS = {
    ("word", "article"): (0.999,) * 5,
    ("tag", "article"): (0.999,) * 5,
    ("word", "outside"): (0.001,) * 5,
    ("tag", "outside"): (0.001,) * 5,
    ("word", "core"): (0.95, 0.95, 0.9, 0.6, 0.1),
    ("tag", "core"): (0.95, 0.95, 0.95, 0.3, 0.3),
    ("word", "rest"): (0.9, 0.9, 0.6, 0.4, 0.1),
    ("tag", "rest"): (0.95, 0.9, 0.8, 0.2, 0.2),
    ("word", "margin"): (0.6, 0.6, 0.4, 0.2, 0.05),
    ("tag", "margin"): (0.8, 0.8, 0.6, 0.1, 0.1),
}
_MENTION_PRIORS = {"within": 0.8, "beyond": 0.001}
_PRIOR_PSEUDOCOUNT = 20


def _decode_pages(column: pa.Array) -> list[str]:
    return [
        html.decode(errors="replace")
        for html in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _count_labels(batch: pa.RecordBatch) -> pa.RecordBatch:
    total_counts = Counter()
    article_counts = Counter()
    for html in _decode_pages(batch["text"]):
        tokens = tokenize(html)
        if all(token.zone != "article" for token in tokens):
            continue
        for kind, zone, role, size, _, _, in_core, mention in tokens:
            if mention:
                total_counts[kind, "mention", mention] += size
                article_counts[kind, "mention", mention] += size * (zone == "article")
                continue
            # Also count the token in the zones it would fall into if the page lacked some or all semantic markup.
            fallback_zones = ("core",) if in_core else ("rest", "margin")
            for feature_zone in (
                (zone, *fallback_zones) if zone != "furniture" else fallback_zones[-1:]
            ):
                total_counts[kind, feature_zone, role] += size
                article_counts[kind, feature_zone, role] += size * (zone == "article")
    columns = {
        "feature": pa.array(
            [" ".join(feature) for feature in total_counts], pa.string()
        ),
        "seen": pa.array(total_counts.values(), pa.int64()),
        "inside": pa.array(
            [article_counts[feature] for feature in total_counts], pa.int64()
        ),
    }
    return pa.record_batch(columns)


def fit_weights(pages: DataFrame) -> Weights:
    """Fit token weights on all pages whose ``html`` labels the article with ``<article>`` or ``<main>``.

    Only a few hundred counts are collected to the driver. Features that appear in no labeled page keep their prior
    weight, so the weights are usable even if the input has no labeled pages.
    """
    html_df = pages.select(col("html").cast("string").alias("text"))
    counts_df = (
        map_text_batches(
            html_df, _count_labels, "feature string, seen long, inside long"
        )
        .groupBy("feature")
        .sum()
    )
    counts = {
        tuple(feature.split()): (n_total, n_article)
        for feature, n_total, n_article in counts_df.collect()
    }

    def compute_weight(feature: tuple[str, str, str], prior: float) -> float:
        n_total, n_article = counts.get(feature, (0, 0))
        probability = (n_article + _PRIOR_PSEUDOCOUNT * prior) / (
            n_total + _PRIOR_PSEUDOCOUNT
        )
        return probability if feature[0] == "word" else -TAG_COST * (1 - probability)

    priors = {
        (*kind_zone, role): prior
        for kind_zone, row in _PRIORS.items()
        for role, prior in zip(_TOKEN_ROLES, row)
    }
    weights = {
        feature: compute_weight(feature, prior) for feature, prior in priors.items()
    }
    for kind, (side, prior), word in product(
        ("word", "tag"), _MENTION_PRIORS.items(), BOILERPLATE_WORDS
    ):
        weights[kind, side, word] = compute_weight((kind, "mention", word), prior)
    return weights


def best_region(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best, best_sum = slice(start, i + 1), running_sum
    return best


def _weight(token: Token, weights: Weights, kind: str) -> float:
    """Look up the weight for ``kind``, using the token's zone and its role or boilerplate keyword."""
    if token.zone in ("furniture", "outside"):
        return weights[kind, "outside", token.role]
    if token.mention:
        return weights[
            kind,
            "within" if token.zone in ("article", "core") else "beyond",
            token.mention,
        ]
    return weights[kind, token.zone, token.role]


def _is_boilerplate(token: Token, weights: Weights) -> bool:
    return token.zone == "furniture" or (
        token.mention != "" and _weight(token, weights, "word") < 0.5
    )


def _find_inline_boilerplate(
    tokens: Sequence[Token], boilerplate: set[int]
) -> set[int]:
    """Return the boilerplate indices within the span of candidate article blocks, or all if there are no candidates."""
    text_indices = (
        i
        for i, token in enumerate(tokens)
        if token.text and token.size and token.zone != "outside"
    )
    if not (candidates := [i for i in text_indices if i not in boilerplate]):
        return boilerplate
    first = next((i for i in range(candidates[0], -1, -1) if tokens[i].ends_block), -1)
    last = next(
        (i for i in range(candidates[-1], len(tokens)) if tokens[i].ends_block),
        len(tokens),
    )
    return {i for i in boilerplate if first < i < last}


def select_main_text(tokens: Sequence[Token], weights: Weights) -> str:
    """Return the text of the blocks that overlap the highest-scoring region.

    Inline boilerplate scores zero, so an ad does not truncate the article.
    """
    boilerplate = {
        i for i, token in enumerate(tokens) if _is_boilerplate(token, weights)
    }
    scores = [token.size * _weight(token, weights, token.kind) for token in tokens]
    inline_boilerplate = _find_inline_boilerplate(tokens, boilerplate)
    for i in boilerplate:
        scores[i] = 0 if i in inline_boilerplate else min(scores[i], 0)
    region = best_region(scores)
    blocks, fragments, overlaps_region = [], [], False
    for i, token in enumerate([*tokens, Token("tag", "outside", "layout")]):
        if token.ends_block:
            if overlaps_region:
                blocks.append(" ".join("".join(fragments).split()))
            fragments, overlaps_region = [], False
        elif token.text and i not in inline_boilerplate:
            fragments.append(token.text)
            overlaps_region |= token.size > 0 and region.start <= i < region.stop
    return "\n".join(blocks)


def _extract_text_batch(weights: Weights, column: pa.Array) -> pa.StructArray:
    return make_struct_array(
        text=pa.array(
            [
                select_main_text(tokenize(html), weights)
                for html in _decode_pages(column)
            ],
            pa.string(),
        )
    )


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add a ``text`` column with the article from each full ``html`` page, without menus, ads, forms, comments, etc.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines; ``<br>`` also ends a block. If ``weights`` is omitted, weights are fitted on ``pages``. The
    extraction itself requires no shuffle.

    Each row is processed independently, using only its HTML. Malformed markup is tolerated, and a null page or one
    without an article yields an empty string. If several regions have the same score, the first is used.
    """
    kernel = partial(_extract_text_batch, weights or fit_weights(pages))
    return add_columns(pages, kernel, [col("html").cast("string")], "text string")
