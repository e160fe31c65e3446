"""Detect haplotype blocks: runs of variants that are inherited together (Gabriel et al., 2002).

A *span* is the interval between two variants in strong LD. It is a candidate if at least 95% of the informative pairs
within it are in strong LD. Non-overlapping candidates are selected greedily as blocks, longest first.

The greedy selection only has local dependencies, so the windows of a chromosome are resolved in parallel. Candidates
that depend on a neighboring window stay unresolved until the next pass, which shifts the boundaries by half a window.
The result is identical to a single pass over the whole chromosome, and two passes are almost always enough.

In a dense window, the number of candidates is quadratic in the number of variants, so each pass only processes the
longest few per start variant. The rest are *deferred* and stay distributed across all tasks, where most are pruned
by the blocks that are found.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from snpwinnow.kernels.blocks import BLOCK_RESULT_SCHEMA, examine, settle
from snpwinnow.operators.genotypes.dataset import Genotypes
from snpwinnow.operators.genotypes.linkage import (
    PairRules,
    map_tiles,
    prepend_window_key,
)
from snpwinnow.operators.genotypes.maps import measured_ids
from snpwinnow.partitioning import skew_join, repartition_for_compute
from snpwinnow.scratch import materialize, materialize_with_metrics

SPANS_PER_VARIANT = 32


def _candidate_spans_from_pairs(pairs: DataFrame, rules: PairRules) -> DataFrame:
    """Find candidate spans in dense windows, totaling each span's evidence with one running sum per endpoint."""
    forward_window = (
        "PARTITION BY chrom, window, first ORDER BY bp2, last ROWS UNBOUNDED PRECEDING"
    )
    backward_window = "PARTITION BY chrom, window, last ORDER BY bp1 DESC, first DESC ROWS UNBOUNDED PRECEDING"
    return (
        pairs.selectExpr("*", f"sum(evidence) OVER ({forward_window}) AS from_first")
        .selectExpr("*", f"sum(from_first) OVER ({backward_window}) AS within_span")
        .filter(
            f"evidence > 0 AND within_span >= 0 AND bp1 div {rules.window_length} = window"
        )
        .withColumn("kind", lit("span"))
        .select(*pairs.columns)
    )


def _split_deferred_spans(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split spans into those for the next pass and those to defer.

    For each start variant, the span at the rank cutoff is flagged as a placeholder for the deferred spans.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY first ORDER BY bp2 DESC, last DESC) AS place"
    )
    ranked = materialize(spans.selectExpr("*", rank_expr))
    flagged = ranked.withColumn(
        "evidence", expr(f"if(place = {SPANS_PER_VARIANT}, 1L, NULL)")
    )
    is_selected = col("place") <= SPANS_PER_VARIANT
    return flagged.filter(is_selected).drop("place"), flagged.filter(~is_selected).drop(
        "place"
    )


def _filter_viable_spans(deferred_spans: DataFrame, results: DataFrame) -> DataFrame:
    """Keep the deferred spans whose endpoints are both unresolved.

    A span that overlaps a block is no longer than that block, so at least one of its endpoints lies inside it.
    """
    for endpoint in ("first", "last"):
        deferred_spans = skew_join(
            deferred_spans, results.filter("kind = 'variant'"), endpoint, "left_semi"
        )
    return deferred_spans


def _resolve_windows(unresolved: DataFrame, rules: PairRules, shift: int) -> DataFrame:
    window_length = rules.window_length
    max_distance = rules.max_distance

    def resolve_window(key: tuple, window_rows: pa.Table) -> pa.Table:
        window_start = key[1].as_py() * window_length - shift
        return prepend_window_key(
            key,
            settle(
                window_rows.drop_columns(["chrom", "window"]),
                window_start + max_distance,
            ),
        )

    shifted = repartition_for_compute(
        unresolved.withColumn("window", expr(f"(bp1 + {shift}) div {window_length}")),
        "chrom",
        "window",
    )
    return shifted.groupBy("chrom", "window").applyInArrow(
        resolve_window, f"chrom string, window bigint, {BLOCK_RESULT_SCHEMA}"
    )


def _partition_variants(genotypes: Genotypes, rules: PairRules) -> DataFrame:
    """Return rows that cover each common variant exactly once, either in a ``block`` or as a standalone variant."""
    metric_exprs = {
        "n_pairs": "count_if(kind = 'pair')",
        "n_spans": "count_if(kind = 'span')",
    }
    results, pending_counts = materialize_with_metrics(
        map_tiles(genotypes, rules, examine, BLOCK_RESULT_SCHEMA, owned_only=False),
        **metric_exprs,
    )
    resolved_dfs = []
    has_dense_windows = pending_counts["n_pairs"] > 0
    while any(pending_counts.values()):
        resolved_dfs.append(results.filter("kind IN ('block', 'outside')"))
        unresolved = results.filter("kind IN ('span', 'variant')")
        if pending_counts["n_pairs"]:
            unresolved = unresolved.union(
                _candidate_spans_from_pairs(results.filter("kind = 'pair'"), rules)
            )
        shift = len(resolved_dfs) % 2 * rules.window_length // 2
        if has_dense_windows:
            spans, deferred_spans = _split_deferred_spans(
                unresolved.filter("kind = 'span'")
            )
            pass_results = materialize(
                _resolve_windows(
                    unresolved.filter("kind = 'variant'").union(spans), rules, shift
                )
            )
            pass_results = pass_results.unionByName(
                _filter_viable_spans(deferred_spans, pass_results)
            )
        else:
            pass_results = _resolve_windows(unresolved, rules, shift)
        results, pending_counts = materialize_with_metrics(pass_results, **metric_exprs)
    return reduce(DataFrame.union, resolved_dfs, results)


def _with_block_sizes(blocks: DataFrame) -> DataFrame:
    kb_expr = "(bp2 - bp1 + 1) / 1000 AS kb"
    n_variants_expr = "size(variant_ids) AS n_variants"
    return blocks.selectExpr(
        "chrom", "bp1", "bp2", kb_expr, n_variants_expr, "variant_ids"
    )


def haplotype_blocks(genotypes: Genotypes, rules: PairRules = PairRules()) -> DataFrame:
    """Return ``chrom, bp1, bp2, kb, n_variants, variant_ids`` per block, with the ID array in genomic order."""
    return _with_block_sizes(
        _partition_variants(genotypes, rules).filter("kind = 'block'")
    )


def block_details(blocks: DataFrame, variants: DataFrame) -> DataFrame:
    """Derive the :func:`haplotype_blocks` columns for blocks that only have ``variant_ids``."""
    members = blocks.selectExpr(
        "variant_ids[0] AS tag", "explode(variant_ids) AS variant_id"
    )
    bounds = (
        members.join(variants, "variant_id")
        .groupBy("tag", "chrom")
        .agg(expr("min(pos) AS bp1"), expr("max(pos) AS bp2"))
    )
    return _with_block_sizes(
        blocks.selectExpr("variant_ids[0] AS tag", "variant_ids").join(bounds, "tag")
    )


def block_tags(blocks: DataFrame) -> DataFrame:
    """Return ``chrom, variant_id`` of each block's first variant, which serves as its tag SNP."""
    return blocks.selectExpr("chrom", "variant_ids[0] AS variant_id")


def tag_assignments(genotypes: Genotypes, rules: PairRules = PairRules()) -> DataFrame:
    """Return ``variant_id, tag, status`` for each measured variant.

    The status is ``tag``, ``member``, ``outside`` or ``ineligible``.
    """
    common_variants = _partition_variants(genotypes, rules).selectExpr(
        "explode(coalesce(variant_ids, array(first))) AS variant_id",
        "variant_ids[0] AS tag",
        "true AS eligible",
    )
    status_expr = """CASE WHEN tag = variant_id THEN 'tag' WHEN tag IS NOT NULL THEN 'member'
                     WHEN eligible THEN 'outside' ELSE 'ineligible' END AS status"""
    return (
        measured_ids(genotypes.map_lines)
        .join(common_variants, "variant_id", "left")
        .selectExpr("variant_id", "tag", status_expr)
    )
