"""Exhaustive pairwise interaction scan of a study's variants, the expensive step that the filters aim to reduce.

The pairs of a fit are partitioned into *tiles*, each covering two ranges of variants. A tile needs only its own
dosages, and only a few sums per pair are aggregated across the blocks of a large fit.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, expr

from snpwinnow.kernels.design import Block, Row
from snpwinnow.kernels.interactions import compute_pair_stats, fit_interaction_terms
from snpwinnow.operators.blockwise import map_blocks, reduce_blocks, summary_of
from snpwinnow.operators.selection.fits import BLOCK_KEY, Fits
from snpwinnow.partitioning import (
    broadcast_if_small,
    skew_join,
    repartition_for_compute,
)
from snpwinnow.scratch import materialize, materialize_with_metrics

VARIANTS_PER_RANGE = 128

# A fit with at most MAX_LISTED_PICKS selected variants is searched as a single array. For broadcast size estimates,
# _PICKS_PER_ROW ids in an array take about as much space as one narrow row.
MAX_LISTED_PICKS, _PICKS_PER_ROW = 64, 8

_TILE = ["low", "high", "n_low"]
_SCHEMA = "v1 string, v2 string, n int, beta double, p_value double"


def _build_tiles(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per block, trait and tile, with the ``n_low`` variants of the low range before the high range."""
    range_size = VARIANTS_PER_RANGE

    def concat_ranges_sql(template: str) -> str:
        return f"if(low = high, {template.format('low')}, concat({template.format('low')}, {template.format('high')}))"

    explode_traits = (
        "inline(arrays_zip(traits, y, n_valued)) AS (trait_id, y, n_valued)"
    )
    blocks = blocks.selectExpr("* EXCEPT (traits, y, n_valued)", explode_traits).where(
        "n_valued > 0"
    )
    min_y_per_fit = blocks.groupBy(*keys).agg(expr("min(array_min(y)) AS least_y"))
    return (
        skew_join(blocks, min_y_per_fit, keys, "left")
        .withColumn("codes", col("codes").cast("binary"))
        .selectExpr("*", f"explode(sequence(0, size(means) - 1, {range_size})) AS low")
        .selectExpr(
            "*", f"explode(sequence(low, size(means) - 1, {range_size})) AS high"
        )
        .withColumns(
            {
                "y": array("y"),
                "n_low": expr(f"least({range_size}, size(means) - low)"),
                "variants": expr(
                    concat_ranges_sql(f"slice(variants, {{}} + 1, {range_size})")
                ),
                "means": expr(
                    concat_ranges_sql(f"slice(means, {{}} + 1, {range_size})")
                ),
                "codes": expr(
                    concat_ranges_sql(
                        f"substring(codes, {{}} * size(y) + 1, {range_size} * size(y))"
                    )
                ),
            }
        )
    )


def _pair_indices(row: Row) -> tuple[np.ndarray, np.ndarray]:
    n_low = row["n_low"].as_py()
    n_variants = len(row["variants"])
    first, second = np.triu_indices(n_variants, 1)
    mask = (n_low == n_variants) | ((first < n_low) & (second >= n_low))
    return first[mask], second[mask]


def _compute_pair_sums(row: Row) -> np.ndarray:
    block = Block.of(row)
    # Subtract the minimum so that a large common offset does not cause a loss of precision.
    return compute_pair_stats(
        block.codes, block.y - row["least_y"].as_py(), *_pair_indices(row)
    )


def _regression_results(row: Row, sums: np.ndarray) -> dict:
    variant_ids = [
        row["variants"].values.take(indices) for indices in _pair_indices(row)
    ]
    n, *estimates = fit_interaction_terms(sums, row["least_y"].as_py())
    beta, p_value = (pa.array(column, from_pandas=True) for column in estimates)
    v1 = pc.min_element_wise(*variant_ids)
    v2 = pc.max_element_wise(*variant_ids)
    return {"v1": v1, "v2": v2, "n": n, "beta": beta, "p_value": p_value}


def _scan_single_block(blocks: DataFrame, keys: list[str]) -> DataFrame:
    return map_blocks(
        repartition_for_compute(blocks),
        keys,
        lambda row: _regression_results(row, _compute_pair_sums(row)),
        _SCHEMA,
    )


def _scan_multi_block(blocks: DataFrame, keys: list[str]) -> DataFrame:
    pair_sums = reduce_blocks(
        repartition_for_compute(blocks, *BLOCK_KEY, "trait_id", *_TILE),
        keys,
        _compute_pair_sums,
    )
    tile_metadata = blocks.groupBy(*keys).agg(
        F.first("variants").alias("variants"), F.first("least_y").alias("least_y")
    )
    return map_blocks(
        pair_sums.join(tile_metadata, keys, "left"),
        keys,
        lambda row: _regression_results(row, summary_of(row)),
        _SCHEMA,
    )


def interaction_scan(fits: Fits) -> DataFrame:
    """Return ``v1, v2, n, beta, p_value, p_adjusted`` for each variant pair of each fit, with ``v1 < v2``.

    The trait is regressed on 1, a, b and a * b over the ``n`` samples that have both dosages ``a`` and ``b``, without
    imputation. ``beta`` is the interaction coefficient, ``p_value`` comes from its two-sided t-test, and ``p_adjusted``
    is Bonferroni-corrected for the fit's tested pairs. All three are null if there are at most four samples, if the
    regressors are collinear, or if the model fits exactly.
    """
    keys = [*fits.keys, *_TILE]
    pairs = fits.solve(
        lambda blocks: _scan_single_block(_build_tiles(blocks, fits.keys), keys),
        lambda blocks: _scan_multi_block(_build_tiles(blocks, fits.keys), keys),
    )
    pairs = materialize(pairs.drop(*_TILE))
    test_counts = pairs.groupBy(*fits.keys).agg(count("p_value").alias("n_tests"))
    test_counts, metrics = materialize_with_metrics(test_counts, n_fits="count(*)")
    test_counts = broadcast_if_small(test_counts, metrics["n_fits"])
    p_adjusted_expr = (
        "if(p_value IS NULL, NULL, least(1, p_value * n_tests)) AS p_adjusted"
    )
    return skew_join(pairs, test_counts, fits.keys, "left").selectExpr(
        *pairs.columns, p_adjusted_expr
    )


def flag_kept_pairs(
    pairs: DataFrame, selection: DataFrame, keys: list[str]
) -> DataFrame:
    """Add a ``kept`` column that is true if the pair's fit selected both ``v1`` and ``v2``.

    Pairs far outnumber selected variants, so the selections are broadcast when their measured size allows. A small
    selection is joined once as an array that covers both variants of a pair. Larger selections are exploded and
    joined on ``v1`` and ``v2`` separately.
    """
    selected_per_fit = (
        selection.where("selected")
        .groupBy(*keys)
        .agg(collect_set("variant_id").alias("picks"))
    )
    is_small = f"size(picks) <= {MAX_LISTED_PICKS}"
    selected, metrics = materialize_with_metrics(
        selected_per_fit,
        n_listed=f"coalesce(sum(if({is_small}, ceil(size(picks) / {_PICKS_PER_ROW}), 0)), 0)",
        n_single=f"coalesce(sum(if({is_small}, 0, size(picks))), 0)",
    )
    joined = skew_join(
        pairs,
        broadcast_if_small(selected.where(is_small), metrics["n_listed"]),
        keys,
        "left",
    )
    both_selected = "array_contains(picks, v1) AND array_contains(picks, v2)"
    if metrics["n_single"]:
        both_selected += " OR has_v1 AND has_v2"
        for column in ("v1", "v2"):
            exploded = selected.where(f"NOT {is_small}").selectExpr(
                *keys, f"explode(picks) AS {column}", f"true AS has_{column}"
            )
            joined = skew_join(
                joined,
                broadcast_if_small(exploded, metrics["n_single"]),
                [*keys, column],
                "left",
            )
    return joined.selectExpr(*pairs.columns, f"({both_selected}) IS TRUE AS kept")
