"""Compute linkage disequilibrium (LD) between nearby common variants.

Each variant is encoded as two sample bitsets and assigned to its chromosome *window*, and also to the previous window
if it is within pairing distance. A window with too many variants for one task is hash-partitioned into *chunks*, and
each pair of chunks forms a separate *tile*. This bounds task size regardless of variant density, and variant pairs
are never the input to a join.

Task size is also independent of the sample count. A large cohort is split into parts, and the joint genotypes of a
tile's pairs are counted separately for each part. Only these 3 x 3 contingency tables are summed, and the tile is
then evaluated without its bitsets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snpwinnow.kernels.design import Row
from snpwinnow.kernels.linkage import (
    VariantPairs,
    VariantTile,
    classify_bounds,
    d_prime_bounds,
    joint_counts,
    r_squared,
)
from snpwinnow.operators.blockwise import flat_map_blocks, reduce_blocks, summary_of
from snpwinnow.operators.genotypes.calls import VARIANT_KEY, allele_carriers
from snpwinnow.operators.genotypes.dataset import Genotypes
from snpwinnow.partitioning import skew_join, repartition_for_compute
from snpwinnow.scratch import materialize

VARIANTS_PER_CHUNK = 1024
SAMPLES_PER_TILE = 1 << 15

# Window length as a multiple of the maximum pair distance; large enough that few variants belong to two windows.
REACHES_PER_WINDOW = 12

LD_CLASSES = ("uninformative", "strong", "recombinant")

_TILE_KEY = ["chrom", "window", "n_chunks", "left", "right"]
_COUNT_COLUMNS = [f"n{first}{second}" for first in range(3) for second in range(3)]


@dataclass(frozen=True)
class PairRules:
    """Criteria for pairing variants: minor allele frequency of at least ``min_maf``, at most ``max_distance`` apart."""

    max_distance: int = 200_000
    min_maf: float = 0.05

    @property
    def window_length(self) -> int:
        return REACHES_PER_WINDOW * max(self.max_distance, 1)


def _common_variants(
    alleles: DataFrame, value_col: str, genotypes: Genotypes, min_maf: float
) -> DataFrame:
    """Return biallelic variants with a known position and a minor allele frequency of at least ``min_maf``.

    The ``major`` and ``minor`` columns hold the ``value_col`` of the corresponding allele.
    """
    biallelic = (
        alleles.groupBy(*VARIANT_KEY)
        .agg(
            expr("count(*) AS n_alleles"),
            expr("min(copies) / sum(copies) AS maf"),
            expr(f"max_by({value_col}, struct(copies, allele)) AS major"),
            expr(f"min_by({value_col}, struct(copies, allele)) AS minor"),
        )
        .filter(f"n_alleles = 2 AND maf >= {min_maf}D")
    )
    placed_variants = genotypes.variants.filter("pos > 0").hint("shuffle_hash")
    return biallelic.join(placed_variants, VARIANT_KEY).drop("n_alleles", "maf")


def _assign_windows(variants: DataFrame, rules: PairRules) -> DataFrame:
    first_window_expr = (
        f"greatest(pos - {rules.max_distance}, 0) div {rules.window_length}"
    )
    return variants.selectExpr(
        "*",
        f"explode(sequence({first_window_expr}, pos div {rules.window_length})) AS window",
    )


def _find_dense_windows(map_lines: DataFrame, rules: PairRules) -> DataFrame:
    """Return ``chrom, window, n_chunks`` for windows whose estimated variant count exceeds one chunk."""
    return (
        _assign_windows(map_lines.filter("pos > 0"), rules)
        .groupBy("chrom", "window")
        .agg(
            expr(
                f"int(ceil(approx_count_distinct(variant_id, 0.1) / {VARIANTS_PER_CHUNK})) AS n_chunks"
            )
        )
        .filter("n_chunks > 1")
    )


def _assign_tiles(
    variants: DataFrame, genotypes: Genotypes, rules: PairRules
) -> DataFrame:
    """Explode each variant into one row per tile it belongs to, and add its ``chunk``."""
    return (
        _assign_windows(variants, rules)
        .join(
            _find_dense_windows(genotypes.map_lines, rules), ["chrom", "window"], "left"
        )
        .fillna({"n_chunks": 1})
        .selectExpr(
            "*",
            "pmod(hash(variant_id), n_chunks) AS chunk",
            "explode(sequence(0, n_chunks - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(chunk, partner) AS left",
            "greatest(chunk, partner) AS right",
        )
    )


def _tiles_by_cohort_part(
    carriers: DataFrame, genotypes: Genotypes, rules: PairRules
) -> tuple[DataFrame, DataFrame]:
    """Return each tile's variant list (``roster``) and its bitsets for each cohort part (``sets``)."""
    carriers = materialize(carriers)
    allele_totals = carriers.groupBy(*VARIANT_KEY, "allele").agg(
        F.sum("copies").alias("copies")
    )
    tile_assignments = materialize(
        _assign_tiles(
            _common_variants(allele_totals, "allele", genotypes, rules.min_maf),
            genotypes,
            rules,
        )
    )
    variant_lists = tile_assignments.groupBy(*_TILE_KEY).agg(
        expr("collect_list(struct(variant_id, pos, chunk)) AS roster")
    )
    bitsets = (
        repartition_for_compute(
            skew_join(carriers, tile_assignments, VARIANT_KEY),
            *_TILE_KEY,
            "cohort_part",
        )
        .groupBy(*_TILE_KEY, "cohort_part", "variant_id")
        .agg(
            *(
                expr(f"max(if(allele = {name}, carriers, NULL)) AS {name}")
                for name in ("major", "minor")
            )
        )
        .groupBy(*_TILE_KEY, "cohort_part")
        .agg(expr("collect_list(struct(variant_id, major, minor)) AS sets"))
    )
    return variant_lists, bitsets


def map_tiles(
    genotypes: Genotypes,
    rules: PairRules,
    tile_fn: Callable[[VariantTile, VariantPairs], pa.Table],
    schema: str,
    owned_only: bool = True,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile and its variant pairs, returning ``chrom, window`` and its output columns.

    If ``owned_only`` is true, only pairs that start in the tile's own window are included; otherwise all its pairs are.
    """
    window_length = rules.window_length
    max_distance = rules.max_distance

    def build_tile(key: Row, variants: pa.Table) -> VariantTile:
        window, n_chunks, left, right = (key[name].as_py() for name in _TILE_KEY[1:])
        sorted_variants = variants.sort_by(
            [("pos", "ascending"), ("variant_id", "ascending")]
        )
        return VariantTile(
            sorted_variants,
            window * window_length,
            (window + 1) * window_length,
            max_distance,
            left == right,
            n_chunks == 1,
        )

    def count_and_evaluate_tile(key: tuple, variants: pa.Table) -> pa.Table:
        tile = build_tile(dict(zip(_TILE_KEY, key)), variants)
        pair_indices = tile.pair_ends(owned_only)
        return prepend_window_key(
            key,
            tile_fn(
                tile,
                VariantPairs(
                    *pair_indices,
                    joint_counts(tile.variants, *pair_indices).astype(np.int64),
                ),
            ),
        )

    def compute_partial_counts(row: Row) -> np.ndarray:
        tile_variants, part_bitsets = (
            pa.Table.from_struct_array(row[name].values) for name in ("roster", "sets")
        )
        tile = build_tile(row, tile_variants)
        aligned_bitsets = part_bitsets.take(
            pc.index_in(tile.variants["variant_id"], part_bitsets["variant_id"])
        )
        return joint_counts(aligned_bitsets, *tile.pair_ends(owned_only))

    def evaluate_merged_counts(row: Row) -> Iterator[dict]:
        tile = build_tile(row, pa.Table.from_struct_array(row["roster"].values))
        result = tile_fn(
            tile,
            VariantPairs(*tile.pair_ends(owned_only), summary_of(row).astype(np.int64)),
        )
        return (
            dict(zip(batch.column_names, batch.columns))
            for batch in result.to_batches()
        )

    carriers, n_parts = allele_carriers(
        genotypes.lines, genotypes.ped_lines, SAMPLES_PER_TILE
    )
    if n_parts <= 1:
        common_variants = _common_variants(
            carriers, "carriers", genotypes, rules.min_maf
        ).drop(*VARIANT_KEY)
        tiles = repartition_for_compute(
            _assign_tiles(common_variants, genotypes, rules), *_TILE_KEY
        ).groupBy(*_TILE_KEY)
        return tiles.applyInArrow(
            count_and_evaluate_tile, f"chrom string, window bigint, {schema}"
        )

    variant_lists, bitsets = _tiles_by_cohort_part(carriers, genotypes, rules)
    join_keys = [*_TILE_KEY, "cohort_part"]
    replicated_lists = repartition_for_compute(
        variant_lists.selectExpr(
            "*", f"explode(sequence(0L, {n_parts - 1})) AS cohort_part"
        ),
        *join_keys,
    )
    counts = reduce_blocks(
        bitsets.join(replicated_lists.hint("merge"), join_keys),
        _TILE_KEY,
        compute_partial_counts,
    )
    return flat_map_blocks(
        counts.join(variant_lists.hint("merge"), _TILE_KEY),
        ["chrom", "window"],
        evaluate_merged_counts,
        schema,
    )


def prepend_window_key(key: tuple, table: pa.Table) -> pa.Table:
    """Prepend ``chrom`` and ``window`` columns, taken from the first two values of the grouping key."""
    chrom, window = (pa.repeat(value, len(table)) for value in key[:2])
    return table.add_column(0, "chrom", chrom).add_column(1, "window", window)


def pair_counts(genotypes: Genotypes, rules: PairRules = PairRules()) -> DataFrame:
    """Return ``v1, v2, chrom, distance, n, counts, r2`` for nearby pairs of common variants.

    ``counts`` lists the sample counts for dosage pairs 00, 01, ... 22, and ``r2`` is the squared dosage correlation.
    """

    def compute_pair_stats(tile: VariantTile, pairs: VariantPairs) -> pa.Table:
        pos = tile.variants["pos"].to_numpy()
        cell_counts = dict(zip(_COUNT_COLUMNS, pairs.counts.reshape(-1, 9).T.copy()))
        distance = pos[pairs.last] - pos[pairs.first]
        return pa.table(
            {
                **tile.names(pairs),
                "distance": distance,
                "r2": r_squared(pairs.counts),
                **cell_counts,
            }
        )

    schema = "v1 string, v2 string, distance bigint, r2 double, " + ", ".join(
        f"{name} bigint" for name in _COUNT_COLUMNS
    )
    total_expr = " + ".join(_COUNT_COLUMNS)
    counts_expr = f"concat_ws(',', {', '.join(_COUNT_COLUMNS)})"
    pairs = map_tiles(genotypes, rules, compute_pair_stats, schema)
    return pairs.selectExpr(
        "v1",
        "v2",
        "chrom",
        "distance",
        f"{total_expr} AS n",
        f"{counts_expr} AS counts",
        "r2",
    )


def pairwise_ld(genotypes: Genotypes, rules: PairRules = PairRules()) -> DataFrame:
    """Return ``v1, v2, ci_low, ci_high, ld_class`` for pairs where D' is defined, with confidence bounds in percent."""

    def classify_pairs(tile: VariantTile, pairs: VariantPairs) -> pa.Table:
        low, high = bounds = d_prime_bounds(pairs.counts)
        is_strong, is_recombinant = classify_bounds(bounds)
        ld_class = pa.array(LD_CLASSES).take(is_strong + 2 * is_recombinant)
        return pa.table(
            {**tile.names(pairs), "ci_low": low, "ci_high": high, "ld_class": ld_class}
        ).filter(low >= 0)

    schema = "v1 string, v2 string, ci_low int, ci_high int, ld_class string"
    return map_tiles(genotypes, rules, classify_pairs, schema).drop("chrom", "window")


def ld_decay(
    pairs: DataFrame, bin_size_kb: int = 10, relative_error: float = 0.002
) -> DataFrame:
    """Return ``chrom, from_kb, n_pairs, r2_p50, r2_p90``: approximate ``r2`` quantiles per distance bin."""
    return (
        pairs.filter("r2 IS NOT NULL")
        .groupBy(
            "chrom",
            expr(f"int(distance div {1000 * bin_size_kb} * {bin_size_kb}) AS from_kb"),
        )
        .agg(
            expr("count(*) AS n_pairs"),
            expr(
                f"percentile_approx(r2, array(0.5D, 0.9D), {int(1 / relative_error)}) AS quantiles"
            ),
        )
        .selectExpr(
            "chrom",
            "from_kb",
            "n_pairs",
            "quantiles[0] AS r2_p50",
            "quantiles[1] AS r2_p90",
        )
    )
