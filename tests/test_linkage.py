"""Tests for linkage disequilibrium (LD) and haplotype blocks, using synthetic data with known results."""

import math
from collections import defaultdict
from itertools import combinations, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from snpwinnow.kernels import blocks as kernel
from snpwinnow.kernels import linkage as ld
from snpwinnow.operators.genotypes import linkage
from snpwinnow.operators.genotypes.blocks import haplotype_blocks
from snpwinnow.operators.genotypes.linkage import PairRules, pair_counts, pairwise_ld
from snpwinnow.queries import genotypes as queries
from snpwinnow.queries.genotypes_sql import PAIR_COUNTS
from tests.support import make_genotypes, make_ped_line, collect_sorted_rows, run_sql

N_SAMPLES = 192


def _make_genotypes(spark, variants: list[tuple[int, int]], n_samples: int = N_SAMPLES):
    """Build genotypes from (position, LD group) pairs. Calls are identical within a group; groups are independent."""

    def make_call(sample: int, ld_group: int) -> str:
        return " ".join(
            "AG"[sample >> (2 * ld_group + haplotype) & 1] for haplotype in range(2)
        )

    map_lines = [
        ("shard", n, "1", f"v{n:03d}", None, pos) for n, (pos, _) in enumerate(variants)
    ]
    ped_lines = [
        make_ped_line(
            "shard",
            sample,
            f"s{sample}",
            " ".join(make_call(sample, ld_group) for _, ld_group in variants),
        )
        for sample in range(n_samples)
    ]
    return make_genotypes(spark, ped_lines, map_lines)


def test_identical_variants_are_in_strong_ld_and_independent_variants_are_recombinant(
    spark,
):
    genotypes = _make_genotypes(spark, [(1, 0), (1, 0), (200_001, 1), (400_002, 1)])
    independent_counts = "12,24,12,24,48,24,12,24,12"
    assert collect_sorted_rows(
        pair_counts(genotypes), "v1", "v2", "distance", "counts", "r2"
    ) == [
        ("v000", "v001", 0, "48,0,0,0,96,0,0,0,48", 1.0),
        ("v000", "v002", 200_000, independent_counts, 0.0),
        ("v001", "v002", 200_000, independent_counts, 0.0),
    ]
    assert [row[-1] for row in collect_sorted_rows(pairwise_ld(genotypes))] == [
        "strong",
        "recombinant",
        "recombinant",
    ]


def test_sample_tiling_limits_tile_size_and_preserves_ld_bounds(
    spark, monkeypatch, tmp_path
):
    variants = [(1, 0), (2, 0), (3, 1), (4, 2)]
    original_joint_counts = linkage.joint_counts
    peak_bytes = []
    expected = collect_sorted_rows(pairwise_ld(_make_genotypes(spark, variants, 1280)))
    monkeypatch.setattr(linkage, "SAMPLES_PER_TILE", 128)
    for n_samples in (128, 1280):

        def joint_counts_spy(carriers: pa.Table, *args):
            (
                tmp_path
                / str(sum(len(bits or b"") for bits in carriers["major"].to_pylist()))
            ).touch()
            return original_joint_counts(carriers, *args)

        monkeypatch.setattr(linkage, "joint_counts", joint_counts_spy)
        actual = collect_sorted_rows(
            pairwise_ld(_make_genotypes(spark, variants, n_samples))
        )
        peak_bytes.append(max(int(path.name) for path in tmp_path.iterdir()))
    assert actual == expected
    assert peak_bytes[0] == peak_bytes[1]


@pytest.mark.parametrize(("n_variants", "sizes"), [(40, [40]), (39, [20, 18])])
def test_block_tolerates_five_percent_recombinant_pairs(spark, n_variants, sizes):
    variants = [(100 + n, int(n == 20)) for n in range(n_variants)]
    assert [
        size
        for _, size in collect_sorted_rows(
            haplotype_blocks(_make_genotypes(spark, variants)), "bp1", "n_variants"
        )
    ] == sizes


def test_tied_spans_are_resolved_left_to_right_across_windows(spark, tight):
    blocks_df = haplotype_blocks(
        _make_genotypes(spark, [(1 + 20 * n, 0) for n in range(63)]),
        PairRules(max_distance=100),
    )
    assert collect_sorted_rows(blocks_df, "bp1", "n_variants") == [
        *((1 + 120 * n, 6) for n in range(10)),
        (1201, 3),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_deferring_spans_does_not_change_blocks(seed):
    rng = Random(seed)
    pos = sorted(rng.choices(range(100), k=40))
    spans = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if b - a < 9 and rng.random() < 0.4
    ]
    expected = []
    for a, b in sorted(
        spans, key=lambda span: (pos[span[0]] - pos[span[1]], span[0], -span[1])
    ):
        expected += [(a, b)] * all(b < first or last < a for first, last in expected)

    variants = pa.table({"variant_id": [f"{n:02d}" for n in range(40)], "pos": pos})
    actual = []
    unresolved = list(range(40))
    while spans:
        longest = [max(group) for _, group in groupby(spans, lambda span: span[0])]
        span_table = kernel._build_result_table(
            "span", variants, *map(list, zip(*longest)), [1] * len(longest)
        )
        variant_table = kernel._build_result_table(
            "variant", variants, unresolved, unresolved
        )
        rows = kernel.settle(
            pa.concat_tables([span_table, variant_table]), 0
        ).to_pylist()
        actual += [
            (int(row["first"]), int(row["last"]))
            for row in rows
            if row["kind"] == "block"
        ]
        unresolved = [int(row["first"]) for row in rows if row["kind"] == "variant"]
        spans = [span for span in spans if set(span) <= set(unresolved)]
    assert sorted(actual) == sorted(expected)


def test_ld_decay_quantiles_are_within_rank_error(spark, data_dir):
    r2_by_bin = defaultdict(list)
    for pair in run_sql(PAIR_COUNTS, data_dir).to_pylist():
        if pair["r2"] is not None:
            r2_by_bin[pair["chrom"], pair["distance"] // 10_000 * 10].append(pair["r2"])
    estimates = collect_sorted_rows(queries.ld_decay_estimate(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*bin_key, len(values)) for bin_key, values in r2_by_bin.items()
    )
    for chrom, from_kb, n, *quantiles in estimates:
        values = sorted(r2_by_bin[chrom, from_kb])
        for probability, estimate in zip((0.5, 0.9), quantiles):
            low = max(1, math.floor((probability - 0.01) * n))
            high = min(n, math.ceil((probability + 0.01) * n))
            assert values[low - 1] - 1e-12 <= estimate <= values[high - 1] + 1e-12


def _random_genotype_counts(
    n_pairs: int, n_samples: int, most_linkage: float
) -> np.ndarray:
    """Simulate joint genotype counts where the second variant copies the first on a random fraction of haplotypes."""
    rng = np.random.default_rng(1)
    shape = (n_pairs, n_samples, 2)
    first, independent = (
        rng.random(shape) < rng.uniform(0.05, 0.95, (n_pairs, 1, 1)) for _ in range(2)
    )
    second = np.where(
        rng.random(shape) < rng.uniform(0, most_linkage, (n_pairs, 1, 1)),
        first,
        independent,
    )
    return (
        np.eye(9, dtype=np.int64)[3 * first.sum(axis=2) + second.sum(axis=2)]
        .sum(axis=1)
        .reshape(-1, 3, 3)
    )


@pytest.mark.parametrize("n_samples", [2, 20, 150, 1000])
def test_pair_classification_matches_confidence_bounds(n_samples):
    counts = _random_genotype_counts(2000, n_samples, most_linkage=1)
    np.testing.assert_array_equal(
        ld.classify_counts(counts), ld.classify_bounds(ld.d_prime_bounds(counts))
    )


def test_most_unlinked_pairs_skip_full_likelihood_computation(monkeypatch):
    variants = pa.table(
        {
            "variant_id": [f"v{n:02d}" for n in range(40)],
            "pos": range(1, 41),
            "chunk": [0] * 40,
        }
    )
    tile = ld.VariantTile(variants, 0, 1000, 100, True, True)
    likelihoods = ld._likelihoods
    sizes = []
    first, last = tile.pair_ends(owned_only=False)
    monkeypatch.setattr(
        ld,
        "_likelihoods",
        lambda *args: sizes.append(len(args[-1])) or likelihoods(*args),
    )
    result = kernel.examine(
        tile,
        ld.VariantPairs(
            first, last, _random_genotype_counts(len(first), N_SAMPLES, most_linkage=0)
        ),
    )
    assert "block" not in result["kind"].to_pylist()
    assert sum(sizes) < len(first) / 4
