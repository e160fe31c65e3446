"""Linkage disequilibrium (LD) between nearby variants in one tile."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pair classification thresholds from Gabriel et al. (2002). Bounds on D' are in percent.
CONFIDENCE_LEVELS = (0.05, 0.95)
STRONG_LOW = 70
STRONG_HIGH = 98
RECOMBINANT_HIGH = 90
MIN_HAPLOTYPE_FREQUENCY = 1e-10

_DOSAGES = np.arange(3)
_D_PRIME_GRID = np.arange(101) / 100

# Stride used to sample the D' grid when prescreening pairs.
_PROBE_SPACING = 12

# Known counts of the haplotypes minor-minor, minor-major, major-minor and major-major (rows) in each of the nine
# genotypes 00, 01, ... 22 (columns). The last row marks the double heterozygote, whose phase is unknown.
_HAPLOTYPES_BY_GENOTYPE = np.array(
    [
        [0, 0, 0, 0, 0, 1, 0, 1, 2],
        [0, 0, 0, 1, 0, 0, 2, 1, 0],
        [0, 1, 2, 0, 0, 1, 0, 0, 0],
        [2, 1, 0, 1, 0, 0, 0, 0, 0],
        [0, 0, 0, 0, 1, 0, 0, 0, 0],
    ]
)

# Pairs are processed in batches of about this many values, to fit in the CPU cache.
_VALUES_PER_SLICE = 1 << 14


class VariantPairs(NamedTuple):
    """Index pairs of a tile's variants, each with a 3 x 3 contingency table of samples by minor allele dosage."""

    first: np.ndarray
    last: np.ndarray
    counts: np.ndarray


class VariantTile(NamedTuple):
    """``variant_id, pos, chunk`` rows in genome order, from one or two chunks of a window.

    The window owns positions ``start`` to ``end - 1``, and overlaps the following ``max_distance`` positions.
    """

    variants: pa.Table
    start: int
    end: int
    max_distance: int
    is_one_chunk: bool
    is_whole_window: bool

    def pair_ends(self, owned_only: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of variants within ``max_distance``; for a two-chunk tile, only cross-chunk pairs."""
        pos, chunk = (self.variants[name].to_numpy() for name in ("pos", "chunk"))
        left_indices = np.arange(
            np.searchsorted(pos, self.end) if owned_only else len(pos)
        )
        n_neighbors = (
            np.searchsorted(pos, pos[left_indices] + self.max_distance, "right")
            - left_indices
            - 1
        )
        first = np.repeat(left_indices, n_neighbors)
        last = (
            first
            + 1
            + np.arange(len(first))
            - np.repeat(np.cumsum(n_neighbors) - n_neighbors, n_neighbors)
        )
        mask = self.is_one_chunk | (chunk[first] != chunk[last])
        return first[mask], last[mask]

    def names(self, pairs: VariantPairs) -> dict[str, pa.ChunkedArray]:
        ids = self.variants["variant_id"]
        return {"v1": ids.take(pairs.first), "v2": ids.take(pairs.last)}


def _make_row_slices(n_rows: int, row_size: int) -> list[slice]:
    step = max(1, _VALUES_PER_SLICE // row_size)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _build_dosage_bitsets(variants: pa.Table) -> np.ndarray:
    """Build dense sample bitsets, indexed by word, minor allele dosage and variant."""
    sparse = pa.chunked_array(
        [*variants["major"].chunks, *variants["minor"].chunks]
    ).fill_null(b"")
    word_ids, bits = (
        np.frombuffer(b"".join(sparse.to_pylist()), np.int64).reshape(-1, 2).T
    )
    unique_word_ids, word_indices = np.unique(word_ids, return_inverse=True)
    bitset_indices = np.repeat(
        np.arange(len(sparse)), pc.binary_length(sparse).to_numpy() // 16
    )
    dense = np.zeros((len(unique_word_ids), len(sparse)), np.uint64)
    np.bitwise_or.at(dense, (word_indices, bitset_indices), bits.astype(np.uint64))
    major, minor = np.hsplit(dense, 2)
    return np.stack([major & ~minor, major & minor, minor & ~major], axis=1)


def joint_counts(carriers: pa.Table, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Compute a 3 x 3 contingency table per row pair from the ``major`` and ``minor`` carrier bitsets.

    Tables from disjoint sets of samples can be summed.
    """
    bitsets = _build_dosage_bitsets(carriers)
    counts = np.empty((len(first), 3, 3), np.int32)
    for batch in _make_row_slices(len(first), len(bitsets)):
        intersection = (
            bitsets[:, :, None, first[batch]] & bitsets[:, None, :, last[batch]]
        )
        counts[batch] = (
            np.bitwise_count(intersection)
            .sum(axis=0, dtype=np.int32)
            .transpose(2, 0, 1)
        )
    return counts


def _compute_moment(counts: np.ndarray, x_power: int, y_power: int) -> np.ndarray:
    """Sum ``x**x_power * y**y_power`` over the samples of each pair, where x and y are the two dosages."""
    return (
        counts.reshape(-1, 9) @ np.outer(_DOSAGES**x_power, _DOSAGES**y_power).ravel()
    )


def r_squared(counts: np.ndarray) -> pa.Array:
    """Return the squared correlation of each pair's dosages; null if either dosage is constant."""
    n = _compute_moment(counts, 0, 0)
    x = _compute_moment(counts, 1, 0)
    y = _compute_moment(counts, 0, 1)
    covariance = (n * _compute_moment(counts, 1, 1) - x * y).astype(float)
    variance_product = (n * _compute_moment(counts, 2, 0) - x * x).astype(float) * (
        n * _compute_moment(counts, 0, 2) - y * y
    )
    return pa.array(
        covariance**2 / np.maximum(variance_product, 1), mask=variance_product == 0
    )


def _compute_haplotype_stats(
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, observed haplotype counts, equilibrium frequencies and signed Dmax of pairs with a defined D'."""
    n = _compute_moment(counts, 0, 0)
    x = _compute_moment(counts, 1, 0)
    y = _compute_moment(counts, 0, 1)
    valid_indices = np.flatnonzero((0 < x) & (x < 2 * n) & (0 < y) & (y < 2 * n))
    p = x[valid_indices] / (2 * n[valid_indices])
    q = y[valid_indices] / (2 * n[valid_indices])
    expected_freqs = np.stack([p * q, p * (1 - q), (1 - p) * q, (1 - p) * (1 - q)])
    is_coupling = (n * _compute_moment(counts, 1, 1) >= x * y)[valid_indices]
    d_max = np.where(
        is_coupling, expected_freqs[1:3].min(axis=0), -expected_freqs[::3].min(axis=0)
    )
    observed = (
        _HAPLOTYPES_BY_GENOTYPE @ counts[valid_indices].reshape(-1, 9).T
    ).astype(float)
    return valid_indices, observed, expected_freqs, d_max


def d_prime_bounds(counts: np.ndarray) -> np.ndarray:
    """Return the lower and upper confidence bounds on D' for each pair; -1 if either variant is monomorphic."""
    valid_indices, observed, expected_freqs, d_max = _compute_haplotype_stats(counts)
    bounds = np.full((2, len(counts)), -1, np.int32)
    for batch in _make_row_slices(len(valid_indices), len(_D_PRIME_GRID)):
        cumulative = _likelihoods(
            observed[:, batch], expected_freqs[:, batch], d_max[batch]
        ).cumsum(axis=1)
        for bound, level in zip(bounds, CONFIDENCE_LEVELS):
            bound[valid_indices[batch]] = (
                cumulative >= level * cumulative[:, -1:]
            ).argmax(axis=1)
    return bounds


def _compute_log_probabilities(expected_freqs: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Return the log probabilities of the four haplotypes and the double heterozygote at each value of ``d``."""
    probs = np.empty((5, *d.shape))
    np.add(expected_freqs[::3], d, out=probs[:4:3])
    np.subtract(expected_freqs[1:3], d, out=probs[1:3])
    np.maximum(probs[:4], MIN_HAPLOTYPE_FREQUENCY, out=probs[:4])
    np.add(probs[0] * probs[3], probs[1] * probs[2], out=probs[4])
    return np.log(probs, out=probs)


def _likelihoods(
    observed: np.ndarray, expected_freqs: np.ndarray, d_max: np.ndarray
) -> np.ndarray:
    """Return the likelihood of each pair's observed haplotypes over the D' grid, normalized by its maximum."""
    log_lik = np.einsum(
        "hp,hpd->pd",
        observed,
        _compute_log_probabilities(
            expected_freqs[..., None], d_max[:, None] * _D_PRIME_GRID
        ),
    )
    return np.exp(log_lik - log_lik.max(axis=1, keepdims=True))


def classify_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the strong-LD pairs and the recombinant pairs. All other pairs are uninformative."""
    low, high = bounds
    return (low >= STRONG_LOW) & (high >= STRONG_HIGH), (0 <= high) & (
        high < RECOMBINANT_HIGH
    )


def _prescreen_recombinant_pairs(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that can be proven recombinant from a few points of the D' grid.

    Each probability is convex in D', so over the upper tail of the grid it is bounded by its larger endpoint value.
    If the resulting bound on the tail's likelihood mass is small enough relative to a few lower points alone, the
    upper confidence bound must be below ``RECOMBINANT_HIGH``.
    """
    valid_indices, observed, expected_freqs, d_max = _compute_haplotype_stats(counts)
    lower_grid = _D_PRIME_GRID[:RECOMBINANT_HIGH:_PROBE_SPACING]
    tail_grid = _D_PRIME_GRID[RECOMBINANT_HIGH:]
    points = np.r_[lower_grid, tail_grid[0], tail_grid[-1]]
    is_recombinant = np.zeros(len(counts), bool)
    for batch in _make_row_slices(len(valid_indices), len(points)):
        log_terms = (
            _compute_log_probabilities(
                expected_freqs[:, None, batch], points[:, None] * d_max[batch]
            )
            * observed[:, None, batch]
        )
        lower_log_lik = log_terms[:, :-2].sum(axis=0)
        tail_log_bound = log_terms[:, -2:].max(axis=1).sum(axis=0)
        max_log_lik = np.maximum(lower_log_lik.max(axis=0), tail_log_bound)
        max_tail_mass = (1 - CONFIDENCE_LEVELS[1]) * np.exp(
            lower_log_lik - max_log_lik
        ).sum(axis=0)
        is_recombinant[valid_indices[batch]] = (
            len(tail_grid) * np.exp(tail_log_bound - max_log_lik) <= max_tail_mass
        )
    return is_recombinant


def classify_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classify pairs as :func:`classify_bounds` does, running :func:`d_prime_bounds` only if the prescreen is inconclusive."""
    is_strong = np.zeros(len(counts), bool)
    is_recombinant = _prescreen_recombinant_pairs(counts)
    undecided = np.flatnonzero(~is_recombinant)
    is_strong[undecided], is_recombinant[undecided] = classify_bounds(
        d_prime_bounds(counts[undecided])
    )
    return is_strong, is_recombinant
