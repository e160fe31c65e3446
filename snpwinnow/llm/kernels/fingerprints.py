"""SimHash fingerprints (Charikar, 2002) and near-duplicate search using an inverted index on byte position and value."""

from collections.abc import Iterator

import numpy as np
import xxhash

from snpwinnow.llm.kernels.arrays import (
    flag_group_starts,
    group_sizes,
    parent_indices,
    concat_ranges,
    slice_by_weight,
)
from snpwinnow.llm.kernels.texts import TextBatch, WordBatch

FINGERPRINT_BYTES = 8
HASH_SEED = 42

# Maximum number of postings counted per chunk.
_TALLY_CHUNK_SIZE = 1 << 20

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    """Convert each 64-bit value to a row of eight bytes in little-endian order."""
    return values.astype("<u8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES)


def compute_simhashes(texts: TextBatch, shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half the XXH64 hashes of its lowercased word shingles."""
    words = WordBatch.of(texts.lower()).single_spaced()
    width = np.minimum(words.counts, shingle_size)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    text_idx = parent_indices(n_shingles)
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    spans = zip(
        words.starts[first_word].tolist(),
        words.ends[first_word + width[text_idx] - 1].tolist(),
    )
    raw = words.texts.raw
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(raw[start:end], HASH_SEED) for start, end in spans], np.uint64
    )

    majority_bytes = []
    for byte_column in _to_byte_matrix(hashes).T:
        histogram = np.bincount(
            text_idx << 8 | byte_column, minlength=texts.n_texts << 8
        ).reshape(-1, 256)
        majority_bytes.append(
            np.packbits(2 * (histogram @ _BYTE_TO_BITS) > n_shingles[:, None], axis=1)
        )
    return np.hstack(majority_bytes).view("<i8").ravel()


def _count_cooccurrences(
    list_ids: np.ndarray, rows: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays ``a, b, n``, where rows ``a < b`` co-occur in ``n`` posting lists. Postings must be sorted by row.

    A side 0 row is paired with all later rows in its lists (a self-join). A side 1 row is paired only with side 2
    rows, which come after it.
    """
    order = np.argsort(list_ids, kind="stable")
    posting_rows = rows[order]
    side = sides[rows[order]]
    list_sizes = group_sizes(flag_group_starts(list_ids[order]))
    side_sizes = group_sizes(flag_group_starts(list_ids[order], side))
    list_end = np.repeat(np.cumsum(list_sizes), list_sizes)
    side_end = np.repeat(np.cumsum(side_sizes), side_sizes)
    first_candidate = np.empty_like(order)
    n_candidates = np.empty_like(order)
    first_candidate[order] = np.where(side == 0, np.arange(len(order)) + 1, side_end)
    n_candidates[order] = list_end - first_candidate[order]

    for probe_rows in slice_by_weight(
        np.bincount(rows, n_candidates).astype(np.int64), _TALLY_CHUNK_SIZE
    ):
        chunk = slice(*np.searchsorted(rows, [probe_rows.start, probe_rows.stop]))
        pair_keys = (
            np.repeat(rows[chunk], n_candidates[chunk]) << 32
            | posting_rows[concat_ranges(first_candidate[chunk], n_candidates[chunk])]
        )
        pairs, counts = np.unique(pair_keys, return_counts=True)
        yield pairs >> 32, pairs & 0xFFFFFFFF, counts


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of each ``a, b`` pair in place, so every row points to the smallest row in its component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def cluster_by_hamming_distance(
    fingerprints: np.ndarray,
    tiles: np.ndarray,
    sides: np.ndarray,
    last_key: np.ndarray,
    min_shared: int,
    max_distance: int,
) -> np.ndarray:
    """Return the first row of each fingerprint's connected component within its tile.

    Edges link fingerprints with a Hamming distance of at most ``max_distance``. The bytes after position ``last_key``
    are indexed by position and value, and only pairs that share at least ``min_shared`` posting lists are compared.
    """
    rows, positions = np.nonzero(np.arange(FINGERPRINT_BYTES) > last_key[:, None])
    list_ids = (tiles[rows] * FINGERPRINT_BYTES + positions) << 8 | _to_byte_matrix(
        fingerprints
    )[rows, positions]
    roots = np.arange(len(fingerprints))
    bits = fingerprints.astype(np.uint64)
    for a, b, n_shared in _count_cooccurrences(list_ids, rows, sides):
        a = a[n_shared >= min_shared]
        b = b[n_shared >= min_shared]
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        _union_components(roots, a[is_match], b[is_match])
    return roots
