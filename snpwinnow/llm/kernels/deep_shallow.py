"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all groups in a batch.

Multikey quicksort orders suffixes by their first few bytes. Suffixes that are still tied tend to share a much longer
prefix, so they are sorted with blind tries, which scan that prefix once per suffix instead of once per comparison.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snpwinnow.llm.kernels.arrays import (
    flag_group_starts,
    lengths_to_offsets,
    concat_ranges,
)

# Quicksort compares KEY_BYTES bytes at a time; blind tries take over at SHALLOW_DEPTH.
KEY_BYTES = 8
SHALLOW_DEPTH = 16

# Quicksort keeps partitioning any group with more suffixes than this.
MAX_TRIE_LEAVES = 24

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class _BlindTries:
    """One binary Patricia trie per group. An internal node stores only the first bit at which its subtrees differ.

    Inserting suffix ``i`` creates leaf ``~i`` and internal node ``i``, whose children are ``links[2 * i]`` and
    ``links[2 * i + 1]``. The first suffix of a group creates no internal node, so its link stores the root.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, group_starts: np.ndarray, depth: int
    ):
        self.data = data
        self.starts = starts
        self.firsts = group_starts
        self.depth = depth
        self.bit = np.zeros(len(starts), np.int64)
        self.links = np.zeros(2 * len(starts), np.int64)
        self.links[2 * group_starts] = ~group_starts
        self.leaf_of = np.arange(len(starts))

    def _side(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _descend(
        self, group_starts: np.ndarray, suffixes: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Follow each suffix's bits to a leaf, or to a node at or past its stop bit; return the link to that node."""
        link = 2 * group_starts
        pending = np.arange(len(group_starts))
        while len(pending):
            node = self.links[link[pending]]
            active = np.flatnonzero((node >= 0) & (self.bit[node] < stop_bits[pending]))
            pending, node = pending[active], node[active]
            link[pending] = 2 * node + self._side(suffixes[pending], self.bit[node])
        return link

    def insert(self, group_starts: np.ndarray, suffixes: np.ndarray) -> None:
        """Insert one suffix into each given trie. Each insert costs one full comparison with the leaf it reaches."""
        leaves = ~self.links[
            self._descend(
                group_starts, suffixes, np.full(len(suffixes), 8 * self.depth)
            )
        ]
        prefixes = sliding_window_view(self.data, self.depth)
        suffix_starts = self.starts[suffixes]
        leaf_starts = self.starts[leaves]
        prefix_length = (prefixes[suffix_starts] != prefixes[leaf_starts]).argmax(
            axis=1
        )
        diff_bits = (
            self.data[suffix_starts + prefix_length]
            ^ self.data[leaf_starts + prefix_length]
        )
        is_new = diff_bits != 0
        self.leaf_of[suffixes[~is_new]] = leaves[~is_new]

        suffixes = suffixes[is_new]
        bits = (8 * prefix_length + _LEADING_ZEROS[diff_bits])[is_new]
        link = self._descend(group_starts[is_new], suffixes, bits)
        side = self._side(suffixes, bits)
        self.bit[suffixes] = bits
        self.links[2 * suffixes + side] = ~suffixes
        self.links[2 * suffixes + 1 - side] = self.links[link]
        self.links[link] = suffixes

    def ranks(self) -> np.ndarray:
        """Return the rank of each suffix's leaf in a left-to-right traversal of all tries."""
        nodes = self.links[2 * self.firsts]
        while (nodes >= 0).any():
            nodes = np.repeat(nodes, 1 + (nodes >= 0))
            internal = np.flatnonzero(nodes >= 0)
            nodes[internal] = self.links[
                2 * nodes[internal] + (np.arange(len(internal)) & 1)
            ]
        leaf_ranks = np.zeros(len(self.starts), np.int64)
        leaf_ranks[~nodes] = np.arange(len(nodes))
        return leaf_ranks[self.leaf_of]


def _blind_sort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    group_starts = lengths_to_offsets(sizes)[:-1]
    tries = _BlindTries(data, starts, group_starts, depth)
    for i in range(1, sizes.max(initial=0)):
        active_groups = group_starts[sizes > i]
        tries.insert(active_groups, active_groups + i)
    ranks = tries.ranks()
    order = np.argsort(ranks, kind="stable")
    return starts[order], ~flag_group_starts(ranks[order])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, within buckets of the given sizes.

    Returns the sorted starts and a mask of the suffixes that match the previous one in all those bytes. Every suffix
    must be at least ``depth`` bytes long, and ``depth`` must be at least :data:`KEY_BYTES`.
    """
    keys = np.ndarray(len(data) - KEY_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )
    sorted_starts = np.empty_like(starts)
    is_tied = np.zeros(len(starts), bool)
    out_offsets, prefix_lengths = lengths_to_offsets(sizes)[:-1], np.zeros(
        len(sizes), np.int64
    )
    deep_groups, rng = [], np.random.default_rng(0)
    while len(sizes):
        key = keys[
            starts + np.repeat(np.minimum(prefix_lengths, depth - KEY_BYTES), sizes)
        ]
        group_starts = lengths_to_offsets(sizes)[:-1]
        pivot = np.repeat(key[group_starts + rng.integers(sizes)], sizes)
        less, equal, greater = key < pivot, key == pivot, key > pivot
        n_less, n_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in (less, equal)
        )
        starts = np.concatenate(
            [starts.compress(mask) for mask in (less, equal, greater)]
        )
        out_offsets = np.concatenate(
            [out_offsets, out_offsets + n_less, out_offsets + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        prefix_lengths = np.concatenate(
            [prefix_lengths, prefix_lengths + KEY_BYTES, prefix_lengths]
        )

        all_equal = (sizes > 1) & (prefix_lengths >= depth)
        is_deep = (
            (sizes > 1)
            & (sizes <= MAX_TRIE_LEAVES)
            & (prefix_lengths >= SHALLOW_DEPTH)
            & ~all_equal
        )
        group_done = (sizes <= 1) | all_equal | is_deep
        suffix_done = np.repeat(group_done, sizes)
        sorted_starts[
            concat_ranges(out_offsets.compress(group_done), sizes.compress(group_done))
        ] = starts.compress(suffix_done)
        is_tied[concat_ranges(out_offsets[all_equal] + 1, sizes[all_equal] - 1)] = True
        deep_groups.append([out_offsets[is_deep], sizes[is_deep]])
        starts = starts.compress(~suffix_done)
        out_offsets, sizes, prefix_lengths = (
            column.compress(~group_done)
            for column in (out_offsets, sizes, prefix_lengths)
        )

    out_offsets, sizes = np.hstack(deep_groups)
    deep_idx = concat_ranges(out_offsets, sizes)
    sorted_starts[deep_idx], is_tied[deep_idx] = _blind_sort(
        data, sorted_starts[deep_idx], sizes, depth
    )
    return sorted_starts, is_tied
