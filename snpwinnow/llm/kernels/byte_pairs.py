"""Speculative byte-pair encoding (BPE).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens is the BPE encoding of
that pair's bytes (Berglund and van der Merwe, 2023). A cheap candidate tokenization can therefore be validated pair by
pair, and only the words that fail validation need the full merge algorithm.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from snpwinnow.llm.kernels.arrays import (
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from snpwinnow.llm.kernels.texts import TextBatch

# Sentinel rank for a pair that has no merge rule.
_NO_MERGE_RANK = (1 << 31) - 1

# Vectorized merging is quadratic in word length, so longer words are merged individually using a heap.
_SHORT_WORD_LENGTH = 64


def _make_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an integer key. The odd multiplier keeps keys unique and spreads them across hash buckets."""
    return (left.astype(np.int64) << 32 | right) * 0x1E3779B97F4A7C15


class BytePairEncoder:
    """BPE encoder built from tokens indexed by ID and ``left, right, merged`` merge rules in rank order."""

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self.byte_tokens = [tokens.index(bytes([byte])) for byte in range(256)]
        self.merges = {
            left << 32 | right: (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }
        self.lefts, self.rights, self.made = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self.pairs = pd.Index(_make_pair_keys(self.lefts, self.rights))
        ranks = np.arange(len(merges))
        self.made_at = np.full(len(tokens), -1)
        self.made_at[self.made] = ranks
        max_part_ranks = np.maximum(self.made_at[self.lefts], self.made_at[self.rights])
        if (self.made_at[self.made] != ranks).any() or (max_part_ranks >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, which comes after the merges that make its parts"
            )

        # A token that is not the BPE encoding of its own bytes can never occur, so leave it out of the trie.
        reachable = set(self.byte_tokens)
        for (left, right, token), is_compatible in zip(
            merges, self.compatible(self.lefts, self.rights, ranks)
        ):
            if is_compatible and left in reachable and right in reachable:
                reachable.add(token)
        self._build_trie({tokens[token]: token for token in reachable})

    def _build_trie(self, token_ids: dict[bytes, int]) -> None:
        """Build the token trie. ``edges[i]`` packs node ``i``'s parent and last byte; nodes 0-255 are single bytes."""
        prefixes = sorted(
            {token[:end] for token in token_ids for end in range(1, len(token) + 1)},
            key=lambda p: (len(p), p),
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self.edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self.token_at = np.array([token_ids.get(prefix, -1) for prefix in prefixes])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. The bitmask maps the -1 of a missing pair to ``_NO_MERGE_RANK``."""
        return self.pairs.get_indexer(_make_pair_keys(left, right)) & _NO_MERGE_RANK

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` would cross the boundary between two adjacent tokens.

        The merges that produced the two tokens are undone in reverse order. After each step, the pair at the boundary
        must not have a merge that precedes the one just undone. For equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            )
            pending = pending[active]
            undo_left = left_rank[active] > right_rank[active]
            undone_rank = np.maximum(left_rank, right_rank)[active]
            left = np.where(undo_left, self.rights[undone_rank], left[active])
            right = np.where(undo_left, right[active], self.lefts[undone_rank])
            rank_limit = undone_rank + ~undo_left
        return is_compatible

    def propose(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match; return the tokens and the word index of each token."""
        data = words.data
        word_idx = parent_indices(words.lengths)
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        remaining_bytes = words.offsets[1:][word_idx] - starts
        longest_match = self.token_at[nodes]
        next_start = np.append(starts + 1, len(data))
        length = 1
        while len(starts):
            nodes = self.edges.get_indexer(
                nodes << 8 | data.take(starts + length, mode="clip")
            )
            length += 1
            active = np.flatnonzero((nodes >= 0) & (remaining_bytes[starts] >= length))
            starts, nodes = starts[active], nodes[active]
            matched = np.flatnonzero(self.token_at[nodes] >= 0)
            longest_match[starts[matched]], next_start[starts[matched]] = (
                self.token_at[nodes[matched]],
                starts[matched] + length,
            )

        # Pointer jumping finds all token starts in a logarithmic number of steps, even for very long words.
        is_token_start = np.zeros(len(data) + 1, bool)
        is_token_start[words.offsets] = True
        while not is_token_start[reached := next_start.compress(is_token_start)].all():
            is_token_start[reached], next_start = True, next_start[next_start]
        return longest_match.compress(is_token_start[:-1]), word_idx.compress(
            is_token_start[:-1]
        )

    def merge(self, word: bytes) -> list[int]:
        """Apply the merge rules to one word, lowest rank first, breaking ties by the leftmost position."""
        merges, size = self.merges, len(word)
        tokens = [self.byte_tokens[byte] for byte in word] + [-1]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (candidate, pos)
            for pos in range(size - 1)
            if (candidate := merges.get(tokens[pos] << 32 | tokens[pos + 1]))
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merges.get(tokens[pos] << 32 | tokens[right]) is not merge:
                continue
            tokens[pos], tokens[right] = merge[1], -1
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if candidate := merges.get(tokens[left] << 32 | tokens[pos]):
                heapq.heappush(heap, (candidate, left))
            if candidate := merges.get(tokens[pos] << 32 | tokens[right]):
                heapq.heappush(heap, (candidate, pos))
        return [token for token in tokens if token >= 0]

    def merge_all(self, words: TextBatch) -> pa.ListArray:
        """Vectorized :meth:`merge` for a batch of words. Each iteration applies one merge to every unfinished word."""
        tokens = np.array(self.byte_tokens)[words.data]
        lengths = words.lengths
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        ranks[words.offsets[1:] - 1] = _NO_MERGE_RANK
        result = tokens.astype(np.int32)
        result_idx = np.arange(len(tokens))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE_RANK
            pos, starts, ends = (
                column.compress(has_merge)
                for column in (best & 0xFFFFFFFF, offsets[:-1], offsets[1:])
            )
            merged = result[result_idx[pos]] = self.made[ranks[pos]]
            result[result_idx[pos + 1]] = -1
            has_left = np.flatnonzero(pos > starts)
            has_right = np.flatnonzero(pos + 2 < ends)
            ranks[pos] = _NO_MERGE_RANK
            ranks[pos[has_left] - 1] = self._ranks(
                result[result_idx[pos[has_left] - 1]], merged[has_left]
            )
            ranks[pos[has_right]] = self._ranks(
                merged[has_right], result[result_idx[pos[has_right] + 2]]
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pos + 1] = False
            ranks = ranks.compress(keep_mask)
            result_idx = result_idx.compress(keep_mask)
            lengths = lengths.compress(has_merge) - 1
        return make_list_array(
            result.compress(result >= 0), segment_sums(result >= 0, words.offsets)
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by greedy longest match, falling back to merging if any adjacent pair is incompatible."""
        batch = TextBatch.of(words)
        tokens, word_idx = self.propose(batch)
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        pair_codes, pairs = pd.factorize(
            tokens[pair_starts] << 32 | tokens[pair_starts + 1]
        )
        is_compatible = self.compatible(
            pairs >> 32, pairs & 0xFFFFFFFF, np.full(len(pairs), _NO_MERGE_RANK)
        )
        failed = np.flatnonzero(
            np.bincount(word_idx[pair_starts[~is_compatible[pair_codes]]])
        )

        short_idx = failed[batch.lengths[failed] <= _SHORT_WORD_LENGTH]
        long_idx = failed[batch.lengths[failed] > _SHORT_WORD_LENGTH]
        encodings = [
            make_list_array(
                tokens.astype(np.int32), np.bincount(word_idx, minlength=len(words))
            ),
            self.merge_all(TextBatch.of(words.take(short_idx))),
            pa.array(
                map(self.merge, batch.to_arrow().take(long_idx).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        encoding_idx = np.arange(len(words))
        encoding_idx[np.append(short_idx, long_idx)] = len(words) + np.arange(
            len(failed)
        )
        return pa.concat_arrays(encodings).take(encoding_idx)
