"""Find repeats within each text of a batch, using a word-level suffix array and longest common prefix (LCP) array."""

import numpy as np

from snpwinnow.llm.kernels.arrays import flag_group_starts, parent_indices


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``symbols`` and the LCP length of each sorted suffix with its predecessor.

    The last symbol must be unique. Uses prefix doubling and sorts only the groups that are still tied (Larsson and
    Sadakane, 2007), so typical prose takes two or three short passes.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.zeros(size, np.int32)
    lcp = np.zeros(size, np.int64)
    ranks_by_level: list[np.ndarray] = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[key_order]]
        is_group_start = flag_group_starts(keys[key_order])
        split_points = tied[is_group_start & ~flag_group_starts(rank[suffixes])]
        lcp[split_points] = _common_prefix_length(
            ranks_by_level, suffix_array[split_points - 1], suffix_array[split_points]
        )
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[suffixes + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank)
    return suffix_array, lcp


def _common_prefix_length(
    ranks_by_level: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes.

    Two suffixes have the same rank at level ``k`` if and only if their first ``2 ** k`` symbols match.
    """
    length = np.zeros(len(left), np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        length += (rank[left + length] == rank[right + length]).astype(
            np.int64
        ) << level
    return length


def find_maximal_repeats(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``text, start, length`` for each word span that repeats in its text and is not inside a longer repeat.

    Suffixes with a common prefix form an interval of the suffix array. The depth of the innermost interval containing
    a suffix is the larger of its LCPs with its two neighbours, which is the length of the longest repeat starting
    there. Starts are word indices into the whole batch.
    """
    text_ids = parent_indices(np.diff(offsets))
    # Give each text its own symbol range and sentinel, so that one sort yields the suffix arrays of all texts.
    symbols = np.insert(
        text_ids << 32 | words + 1, offsets[1:], np.arange(len(offsets) - 1) << 32
    )
    suffix_array, lcp = build_suffix_array(symbols)
    max_lcp = np.empty_like(lcp)
    max_lcp[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    lengths = max_lcp[np.arange(len(words)) + text_ids]
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return text_ids[starts], starts, lengths[starts]
