"""Phrase and proximity search in the positional posting lists of one index segment."""

from collections.abc import Iterator

import numpy as np

from snpwinnow.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_index_at,
    parent_indices,
    concat_ranges,
    slice_by_weight,
)

# Maximum number of candidates (occurrences of each phrase's rarest term) checked per batch.
_CANDIDATE_BATCH_SIZE = 1 << 19


class IndexSegment:
    """A positional inverted index: each term's sorted positions, concatenated, plus each document's start offset."""

    def __init__(
        self,
        positions: np.ndarray,
        frequencies: np.ndarray,
        document_offsets: np.ndarray,
    ):
        self.positions = positions
        self.frequencies = frequencies
        self.document_offsets = document_offsets
        self.list_offsets = lengths_to_offsets(frequencies)
        # Pack all posting lists into one sorted array of (term, position) keys. A lookup that runs outside its term's
        # list returns a value far from any valid position.
        self._postings = np.concatenate(
            [[-1 << 62], parent_indices(frequencies) << 33 | positions, [1 << 62]]
        )

    def _at_or_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._postings[
            np.searchsorted(self._postings, (terms << 33) + positions)
        ] - (terms << 33)

    def search(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield ``phrase, document, start, end`` for in-order matches with at most ``slop`` intervening terms.

        Each row of ``phrases`` is one phrase, and each occurrence of its rarest term gives a candidate start. The other
        posting lists, shifted by their term's offset in the phrase, are intersected with the candidates in order of
        increasing frequency.
        """
        frequency_order = np.argsort(self.frequencies[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in slice_by_weight(
            self.frequencies[rarest_terms], _CANDIDATE_BATCH_SIZE
        ):
            counts = self.frequencies[rarest_terms[batch]]
            phrase_ids = batch.start + parent_indices(counts)
            starts = (
                self.positions[
                    concat_ranges(self.list_offsets[rarest_terms[batch]], counts)
                ]
                - frequency_order[phrase_ids, 0]
            )
            for rank in range(1, phrases.shape[1]):
                offsets = frequency_order[phrase_ids, rank]
                next_positions = self._at_or_after(
                    phrases[phrase_ids, offsets], starts + offsets - slop
                )
                phrase_ids, starts = (
                    column[next_positions <= starts + offsets + slop]
                    for column in (phrase_ids, starts)
                )
            yield self._matches(phrases, phrase_ids, starts, slop)

    def _matches(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the shortest match from each possible start. Gaps can shift a start left by up to ``slop``."""
        candidate_keys = np.unique(
            (phrase_ids[:, None] << 33)
            + np.maximum(starts[:, None] - np.arange(slop + 1), 0)
        )
        phrase_ids, starts = candidate_keys >> 33, candidate_keys & (1 << 33) - 1
        is_first_term = self._at_or_after(phrases[phrase_ids, 0], starts) == starts
        phrase_ids, starts, ends = (
            phrase_ids[is_first_term],
            starts[is_first_term],
            starts[is_first_term] + 1,
        )
        for offset in range(1, phrases.shape[1]):
            ends = self._at_or_after(phrases[phrase_ids, offset], ends) + 1
            phrase_ids, starts, ends = (
                column[ends - starts <= offset + 1 + slop]
                for column in (phrase_ids, starts, ends)
            )
        doc_ids = parent_index_at(self.document_offsets, starts)
        doc_starts = self.document_offsets[doc_ids]
        return np.stack([phrase_ids, doc_ids, starts - doc_starts, ends - doc_starts])[
            :, ends <= self.document_offsets[doc_ids + 1]
        ]
