"""Deduplicate repeated phrases in a corpus with Aho-Corasick automata, keeping the first occurrence.

A single automaton of all repeated phrases would grow with the corpus, and running its shards sequentially would make
the number of passes grow instead. Phrases are therefore sharded by anchor, and each document segment is streamed
through the only shard that can contain its phrases.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snpwinnow.llm.batches import add_columns
from snpwinnow.llm.documents import SPANS_SCHEMA, join_results, text
from snpwinnow.llm.kernels.anchors import collapse_periodic_runs
from snpwinnow.llm.kernels.arrays import (
    merge_span_lists,
    parent_indices,
    concat_ranges,
    make_span_lists,
    make_struct_array,
)
from snpwinnow.llm.kernels.texts import TextBatch, WordBatch
from snpwinnow.llm.stretches import WindowComparison, TextSegments, find_repeated_spans

# Each word is encoded as one character for the automaton, using the roughly one million code points starting here.
# That covers a shard's vocabulary as long as phrases do not exceed MAX_PHRASE_WORDS.
_FIRST_CODE_POINT = 0x10000
MAX_PHRASE_WORDS = 256


def _encode_words_as_chars(words: WordBatch) -> str:
    """Encode each word as one character, ending each text with a newline so that no phrase spans two texts."""
    code_points = np.insert(
        words.encode()[0] + _FIRST_CODE_POINT, words.offsets[1:], ord("\n")
    )
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _find_occurrences(
    phrases: list[str], encoded_text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last character's position and the phrase index of every match, from left to right."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, phrase in enumerate(phrases):
        automaton.add_word(phrase, phrase_id)
    automaton.make_automaton()
    matches = np.fromiter(
        chain.from_iterable(automaton.iter(encoded_text) if phrases else ()), np.int64
    )
    return matches[::2], matches[1::2]


@dataclass(frozen=True)
class _PhraseMatcher:
    window: int
    keeps_first = True

    def cut(self, texts: TextBatch) -> TextSegments:
        words = WordBatch.of(texts)
        word_ids, vocabulary = words.encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        runs, periodic_repeats = collapse_periodic_runs(
            word_ids,
            hashes[word_ids],
            words.offsets,
            self.window,
            gram=max(1, self.window // 3),
        )
        start = runs.start - words.offsets[runs.text]
        return TextSegments(
            runs.text,
            runs.anchor,
            start,
            words.starts[runs.start],
            words.ends[runs.end - 1],
            periodic_repeats,
        )

    def compare(
        self, segments: TextBatch, bucket_sizes: np.ndarray
    ) -> WindowComparison:
        words = WordBatch.of(segments)
        encoded_text = _encode_words_as_chars(words)
        n_windows = words.counts - self.window + 1
        segment_ids = parent_indices(n_windows)
        word_starts = concat_ranges(words.offsets[:-1], n_windows)
        char_starts = word_starts + segment_ids

        counts = Counter(
            encoded_text[start : start + self.window] for start in char_starts.tolist()
        )
        match_ends, phrase_ids = _find_occurrences(
            [phrase for phrase, count in counts.items() if count > 1], encoded_text
        )
        matched_windows = np.searchsorted(char_starts, match_ends - self.window + 1)
        _, first_occurrences = np.unique(
            parent_indices(bucket_sizes)[segment_ids[matched_windows]] << 32
            | phrase_ids,
            return_index=True,
        )
        is_duplicate = np.zeros(len(word_starts), bool)
        is_duplicate[np.delete(matched_windows, first_occurrences)] = True

        def get_window_bytes(windows: np.ndarray) -> list[bytes]:
            starts = words.starts[word_starts[windows]]
            ends = words.ends[word_starts[windows] + self.window - 1]
            return [
                b" ".join(segments.raw[start:end].split())
                for start, end in zip(starts.tolist(), ends.tolist())
            ]

        return WindowComparison(
            n_windows, is_duplicate, ~is_duplicate, get_window_bytes
        )


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.StructArray:
    texts = TextBatch.of(column)
    words = WordBatch.of(texts)
    rows, starts, ends = merge_span_lists(spans)
    start_word = words.offsets[rows] + starts
    end_word = words.offsets[rows] + ends
    # Remove each span with its trailing whitespace, or with its leading whitespace if it ends the text.
    at_end = end_word == words.offsets[rows + 1]
    leading_space_start = np.where(
        starts == 0, texts.offsets[rows], words.ends[start_word - 1]
    )
    start_byte = np.where(at_end, leading_space_start, words.starts[start_word])
    end_byte = np.where(
        at_end, texts.offsets[rows + 1], words.starts.take(end_word, mode="clip")
    )
    return make_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(rows, ends - starts, texts.n_texts),
        kept_text=texts.without(rows, start_byte, end_byte)
        .to_arrow()
        .view(pa.large_string()),
        removed_spans=make_span_lists(rows, starts, ends, texts.n_texts),
    )


def remove_repeated_phrases(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a phrase of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``, then
    by start position. Duplicates are detected in the original input, not in the remaining text. Adds these columns:

    * ``n_words`` and ``n_removed``;
    * ``removed_spans``: the maximal removed spans, as 0-based word offsets;
    * ``kept_text``: the remaining text with its original whitespace, so a document without duplicates is unchanged.

    A null text has no words and yields an empty string. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, not as duplicates of each other.
    """
    if not 1 <= min_words <= MAX_PHRASE_WORDS:
        raise ValueError(f"min_words must be from 1 to {MAX_PHRASE_WORDS}")
    joined, result_col = join_results(
        documents, find_repeated_spans(documents, _PhraseMatcher(min_words))
    )
    schema = (
        f"n_words long, n_removed long, kept_text string, removed_spans {SPANS_SCHEMA}"
    )
    return add_columns(
        joined, _remove_word_spans, [text(), col(result_col)["spans"]], schema
    ).drop(result_col)
