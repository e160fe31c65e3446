"""Quality filters that reject documents that are too short or too repetitive."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snpwinnow.llm.batches import add_columns
from snpwinnow.llm.documents import SPANS_SCHEMA, text
from snpwinnow.llm.kernels.arrays import (
    merge_spans,
    parent_indices,
    make_span_lists,
    make_struct_array,
    segment_sums,
)
from snpwinnow.llm.kernels.repeats import find_maximal_repeats
from snpwinnow.llm.kernels.texts import TextBatch, WordBatch

# Characters that are common in markup and spam, and rare in prose.
SYMBOL_BYTES = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"n_passage_words long, longest_repeat long, repeated_passages {SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`. Lengths are in words; percentages are of a document's word count.

    Short phrases repeat in normal prose, so their limit is lenient. Repeated passages indicate spam or broken exports.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_passage_percent: int = 30
    max_repeat_words: int = 200


def _count_bytes(texts: TextBatch, target_bytes: bytes) -> np.ndarray:
    mask = np.frombuffer(
        texts.raw.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))


def _count_duplicate_lines(texts: TextBatch, words: WordBatch) -> np.ndarray:
    lines = WordBatch.of(texts, separators=b"\n")
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    distinct_lines = np.unique(
        (parent_indices(lines.counts) << 32 | lines.encode()[0])[has_word]
    )
    return segment_sums(has_word, lines.offsets) - np.bincount(
        distinct_lines >> 32, minlength=texts.n_texts
    )


def _compute_metrics(rules: QualityRules, column: pa.Array) -> pa.StructArray:
    texts = TextBatch.of(column)
    words = WordBatch.of(texts)
    text_indices, starts, lengths = find_maximal_repeats(
        words.encode()[0], words.offsets
    )
    starts = starts - words.offsets[text_indices]

    def compute_coverage(min_length: int) -> tuple[np.ndarray, pa.Array]:
        mask = lengths >= min_length
        rows, span_starts, span_ends = merge_spans(
            text_indices[mask], starts[mask], (starts + lengths)[mask]
        )
        return np.bincount(
            rows, span_ends - span_starts, texts.n_texts
        ), make_span_lists(rows, span_starts, span_ends, texts.n_texts)

    longest_repeat = np.zeros(texts.n_texts, np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)
    n_passage_words, passages = compute_coverage(rules.passage_words)
    continuation_bytes = _count_bytes(texts, bytes(range(0x80, 0xC0)))
    return make_struct_array(
        n_words=words.counts,
        word_chars=segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        n_symbols=_count_bytes(texts, SYMBOL_BYTES),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=compute_coverage(rules.phrase_words)[0],
        n_passage_words=n_passage_words,
        longest_repeat=longest_repeat,
        repeated_passages=passages,
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the rules. Requires no shuffle.

    Words are split on ASCII whitespace and compared without normalization. Maximal repeats, whose occurrences may
    overlap, are found with a suffix array over each text's words. Adds the following columns:

    * ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters in :data:`SYMBOL_BYTES`;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words`` and ``n_passage_words``: words covered by a repeated phrase or passage, respectively;
    * ``longest_repeat``, in words, and ``repeated_passages``, the merged spans as zero-based word offsets;
    * ``base_failed``: the document has too few words, or repeated phrases cover too many of them;
    * ``kept``: it passes the base checks and is within the limits on repeated passages and the longest repeat.

    Each row is evaluated on its own text, regardless of length. Null or empty texts get zero metrics and are not kept.
    """
    with_metrics = add_columns(
        documents, partial(_compute_metrics, rules), [text()], _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    exceeds_passage_limit = (
        100 * col("n_passage_words") > rules.max_passage_percent * n_words
    )
    exceeds_repeat_limit = col("longest_repeat") > rules.max_repeat_words
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_passage_limit | exceeds_repeat_limit),
        }
    )
