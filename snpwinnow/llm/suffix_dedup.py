"""Remove every occurrence of long byte strings that repeat anywhere in a corpus (Lee et al., 2022).

The full suffix array is never built. Suffixes are bucketed by the anchor of their leading bytes, Spark distributes
the buckets, and each is ordered by deep-shallow sorting. Duplicates are then adjacent within their bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snpwinnow.llm.batches import add_columns
from snpwinnow.llm.documents import SPANS_SCHEMA, join_results, text
from snpwinnow.llm.kernels.anchors import collapse_periodic_runs
from snpwinnow.llm.kernels.arrays import (
    merge_span_lists,
    concat_ranges,
    make_span_lists,
    make_struct_array,
)
from snpwinnow.llm.kernels.deep_shallow import KEY_BYTES, sort_suffixes
from snpwinnow.llm.kernels.texts import TextBatch
from snpwinnow.llm.stretches import WindowComparison, TextSegments, find_repeated_spans


@dataclass(frozen=True)
class _SuffixSorter:
    window: int
    keeps_first = False

    def cut(self, texts: TextBatch) -> TextSegments:
        runs, periodic_repeats = collapse_periodic_runs(
            texts.data, texts.data, texts.offsets, self.window, gram=self.window // 3
        )
        return TextSegments(
            runs.text,
            runs.anchor,
            runs.start - texts.offsets[runs.text],
            runs.start,
            runs.end,
            periodic_repeats,
        )

    def compare(
        self, segments: TextBatch, bucket_sizes: np.ndarray
    ) -> WindowComparison:
        n_windows = segments.lengths - self.window + 1
        suffixes = concat_ranges(segments.offsets[:-1], n_windows)
        suffixes_per_bucket = np.add.reduceat(
            n_windows, np.cumsum(bucket_sizes) - bucket_sizes
        )
        sorted_suffixes, is_tied = sort_suffixes(
            segments.data, suffixes, suffixes_per_bucket, self.window
        )
        equals_previous, equals_next = np.zeros((2, len(segments.raw)), bool)
        equals_previous[sorted_suffixes], equals_next[sorted_suffixes[:-1]] = (
            is_tied,
            is_tied[1:],
        )

        def get_window_bytes(windows: np.ndarray) -> list[bytes]:
            return [
                segments.raw[start : start + self.window]
                for start in suffixes[windows].tolist()
            ]

        return WindowComparison(
            n_windows,
            (equals_previous | equals_next)[suffixes],
            ~equals_previous[suffixes],
            get_window_bytes,
        )


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.StructArray:
    texts = TextBatch.of(column)
    rows, starts, ends = merge_span_lists(spans)
    remaining = texts.without(
        rows, texts.offsets[rows] + starts, texts.offsets[rows] + ends
    )
    return make_struct_array(
        kept_bytes=remaining.to_arrow(),
        removed_spans=make_span_lists(rows, starts, ends, texts.n_texts),
    )


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere in the corpus.

    Occurrences may be in the same document and may overlap. All are removed, including the first. Substrings never
    span documents, and duplicates are detected in the original input, not in the remaining text. Adds two columns:

    * ``removed_spans``: the maximal removed spans, as 0-based byte offsets;
    * ``kept_bytes``: the remaining bytes, concatenated. The column is binary because a span may end mid-character.

    Nothing is removed from null or short texts. Rows with the same id and text count as one document, not as
    duplicates of each other.
    """
    if min_bytes < KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {KEY_BYTES}")
    joined, result_col = join_results(
        documents, find_repeated_spans(documents, _SuffixSorter(min_bytes))
    )
    schema = f"kept_bytes binary, removed_spans {SPANS_SCHEMA}"
    return add_columns(
        joined, _remove_byte_spans, [text(), col(result_col)["spans"]], schema
    ).drop(result_col)
