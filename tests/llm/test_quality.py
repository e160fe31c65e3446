import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from snpwinnow.llm import queries
from snpwinnow.llm.kernels.repeats import build_suffix_array
from snpwinnow.llm.quality import evaluate_quality
from tests.llm import plain
from tests.llm.corpus import prose, count_rows, table

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept n_passage_words longest_repeat"


def compute_reference_metrics(text: str | None) -> tuple:
    words = plain.split_words(text)
    lines = [line for line in (text or "").split("\n") if plain.split_words(line)]
    n_repeat_words, n_passage_words = (
        len(plain.find_repeated_positions(words, width)) for width in (3, 10)
    )
    longest_repeat = next(
        width
        for width in range(len(words) + 1)
        if not plain.find_repeated_positions(words, width + 1)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    passed = (
        not base_failed
        and 100 * n_passage_words <= 30 * len(words)
        and longest_repeat <= 200
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeat_words, base_failed, passed, n_passage_words, longest_repeat


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_reference(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    adjacent_pairs = zip(suffix_array, suffix_array[1:])
    assert lcp.tolist() == [
        0,
        *(
            len(os.path.commonprefix([symbols[a:], symbols[b:]]))
            for a, b in adjacent_pairs
        ),
    ]


def test_metrics_match_reference_on_edge_cases(odd_table, odd_rows):
    expected = Counter(
        (
            doc_id,
            *compute_reference_metrics(text),
            plain.contiguous_spans(
                plain.find_repeated_positions(plain.split_words(text), 10)
            ),
        )
        for doc_id, text in odd_rows
    )
    assert (
        count_rows(
            evaluate_quality(odd_table),
            "doc_id",
            *METRIC_COLUMNS.split(),
            "repeated_passages",
        )
        == expected
    )


def test_each_repetition_threshold_rejects_independently(spark):
    high_repeat_ratio = f"{prose(1, 20)} {prose(2, 60)} {prose(1, 20)}"
    long_repeat = f"{prose(3, 201)} {prose(4, 3000)} {prose(3, 201)}"
    clean = f"{prose(5, 12)} {prose(6, 200)} {prose(5, 12)}"
    quality_df = evaluate_quality(
        table(spark, enumerate([high_repeat_ratio, long_repeat, clean]))
    )
    actual = sorted(count_rows(quality_df, "doc_id", "base_failed", "kept"))
    assert actual == [(0, False, False), (1, False, False), (2, False, True)]


def test_empty_table(no_documents):
    assert evaluate_quality(no_documents).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = Counter(
        (row["doc_id"], *compute_reference_metrics(row["text"])) for row in rows
    )
    assert count_rows(queries.quality_report(spark, sample_dir), "*") == expected
