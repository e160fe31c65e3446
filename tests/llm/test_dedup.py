import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from snpwinnow.llm import queries, stretches
from snpwinnow.llm.kernels import anchors, deep_shallow
from snpwinnow.llm.kernels.texts import TextBatch
from snpwinnow.llm.substring_dedup import _PhraseMatcher, remove_repeated_phrases
from snpwinnow.llm.suffix_dedup import _SuffixSorter, remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpus import prose, count_rows, table


@pytest.fixture(params=["whole anchors", "split anchors"])
def any_part_size(request, monkeypatch):
    if request.param == "split anchors":
        monkeypatch.setattr(stretches, "PART_STRETCHES", 2)
        monkeypatch.setattr(stretches, "SHARD_STRETCHES", 16)


def sample_documents(sample_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


def without(sequence, positions: set[int]) -> list:
    return [item for pos, item in enumerate(sequence) if pos not in positions]


@pytest.mark.parametrize("depth", [8, 13, 40, 200])
@pytest.mark.parametrize("seed", range(3))
def test_deep_shallow_sort_orders_suffixes(depth, seed):
    rng = random.Random(seed)
    phrases = [
        bytes(rng.choices(b"\x00a\x7f\x80\xff", k=rng.randint(1, 90)))
        for _ in range(12)
    ] + [b"a" * 260]
    raw = b"".join(rng.choices(phrases, k=80))
    starts = np.arange(len(raw) - depth + 1)
    sizes = np.array([1, 2, 700, len(starts) - 703])
    order, tied = deep_shallow.sort_suffixes(
        np.frombuffer(raw, np.uint8), starts, sizes, depth
    )
    for input_starts, sorted_starts, tie_flags in zip(
        *(np.split(array, np.cumsum(sizes)[:-1]) for array in (starts, order, tied))
    ):
        prefixes = [raw[start : start + depth] for start in sorted_starts]
        assert sorted(sorted_starts) == list(input_starts)
        assert prefixes == sorted(prefixes)
        assert tie_flags.tolist() == [
            previous == prefix for previous, prefix in zip([None, *prefixes], prefixes)
        ]


def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "_TILE", 97)
    texts = TextBatch.of(
        pa.array([prose(1, 60), "", "short", "ab" * 90, prose(2, 9) + prose(1, 60)])
    )
    runs = anchors.find_anchor_runs(texts.data, texts.offsets, 30, 10)
    starts = [
        start
        for first, end in zip(runs.start, runs.end)
        for start in range(first, end - 29)
    ]
    assert starts == [
        start
        for first, end in zip(texts.offsets, texts.offsets[1:])
        for start in range(first, end - 29)
    ]
    anchor_by_window = {}
    for anchor, first, end in zip(runs.anchor, runs.start, runs.end):
        windows = plain.sliding_windows(texts.raw[first:end], 30)
        assert len(set(windows)) == len(windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )


@pytest.mark.parametrize("width", [200, 19])
def test_removes_repeated_bytes_from_edge_case_rows(
    odd_table, odd_rows, any_part_size, width
):
    removed_by_doc = plain.repeated_bytes(odd_rows, width)
    expected = Counter(
        (
            doc_id,
            bytes(without((text or "").encode(), removed_by_doc[doc_id, text])),
            plain.contiguous_spans(removed_by_doc[doc_id, text]),
            "mine",
        )
        for doc_id, text in odd_rows
    )
    result_df = remove_repeated_bytes(odd_table, width)
    assert (
        count_rows(result_df, "doc_id", "kept_bytes", "removed_spans", "spans")
        == expected
    )


@pytest.mark.parametrize("width", [20, 3])
def test_removes_repeated_phrases_from_edge_case_rows(
    odd_table, odd_rows, any_part_size, width
):
    removed_by_doc = plain.repeated_words(odd_rows, width)
    rows = remove_repeated_phrases(odd_table, width).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(odd_rows)
    for row in rows:
        words = plain.split_words(row.text)
        removed = removed_by_doc[row.doc_id, row.text]
        assert (row.n_words, row.n_removed, tuple(row.removed_spans)) == (
            len(words),
            len(removed),
            plain.contiguous_spans(removed),
        )
        assert plain.split_words(row.kept_text) == without(words, removed)
        assert removed or row.kept_text == (row.text or "")
        assert row["_found"] == "mine"


@pytest.mark.parametrize("period", ["=", "0 ", "all work, no. "])
@pytest.mark.parametrize(
    "finder", [_SuffixSorter(200), _PhraseMatcher(20)], ids=["bytes", "phrases"]
)
def test_long_periodic_text_produces_little_shuffle_data(finder, period):
    segments = finder.cut(TextBatch.of(pa.array([period * (2_200_000 // len(period))])))
    assert (segments.end_byte - segments.first_byte).sum() < 5000


def test_periodic_passages_match_reference_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(anchors, "_SLAB", 300)
    rng = random.Random(4)
    periods = ["=", "0 ", "0 0 1 ", "all work, no. ", "x" * 45 + " y "]
    passages = (
        (rng.choice(periods) * rng.randint(1, 90) for _ in range(rng.randint(1, 5)))
        for _ in range(40)
    )
    rows = [
        (doc_id, f" {prose(doc_id, 3)} ".join(doc_passages))
        for doc_id, doc_passages in enumerate(passages)
    ] + [(99, "only here " * 200)]
    for operator, reference, width in [
        (remove_repeated_bytes, plain.repeated_bytes, 60),
        (remove_repeated_phrases, plain.repeated_words, 12),
    ]:
        expected = Counter(
            (doc_id, plain.contiguous_spans(removed))
            for (doc_id, _), removed in reference(rows, width).items()
        )
        assert (
            count_rows(operator(table(spark, rows), width), "doc_id", "removed_spans")
            == expected
        )


def test_different_texts_with_same_id_are_distinct_documents(spark):
    passage = prose(1, 60)
    suffixes = ["", " yes", " no"]
    documents_df = table(
        spark, [(5, passage + suffix) for suffix in suffixes] + [(5, prose(2, 60))]
    )
    assert sorted(
        row.n_removed for row in remove_repeated_phrases(documents_df).collect()
    ) == [0, 0, 60, 60]
    kept_texts = {
        bytes(row.kept_bytes).decode()
        for row in remove_repeated_bytes(documents_df).collect()
    }
    assert kept_texts == {"", "yes", "no", prose(2, 60)}


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_duplicate_rows_across_batches_count_as_one_document(spark, operator):
    documents_df = spark.range(400, numPartitions=1).select(
        lit(1).alias("doc_id"), lit(prose(1, 1500)).alias("text")
    )
    assert count_rows(operator(documents_df), "removed_spans") == Counter({((),): 400})


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_tables_without_text(spark, no_documents, operator):
    assert operator(no_documents).collect() == []
    assert [
        row.removed_spans
        for row in operator(table(spark, [(1, None), (2, "")])).collect()
    ] == [[], []]


def test_repeated_bytes_query_on_sample_table(spark, sample_dir):
    expected = Counter()
    for (doc_id, text), removed in plain.repeated_bytes(
        sample_documents(sample_dir), 200
    ).items():
        digest = hashlib.sha256(bytes(without(text.encode(), removed))).hexdigest()
        expected[
            doc_id,
            len(text.encode()),
            len(removed),
            len(plain.contiguous_spans(removed)),
            digest,
        ] += 1
    assert count_rows(queries.repeated_bytes(spark, sample_dir), "*") == expected


def test_repeated_phrases_query_on_sample_table(spark, sample_dir):
    expected = Counter()
    for (doc_id, text), removed in plain.repeated_words(
        sample_documents(sample_dir), 20
    ).items():
        words = plain.split_words(text)
        expected[
            doc_id,
            len(words),
            len(removed),
            hashlib.sha256(" ".join(without(words, removed)).encode()).hexdigest(),
        ] += 1
    assert count_rows(queries.repeated_phrases(spark, sample_dir), "*") == expected
