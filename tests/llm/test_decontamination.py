import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from snpwinnow.llm import decontamination, queries
from snpwinnow.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import prose, count_rows, table

# Synthetic benchmark items: excerpts of the edge-case documents (some with words omitted), plus edge-case items.
_WORDS = prose(2, 200).split()
BENCHMARK_ITEMS = [
    (2, prose(1, 25)),
    (10, ", ".join(_WORDS[20:33]).replace("k", "K") + "!"),
    (10, " ".join(_WORDS[150:160])),
    (11, " ".join(_WORDS[50:55] + _WORDS[56:59] + _WORDS[60:62])),
    (12, "TWO words"),
    (12, "TWO words"),
    (13, "ab " * 12),
    (14, None),
    (15, "?!"),
    (16, prose(999, 30)),
    (None, "line two"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return (
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
        .selectExpr("*", "1 AS terms")
        .coalesce(1)
    )


def report(text: str | None, items: list) -> tuple[int, int, tuple]:
    matches = plain.find_phrase_matches(text, items, 10)
    hit_positions = {pos for _, start, end in matches for pos in range(start, end)}
    return (
        len(plain.extract_terms(text)),
        len(hit_positions),
        tuple(sorted({item_id for item_id, _, _ in matches} - {None})),
    )


@pytest.mark.parametrize("small_pieces", [False, True])
def test_flags_contamination_in_edge_case_rows(
    odd_table, odd_rows, benchmark, monkeypatch, small_pieces
):
    if small_pieces:
        monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 1500)
        monkeypatch.setattr(decontamination, "BLOCK_PHRASES", 20)
    flagged_df = decontamination.flag_contamination(odd_table, benchmark)
    expected = Counter(
        (doc_id, *report(text, BENCHMARK_ITEMS), "mine") for doc_id, text in odd_rows
    )
    assert (
        count_rows(flagged_df, "doc_id", "n_words", "n_hit", "item_ids", "version")
        == expected
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches(odd_table, odd_rows, benchmark, slop):
    index_df = materialize(decontamination.build_index(odd_table))
    matches = decontamination.find_matches(index_df, benchmark, slop=slop).collect()
    expected = {
        (doc_id, *match)
        for doc_id, text in odd_rows
        for match in plain.find_phrase_matches(text, BENCHMARK_ITEMS, 10, slop)
    }
    assert Counter(
        (row.doc_id, row.item_id, row.start, row.end) for row in matches
    ) == Counter(expected)
    assert {row.exact for row in matches if row.item_id == 11} == (
        {False} if slop >= 2 else set()
    )


def test_phrase_shared_by_many_items_is_searched_once(spark):
    index_df = materialize(
        decontamination.build_index(table(spark, [(1, "answer the question, " * 50)]))
    )
    benchmark_df = spark.range(300).selectExpr(
        "id AS item_id", "'Answer the question' AS text"
    )
    assert [
        df.count()
        for df in decontamination._find_phrases(index_df, benchmark_df, 10, 0)
    ] == [50, 300]


def test_matches_do_not_cross_document_boundaries(spark):
    documents_df = table(spark, [(1, "x alpha beta"), (2, "gamma delta y")]).coalesce(1)
    benchmark_df = spark.createDataFrame(
        [(1, "alpha beta gamma delta")], "item_id long, text string"
    )
    assert (
        decontamination.drop_contaminated(documents_df, benchmark_df, slop=2).count()
        == 2
    )


def test_drop_contaminated_keeps_only_clean_rows(odd_table, odd_rows, benchmark):
    clean_df = decontamination.drop_contaminated(odd_table, benchmark)
    assert clean_df.columns == odd_table.columns
    assert count_rows(clean_df, "doc_id", "text") == Counter(
        row for row in odd_rows if not report(row[1], BENCHMARK_ITEMS)[1]
    )


def test_empty_tables(spark, no_documents, benchmark):
    assert decontamination.flag_contamination(no_documents, benchmark).collect() == []
    flagged_df = decontamination.flag_contamination(
        table(spark, [(1, "two words"), (2, None)]), benchmark.limit(0)
    )
    assert count_rows(flagged_df, "n_words", "contaminated") == Counter(
        [(2, False), (0, False)]
    )


def test_query_on_sample_table(spark, sample_dir):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        n_words, n_hit, item_ids = report(row["text"], items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[row["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0] += 1
    assert any(row[-1] for row in expected)
    assert count_rows(queries.benchmark_overlap(spark, sample_dir), "*") == expected
