"""Tests for spelling variant grouping. All words are synthetic test data."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from snpwinnow.llm import spelling
from snpwinnow.llm.spelling import group_spelling_variants, spelling_variants
from tests.llm import plain
from tests.llm.corpus import count_rows, table
from tests.support import make_df


def make_word_occurrences(spark, counts: Counter):
    counts_df = make_df(spark, "word string, n int", counts.items())
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS rank", "'mine' AS form"
    )


def test_spelling_variants_match_reference_on_edge_cases(odd_table, odd_rows):
    texts = ((text or "").encode().lower().decode() for _, text in odd_rows)
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    assert count_rows(spelling_variants(odd_table), "*") == plain.spelling_groups(
        counts
    )


def test_split_buckets_and_block_pairs_find_each_variant_once(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FAMILY_WORDS", 12)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("ab\U0001f600", [5, 5, 1], k=rng.randint(1, 8)))
        for _ in range(900)
    ]
    words += [f"one{chr(0x4E00 + n)}gap" for n in range(40)] + [
        "x" * 300,
        "x" * 301,
        "x" * 150 + "a" + "x" * 149,
    ]
    counts = Counter({word: rng.choice([1, 1, 2, 4, 9]) for word in words})
    result = group_spelling_variants(
        make_word_occurrences(spark, counts + Counter([None, ""])),
        min_length=0,
        min_count=1,
    )
    assert count_rows(result, "*") == plain.spelling_groups(counts, 1, 1)


def test_tie_breaking_thresholds_and_long_variant_chain(spark):
    chain = {"chain" + "s" * step: 3 << step for step in range(9)}
    counts = Counter(
        {
            "house": 3,
            "mouse": 6,
            "louse": 6,
            "horse": 5,
            "hose": 90,
            "houses": 2,
            **chain,
        }
    )
    rows_by_word = {
        row.word: row[1:]
        for row in group_spelling_variants(
            make_word_occurrences(spark, counts)
        ).collect()
    }
    assert rows_by_word["house"] == ("louse", "louse", 3, 3, 6)
    assert rows_by_word["horse"] == (None, "horse", 5, 1, None)
    assert rows_by_word["chain"] == ("chains", "chainssssssss", 3, 1, 6)
    assert not {"hose", "houses"} & rows_by_word.keys()


def test_candidate_bucket_size_is_bounded_for_shared_prefix(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FAMILY_WORDS", 100)
    words = [
        (rank, "same" + "".join(suffix))
        for rank, suffix in enumerate(product("abcdefgh", repeat=4))
    ]
    assert (
        spelling._build_candidate_buckets(
            make_df(spark, "rank long, word string", words)
        )
        .selectExpr("max(size)")
        .first()[0]
        <= 100
    )


def test_tables_without_words(spark, no_documents):
    assert (
        spelling_variants(
            no_documents.union(table(spark, [(1, None), (2, "")]))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="min_ratio"):
        spelling_variants(no_documents, min_ratio=1)
