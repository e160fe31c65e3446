import random
import re
from collections import Counter
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col, lit

from snpwinnow.llm.order_minhash import (
    SketchConfig,
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm import plain
from tests.llm.corpus import count_rows
from tests.support import make_df


def compute_similarities(
    spark, original: str, variants: list[str], config: SketchConfig
) -> list[float]:
    pairs = make_df(
        spark, "a string, b string", [(original, variant) for variant in variants]
    )
    return [
        row[0]
        for row in pairs.select(
            fingerprint_similarity(*(order_minhash(col(name), config) for name in "ab"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "shape",
    [SketchConfig(), SketchConfig(k=1, tuple_size=5, n_slots=7), SketchConfig(4, 1, 3)],
)
def test_fingerprints_match_reference_on_edge_cases(odd_table, odd_rows, shape):
    expected = Counter(
        (doc_id, plain.order_minhash(text, *astuple(shape)), "mine")
        for doc_id, text in odd_rows
    )
    assert (
        count_rows(
            fingerprint_documents(odd_table, shape), "doc_id", "fingerprint", "spans"
        )
        == expected
    )


def test_similarity_decreases_with_edit_distance(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(3000)]
    edited_texts = [
        " ".join("new" if rng.random() < rate else word for word in words)
        for rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    similarities = compute_similarities(
        spark, " ".join(words), edited_texts, SketchConfig(n_slots=512)
    )
    assert (
        similarities[0]
        == 1
        > similarities[1]
        > similarities[2]
        > similarities[3]
        > similarities[4]
        == 0
    )


def test_reordered_and_repeated_passages_reduce_similarity_despite_shared_kmers(spark):
    first, second = (" ".join(f"{letter}{n}" for n in range(2000)) for letter in "ab")
    original = f"{first} {second}"
    variants = [f"{second} {first}", f"{first} {second} " * 2]
    assert compute_similarities(
        spark, original, variants, SketchConfig(n_slots=1024)
    ) == pytest.approx([0.5, 0.25], abs=0.06)
    assert compute_similarities(
        spark, original, variants, SketchConfig(2, 1, 1024)
    ) == pytest.approx([1, 0.5], abs=0.06)


def test_similarity_is_robust_to_insertion_in_text_without_spaces(spark):
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x5000), k=1000)))
    assert compute_similarities(spark, text, ["一" + text], SketchConfig())[0] > 0.9


def test_null_fingerprint_gives_null_similarity(spark):
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(None).cast("string"), lit("0" * 8)))
        .first()[0]
        is None
    )


def test_plan_has_no_python_udf_or_shuffle(odd_table, no_documents, capsys):
    fingerprint_documents(odd_table).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert fingerprint_documents(no_documents).collect() == []
