"""Tests for decoding, encoding and merging genotypes, checked against hand-computed results."""

from dataclasses import replace

import pytest

from snpwinnow.functions.genotype import (
    heterozygous_call_count,
    missing_call_count,
    single_spaced,
    token_count,
)
from snpwinnow.operators.genotypes.calls import encode_dosages, genotype_counts
from snpwinnow.operators.genotypes.frequencies import allele_frequencies
from snpwinnow.operators.genotypes.maps import counted_alleles
from snpwinnow.plans.intake import validate_ped_lines
from tests.support import make_df, make_genotypes, make_ped_line, collect_sorted_rows

MAP_LINES = [("chr2", 0, "2", "rs1", None, 10), ("chr10", 0, "10", "rs5", None, 10)]
CALLS = {
    "chr2": {"s1": "G G", "s2": "A G", "s3": "G A", "s4": "0 0", "s5": "A A"},
    "chr10": {"s1": "C C", "s2": "C T", "s3": "T T", "s4": "T 0", "s6": "C T"},
}


@pytest.fixture
def genotypes(spark):
    lines = [
        make_ped_line(shard, n, *call)
        for shard, calls in CALLS.items()
        for n, call in enumerate(calls.items())
    ]
    return replace(
        make_genotypes(spark, lines, MAP_LINES), shard_order=["chr2", "chr10"]
    )


@pytest.fixture
def alleles(spark):
    return make_df(
        spark,
        "variant_id string, alt_allele string",
        [("rs1", "T"), ("rs1", "G"), ("rs5", "T"), ("rs5",)],
    )


def test_tokens_and_missing_calls_are_counted_without_splitting(spark):
    texts = [
        None,
        "",
        " ",
        "A",
        "AB",
        "A B",
        "A BC",
        "AA  A",
        " 0 A  00 0 A0 0A ",
        "é é",
        "0 0 " * 20_000,
    ]
    lines_df = make_df(spark, "n int, text string", enumerate(texts)).withColumn(
        "tokens", single_spaced("text")
    )
    actual = collect_sorted_rows(
        lines_df.select("n", token_count("tokens"), missing_call_count("tokens"))
    )
    tokens = [(text or "").split() for text in texts]
    assert actual == [
        (n, len(t), sum("0" in call for call in zip(t[::2], t[1::2])))
        for n, t in enumerate(tokens)
    ]


def test_heterozygous_calls_are_counted_without_splitting(spark):
    expected = {
        "": 0,
        "A G": 1,
        "A A 0 G G 0 0 0": 0,
        "A AA 00 A0 AA A C C": 3,
        "A A " * 20_000 + "é e": 1,
    }
    lines_df = make_df(spark, "tokens string", [(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(
                lines_df.select("tokens", heterozygous_call_count("tokens"))
            )
        )
        == expected
    )


def test_first_allele_is_minor_when_frequencies_tie(genotypes):
    frequencies_df = allele_frequencies(
        genotype_counts(genotypes.lines), genotypes.variants
    )
    assert collect_sorted_rows(frequencies_df) == [
        ("rs1", "G", "A", 0.5, 2, 4, 1),
        ("rs5", "T", "C", 0.5, 2, 4, 1),
    ]


def test_malformed_lines_are_quarantined_and_do_not_supersede_valid_lines(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        make_ped_line("chr2", n, "s1", text)
        for n, text in enumerate(["A A", "A G", "A", "A A A"])
    ]
    genotypes = make_genotypes(
        spark, [*lines, *lines, make_ped_line("x", 0, "s1", "")], MAP_LINES
    )
    validate_ped_lines(genotypes, str(tmp_path / "out"))
    tables = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "out").iterdir()
        if path.is_dir()
    }
    assert {
        name: collect_sorted_rows(table, "alleles", "status")
        for name, table in tables.items()
    } == {
        "clean": [("A G", "current")],
        "superseded": [("A A", "superseded")],
        "quarantine": [("", "no_map"), ("A", "short"), ("A A A", "long")],
    }
