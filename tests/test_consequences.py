"""Tests for coding consequences, checked by translating the full mutated gene. The gene and alleles are synthetic."""

import re
from itertools import product
from random import Random

import pytest

from snpwinnow.operators.annotation.codons import codon_changes
from snpwinnow.operators.annotation.consequences import (
    GENETIC_CODE,
    coding_consequences,
)
from snpwinnow.queries import annotation as queries
from snpwinnow.queries import annotation_sql
from tests.support import make_df, collect_sorted_rows, run_sql

EXONS = [(90, 131), (371, 410)]
CODING = (100, 400)
POSITIONS = [*range(101, 132), *range(372, 401)]
CODING_SEQUENCE = (
    "ATGTGG"
    + "".join(Random(1).choices([c for c, a in GENETIC_CODE.items() if a != "*"], k=17))
    + "TAA"
)


def _orient_to_strand(bases: str, strand: str) -> str:
    return (
        bases if strand == "+" else bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]
    )


def _make_genome(strand: str) -> dict[int, str]:
    return dict.fromkeys(range(1, 500), "C") | dict(
        zip(POSITIONS, _orient_to_strand(CODING_SEQUENCE, strand))
    )


def _classify_variants(
    spark,
    strand: str,
    variants: list[tuple[int, str, str]],
    bases: str | None = CODING_SEQUENCE,
):
    exons = [{"exon_start": start, "exon_end": end} for start, end in EXONS]
    transcripts = [
        (name, "G", "chr1", strand, 90, 410, *coding, exons)
        for name, coding in [("T", CODING), ("N", (0, 0))]
    ]
    alleles = [
        ("rs", "chr1", pos, pos + len(ref) - 1, ref, alt, 1)
        for pos, ref, alt in variants
    ]
    tables = {
        "snp_catalog": alleles,
        "transcripts": transcripts,
        "coding_sequences": [("T", "chr1", bases)],
    }
    return coding_consequences(
        *(make_df(spark, name, rows * 2) for name, rows in tables.items())
    )


def _classify_by_translation(strand: str, pos: int, ref: str, alt: str) -> str:
    genome = _make_genome(strand)
    if ref == "-":
        genome[pos] += alt
    else:
        genome |= zip(
            range(pos, pos + len(ref)), [""] * len(ref) if alt == "-" else alt
        )
    alt_cds = _orient_to_strand(
        "".join(genome[position] for position in POSITIONS), strand
    )
    ref_aa, alt_aa = (
        "".join(map(GENETIC_CODE.get, re.findall("...", bases)))
        for bases in (CODING_SEQUENCE, alt_cds)
    )
    kind = "insertion" if len(alt_cds) > len(CODING_SEQUENCE) else "deletion"
    conditions = {
        "start_lost": not alt_cds.startswith("ATG"),
        f"frameshift_{kind}": len(alt_cds) % 3,
        "stop_gained": alt_aa.count("*") > 1
        or (len(alt_aa) == len(ref_aa) and "*" in alt_aa[:-1]),
        "stop_lost": "*" not in alt_aa,
        f"inframe_{kind}": len(alt_aa) != len(ref_aa),
        "synonymous": alt_aa == ref_aa,
    }
    return next((name for name, is_match in conditions.items() if is_match), "missense")


@pytest.mark.parametrize("strand", "+-")
def test_consequences_match_full_translation(spark, strand):
    genome, variants = _make_genome(strand), set()
    for pos, length in product(range(85, 415), (1, 2, 3, 6, 10)):
        if set(range(pos, pos + length)) & set(POSITIONS):
            ref = "".join(genome[position] for position in range(pos, pos + length))
            alt_alleles = {
                "-",
                *((motif * 10)[:length] for motif in ("A", "C", "G", "TAA", "TTA")),
            } - {ref}
            variants |= {(pos, ref, alt) for alt in alt_alleles}
    variants |= set(product(POSITIONS[:-1], "-", ("A", "TAA", "TTA", "GGCGGC")))
    classified_df = _classify_variants(
        spark, strand, sorted(variants), CODING_SEQUENCE.lower()
    )
    expected = sorted(
        (*variant, _classify_by_translation(strand, *variant), True)
        for variant in variants
    )
    assert (
        collect_sorted_rows(
            classified_df,
            "start_pos",
            "ref_allele",
            "alt_allele",
            "consequence",
            "ref_agrees",
        )
        == expected
    )


@pytest.mark.parametrize("strand", "+-")
def test_exon_boundary_alleles_count_coding_bases_and_flag_splice_sites(spark, strand):
    expected = {
        (130, "A" * 6, "-"): ("frameshift_deletion", True),
        (366, "A" * 10, "-"): ("frameshift_deletion", True),
        (130, "AA", "-"): ("frameshift_deletion", False),
        (129, "AAA", "A"): ("frameshift_deletion", False),
        (371, "-", "A"): ("frameshift_insertion", False),
        (400, "-", "A"): ("flanking_insertion", False),
        (131, "AAA", "GG"): ("undetermined", True),
        (120, "A", "<DUP>"): ("undetermined", False),
    }
    classified_df = _classify_variants(
        spark, strand, [*expected, (132, "AA", "-"), (120, "A", None)]
    )
    actual = collect_sorted_rows(
        classified_df,
        "start_pos",
        "ref_allele",
        "alt_allele",
        "consequence",
        "splice_site",
    )
    assert actual == sorted(
        (*variant, *outcome) for variant, outcome in expected.items()
    )


@pytest.mark.parametrize("strand", "+-")
@pytest.mark.parametrize(
    ("bases", "expected"),
    [
        (
            "GCNTNG" + CODING_SEQUENCE[6:],
            ["missense", "undetermined", "frameshift_deletion"],
        ),
        (CODING_SEQUENCE[:-1], ["undetermined", "undetermined", "frameshift_deletion"]),
        (None, ["undetermined", "undetermined", "frameshift_deletion"]),
    ],
)
def test_unknown_bases_are_not_imputed(spark, strand, bases, expected):
    positions = POSITIONS if strand == "+" else POSITIONS[::-1]
    variants = [
        (positions[1], "C", "T"),
        (positions[5], "G", "A"),
        (positions[9], "A", "-"),
    ]
    classified_df = _classify_variants(
        spark,
        strand,
        [
            (pos, *(_orient_to_strand(a, strand) for a in alleles))
            for pos, *alleles in variants
        ],
        bases,
    )
    assert collect_sorted_rows(classified_df, "cds_position", "consequence") == list(
        zip([2, 6, 10], expected)
    )


def test_every_exonic_allele_gets_a_consequence(spark, data_dir):
    exonic_sql = f"""WITH {annotation_sql.ANNOTATION_CTES}
        SELECT DISTINCT variant_id, start_pos, alt_allele, transcript_id, ref_allele
        FROM regions JOIN snp_catalog USING (variant_id, chrom, start_pos)
        WHERE region = 'exonic' AND alt_allele IS NOT NULL"""
    table = run_sql(exonic_sql, data_dir)
    expected = {tuple(row.values()) for row in table.to_pylist()}
    classified_df = queries.protein_changes(spark, data_dir).filter(
        "consequence IS NOT NULL"
    )
    actual = set(collect_sorted_rows(classified_df, *table.column_names))
    assert actual >= expected
    # Only alleles other than single-base substitutions can start outside an exon and still overlap it.
    assert not any(
        re.fullmatch("[ACGT]{2}", ref + alt) for _, _, alt, _, ref in actual - expected
    )


@pytest.mark.parametrize("strand", "+-")
def test_codon_change_classes_and_precedence(spark, strand):
    exons = [
        {"exon_start": start, "exon_end": end}
        for start, end in [(20, 27), (0, 14), (12, 14)]
    ]
    positions = [*range(11, 15), *range(21, 27)][:: 1 if strand == "+" else -1]
    transcripts = [
        (name, "G", "chr1", strand, 0, 27, 10, 26, exons)
        for name in ("T", "T", "twice", "short")
    ]
    expected = {
        (positions[0], "A", "C"): ("missense", 1, "M", "L"),
        (positions[5], "G", "A"): ("stopgain", 2, "W", "*"),
        (positions[8], "A", "G"): ("synonymous", 3, "*", "*"),
        (positions[6], "G", "C"): ("stoploss", 3, "*", "Q"),
        (positions[9], "A", "C"): ("unknown", None, None, None),
        (positions[1], "T", "N"): ("unknown", None, None, None),
        (13, "AAA", "-"): ("border", None, None, None),
        (12, "AAA", "-"): ("inframe", None, None, None),
        (12, "-", "A"): ("frameshift", None, None, None),
    }
    alleles = [
        (n, pos, pos + len(ref) - 1, ref, _orient_to_strand(alt, strand))
        for n, (pos, ref, alt) in enumerate(expected)
    ]
    tables = {
        "snp_catalog": [
            (str(n), "chr1", *rest)
            for n, *rest in [*alleles, (9, 15, 20, "A" * 6, "-")]
        ],
        "transcripts": [
            *transcripts,
            ("twice", "G", "chr1", strand, 0, 27, 0, 0, exons),
        ],
        "coding_sequences": [("T", "chr1", "atgTGGTAAC"), ("short", "chr1", "ATG")],
    }
    actual = collect_sorted_rows(
        codon_changes(*(make_df(spark, name, rows) for name, rows in tables.items()))
    )
    assert [row[8:] for row in actual if row[7] == "T"] == list(expected.values())
    assert [row[8] for row in actual if row[7] == "twice"] == ["ambiguous"] * 9
    assert [row[8] for row in actual if row[7] == "short"][:6] == ["unknown"] * 6
