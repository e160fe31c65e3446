"""Tests for gene regions, variant filters and term search. All genes and terms are synthetic."""

import math
from random import Random

import pytest

from snpwinnow.operators.annotation import ontology, regions, term_search
from snpwinnow.operators.inventory import estimate_counts
from snpwinnow.queries import annotation as queries
from snpwinnow.queries import annotation_sql
from tests.support import make_df, collect_sorted_rows, run_sql

EXONS = [(5000, 5020), (6000, 6011), (8000, 8030)]
CDS_BOUNDS = (5010, 8015)


def _make_transcript(
    gene: str,
    strand: str = "+",
    cds_bounds: tuple[int, int] = CDS_BOUNDS,
    shift: int = 0,
) -> tuple:
    exons = [
        {"exon_start": start + shift, "exon_end": end + shift} for start, end in EXONS
    ]
    return (
        f"T{gene}",
        gene,
        "chr1",
        strand,
        *(bound + shift for bound in (5000, 8030, *cds_bounds)),
        exons,
    )


def _sites(spark, positions):
    return make_df(
        spark,
        "snp_catalog",
        [(f"rs{pos}", "chr1", pos, pos, "A", "G", 1) for pos in positions],
    )


def test_regions_change_exactly_at_boundaries(spark):
    expected = {
        4000: "intergenic",
        4001: "upstream",
        5001: "UTR5",
        5011: "exonic",
        5020: "exonic",
        5022: "splicing",
        5023: "intronic",
        5999: "splicing",
        8016: "UTR3",
        9030: "downstream",
        9031: "intergenic",
    }
    annotated_df = regions.annotate_variants(
        _sites(spark, expected), make_df(spark, "transcripts", [_make_transcript("G")])
    )
    assert dict(collect_sorted_rows(annotated_df, "start_pos", "region")) == expected


def test_concatenates_ties_and_finds_nearest_genes_at_any_distance(spark):
    large_offset = 1 << 33
    transcripts = [
        _make_transcript("b"),
        _make_transcript("C", "-"),
        _make_transcript("A", shift=-2),
        _make_transcript("F", shift=large_offset),
    ]
    positions = [7, 5003, 5020, large_offset // 2, 2 * large_offset]
    annotated_df = regions.annotate_variants(
        _sites(spark, positions), make_df(spark, "transcripts", transcripts)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(annotated_df, "start_pos", "region", "gene")
    ] == [
        ("intergenic", "NONE,A"),
        ("UTR5;UTR3", "A,C,b"),
        ("exonic;splicing", "A,C,b"),
        ("intergenic", "C,F"),
        ("intergenic", "F,NONE"),
    ]


def test_regulatory_filter_returns_superset_of_exonic_variants(spark, data_dir):
    rows = queries.regulatory_roles(spark, data_dir).collect()
    exonic = set(
        run_sql(annotation_sql.SELECTED_VARIANTS, data_dir)["variant_id"].to_pylist()
    )
    coding = {row.variant_id for row in rows if row.coding}
    # A site that is exonic in one gene and a splice site of another is annotated as exonic for both.
    splicing = {row.variant_id for row in rows if row.role == "splice_site"}
    assert coding <= exonic <= coding | splicing < {row.variant_id for row in rows}


def test_keywords_are_matched_literally(spark):
    terms = make_df(
        spark,
        "ontology_terms",
        [("t1", "Ca(2+) \\E channel"), ("t2", "Ca22 channel"), ("t3", "É")],
    )
    assert collect_sorted_rows(
        ontology.search_terms(terms, ["ca(2+) \\E", "é"]), "term_id"
    ) == [("t1",)]


def test_ranked_search_matches_stems_and_ranks_labels_first(spark):
    rows = [
        ("label", "Immunity", None, None),
        ("synonym", "defence", None, [None, "IMMÜNE"]),
        ("description", "defence", "immunization", []),
        ("prefix only", "immunoglobulin", "autoimmune", None),
        ("both words", "repairing of DNA-strands", None, None),
        ("one word", "DNA", None, None),
    ]
    matches = term_search.ranked_term_search(
        make_df(spark, "ontology_terms", rows), ["immune", "DNA repair", "?"]
    )
    assert collect_sorted_rows(matches, "keyword", "term_rank", "term_id") == [
        ("DNA repair", 1, "both words"),
        ("immune", 1, "label"),
        ("immune", 2, "synonym"),
        ("immune", 3, "description"),
    ]


def test_ranked_search_ranks_each_keyword_independently(spark, awkward_dir):
    matches = queries.ranked_term_search(spark, awkward_dir)
    assert collect_sorted_rows(
        matches, "keyword", "term_rank", "term_id", "matched_in"
    ) == [
        ("DNA repair", 1, "t3", "label"),
        ("immune", 1, "t2", "label"),
        ("immune", 2, "t3", "description"),
        ("immune", 3, "t4", "description"),
        ("lipid", 1, "t2", "description"),
        ("synapse", 1, "t2", "description"),
    ]


def test_ranked_search_scores_match_bm25(spark):
    rng = Random(2)
    labels = {
        f"t{n}": rng.choices(["lipid", "fat", "cell", "wall"], k=rng.randint(1, 6))
        for n in range(30)
    }
    terms = make_df(
        spark,
        "ontology_terms",
        [(term_id, " ".join(words)) for term_id, words in labels.items()],
    )
    matching_labels = {
        term_id: words for term_id, words in labels.items() if "lipid" in words
    }
    idf = math.log(
        1 + (len(labels) - len(matching_labels) + 0.5) / (len(matching_labels) + 0.5)
    )
    avg_length = sum(map(len, labels.values())) / len(labels)
    expected = {}
    for term_id, words in matching_labels.items():
        weighted_tf = 5 * words.count("lipid") / (0.25 + 0.75 * len(words) / avg_length)
        expected[term_id] = idf * weighted_tf / (weighted_tf + 1.2)
    matches = term_search.ranked_term_search(terms, ["lipids"])
    assert dict(collect_sorted_rows(matches, "term_id", "score")) == pytest.approx(
        expected
    )


def test_estimated_counts_are_within_tolerance_and_ignore_duplicates(spark):
    map_lines = spark.range(200_000).selectExpr(
        "'1' AS chrom", "if(id % 9 = 0, NULL, string(id % 50000)) AS variant_id"
    )
    catalog = make_df(
        spark,
        "snp_catalog",
        [("a", "chr1"), ("a", "chr1"), ("", "chr1"), ("a", "chrchr2")],
    )
    transcripts = make_df(spark, "transcripts", [("T", "G", "CHR1")])
    assert collect_sorted_rows(estimate_counts(map_lines, catalog, transcripts)) == [
        ("1", pytest.approx(50_000, rel=0.03), 2, 0),
        ("CHR1", 0, 0, 1),
        ("chr2", 0, 1, 0),
    ]


def test_estimated_counts_of_small_tables_are_within_two_of_exact(spark, data_dir):
    exact_sql = """SELECT regexp_replace(chrom, '^chr', '') AS name, count(DISTINCT measured) AS n_measured,
                      count(DISTINCT variant_id) AS n_cataloged, count(DISTINCT gene) AS n_genes
               FROM (SELECT chrom, variant_id AS measured FROM map_lines
                     UNION ALL BY NAME FROM snp_catalog UNION ALL BY NAME FROM transcripts)
               GROUP BY name ORDER BY name"""
    expected = [tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()]
    assert collect_sorted_rows(queries.dataset_counts_estimate(spark, data_dir)) == [
        pytest.approx(row, abs=2) for row in expected
    ]
