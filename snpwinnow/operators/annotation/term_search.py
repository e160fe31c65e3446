"""Ranked full-text search of ontology terms with stemming, for when substring matching returns too few results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr, lit, transform

from snpwinnow.functions.text import stem_word, tokenize_words
from snpwinnow.operators.numbering import running_total
from snpwinnow.partitioning import skew_join, repartition_for_compute
from snpwinnow.scratch import materialize, materialize_with_metrics

# BM25F weight of a word occurrence in each field.
FIELD_WEIGHTS = {"label": 5.0, "synonym": 3.0, "description": 1.0}

# Standard BM25 parameters: k1 controls term frequency saturation and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def _tokenize_term_fields(terms: DataFrame) -> DataFrame:
    """Return ``term_id, field, length, words``, with one row each for a term's label, description and synonyms."""
    unpivot_sql = "stack(3, 'label', term_label, 'description', description, 'synonym', array_join(synonyms, ' '))"
    return (
        repartition_for_compute(terms, "term_id")
        .selectExpr("term_id", f"{unpivot_sql} AS (field, text)")
        .select("term_id", "field", tokenize_words("text").alias("words"))
        .selectExpr("term_id", "field", "size(words) AS length", "words")
    )


def ranked_term_search(terms: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return ``keyword, term_id, term_label, matched_in, score, term_rank`` for terms with all of a keyword's words.

    Words are compared by stem, ignoring case, accents and punctuation: ``immune`` matches ``immunity``, and
    ``DNA repair`` matches ``DNA-repair``. The score is BM25F over label, synonyms and description, and
    ``matched_in`` is the highest-weighted field with a match. Ranks start at 1, with ties broken by ``term_id``.
    """
    query_stems = (
        terms.sparkSession.range(1)
        .select(
            explode(lit(sorted(set(keywords))).cast("array<string>")).alias("keyword")
        )
        .withColumn(
            "stems",
            array_distinct(
                transform(tokenize_words("keyword"), lambda word: stem_word(word))
            ),
        )
        .selectExpr("keyword", "size(stems) AS n_stems", "explode(stems) AS stem")
    )
    avg_length_exprs = {
        field: f"avg(if(field = '{field}' AND length > 0, length, NULL))"
        for field in FIELD_WEIGHTS
    }
    tokenized, metrics = materialize_with_metrics(
        _tokenize_term_fields(terms),
        n_terms="count_if(field = 'label')",
        **avg_length_exprs,
    )

    def lookup_by_field(values: dict[str, float]) -> str:
        cases = " ".join(
            f"WHEN '{field}' THEN {values[field] or 1}D" for field in FIELD_WEIGHTS
        )
        return f"CASE field {cases} END"

    length_norm_sql = f"1 - {BM25_B}D + {BM25_B}D * length / {lookup_by_field(metrics)}"
    term_frequencies = materialize(
        tokenized.selectExpr("term_id", "field", "length", "explode(words) AS word")
        .withColumn("stem", stem_word("word"))
        .join(query_stems, "stem", "left_semi")
        .groupBy("term_id", "stem")
        .agg(
            expr(
                f"sum({lookup_by_field(FIELD_WEIGHTS)} / ({length_norm_sql})) AS frequency"
            ),
            expr(
                f"max(struct({lookup_by_field(FIELD_WEIGHTS)} AS weight, field)) AS best"
            ),
        )
    )
    idf = term_frequencies.groupBy("stem").agg(
        expr(
            f"ln(1 + ({metrics['n_terms']} - count(*) + 0.5D) / (count(*) + 0.5D)) AS rarity"
        )
    )
    scored = (
        skew_join(term_frequencies, idf, "stem")
        .join(query_stems, "stem")
        .groupBy("keyword", "term_id")
        .agg(
            expr("count(*) = max(n_stems) AS has_all"),
            expr("max(best).field AS matched_in"),
            expr(
                f"round(sum(rarity * frequency / (frequency + {BM25_K1}D)), 9) AS score"
            ),
        )
        .filter("has_all")
    )
    ranked = running_total(
        scored,
        ["keyword"],
        "floor(-1000 * score)",
        ["score DESC", "term_id"],
        "1",
        "n_better",
    )
    return ranked.join(terms.select("term_id", "term_label"), "term_id").selectExpr(
        "keyword",
        "term_id",
        "term_label",
        "matched_in",
        "score",
        "n_better + 1 AS term_rank",
    )
