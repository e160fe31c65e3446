"""Search ontology terms by keyword and look up the genes annotated to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, map_from_arrays

from snpwinnow.functions.text import escape_regex, sorted_names
from snpwinnow.partitioning import skew_join


def search_terms(terms: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return ``keyword, term_id, term_label, matched_in`` for terms containing a keyword, ignoring ASCII case."""
    keywords = sorted(set(keywords))
    patterns = [f"(?i){escape_regex(keyword)}" for keyword in keywords]
    keyword_patterns = map_from_arrays(
        *(lit(values).cast("array<string>") for values in (keywords, patterns))
    )
    matched_in_sql = """CASE WHEN term_label RLIKE pattern THEN 'label'
                         WHEN description RLIKE pattern THEN 'description'
                         WHEN exists(synonyms, synonym -> synonym RLIKE pattern) THEN 'synonym' END"""
    return (
        terms.select("*", explode(keyword_patterns).alias("keyword", "pattern"))
        .selectExpr(
            "keyword", "term_id", "term_label", f"{matched_in_sql} AS matched_in"
        )
        .filter("matched_in IS NOT NULL")
    )


def genes_for_terms(matches: DataFrame, gene_terms: DataFrame) -> DataFrame:
    """Return the distinct ``keyword, term_id, chrom, gene`` rows for the matched terms, excluding unnamed genes."""
    named_genes = gene_terms.filter("gene != ''").select("term_id", "chrom", "gene")
    return skew_join(
        named_genes, matches.select("keyword", "term_id"), "term_id"
    ).distinct()


def gene_list(terms: DataFrame, gene_terms: DataFrame, keyword: str) -> DataFrame:
    """Return the distinct ``chrom, gene`` pairs annotated to any term that matches the keyword."""
    return (
        genes_for_terms(search_terms(terms, [keyword]), gene_terms)
        .select("chrom", "gene")
        .distinct()
    )


def summarize_genes(term_genes: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`genes_for_terms` into ``keyword, gene, n_terms, chroms``."""
    return term_genes.groupBy("keyword", "gene").agg(
        expr("int(count(DISTINCT term_id)) AS n_terms"),
        sorted_names("chrom").alias("chroms"),
    )
