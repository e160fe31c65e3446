"""Predefined queries with the signature ``query(spark, tables_dir)``, each running one operator over a whole table.

Large outputs are replaced with digests, so that two runs or two implementations are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from snpwinnow.llm import bpe
from snpwinnow.llm.batches import unique_column_name
from snpwinnow.llm.chat import format_transcripts
from snpwinnow.llm.decontamination import flag_contamination
from snpwinnow.llm.html_extraction import extract_main_text
from snpwinnow.llm.kernels.tool_calls import ToolSchemas
from snpwinnow.llm.lm_scoring import score_documents
from snpwinnow.llm.quality import evaluate_quality
from snpwinnow.llm.simhash import group_near_duplicates
from snpwinnow.llm.substring_dedup import remove_repeated_phrases
from snpwinnow.llm.suffix_dedup import remove_repeated_bytes
from snpwinnow.llm.tables import read_table, read_text_table
from snpwinnow.llm.url_filter import classify_urls

TOKENIZER_FILE = "byte_bpe_50k.json"

# URL filter rules as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# The language model is evaluated on one of seven folds and trained on the rest.
N_FOLDS, HELD_OUT_FOLD = 7, 2


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_and_decode(documents: DataFrame, tokenizer: bpe.Tokenizer) -> DataFrame:
    """Add ``token_ids``, their count and digest, and the digest of the decoded text.

    Existing columns with these four names are overwritten. All others are preserved, including one named ``decoded``.
    """
    temp_col = unique_column_name(documents, "_decoded")
    decoded = bpe.round_trip(
        documents.withColumnRenamed("decoded", temp_col), tokenizer
    )
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": _sha256(concat_ws(",", col("token_ids").cast("array<string>"))),
        "decoded_sha256": _sha256("decoded"),
    }
    return (
        decoded.withColumns(digests)
        .drop("decoded")
        .withColumnRenamed(temp_col, "decoded")
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    encoded = encode_and_decode(
        read_text_table(spark, tables_dir, "documents"), load_tokenizer()
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and summarize the result per document."""
    n_removed_expr = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_bytes(
        read_text_table(spark, tables_dir, "documents")
    ).select(
        "doc_id",
        expr(f"length(kept_bytes) + {n_removed_expr}").alias("n_bytes"),
        expr(n_removed_expr).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matching items."""
    flagged = flag_contamination(
        read_text_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        _sha256(concat_ws(",", item_ids)).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, using weights learned from the pages that mark up their article."""
    extracted = extract_main_text(read_text_table(spark, tables_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 20-word phrase, and summarize the result per document."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_phrases(
        read_text_table(spark, tables_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and a recurrent model, with one fold held out."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    return score_documents(
        read_text_table(spark, tables_dir, "documents"), held_out=fold == HELD_OUT_FOLD
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    grouped = group_near_duplicates(read_text_table(spark, tables_dir, "documents"))
    return grouped.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def chat_transcripts(
    spark: SparkSession, tables_dir: str, tools: ToolSchemas | None = None
) -> DataFrame:
    """Return each conversation's canonical transcript. Tool calls are linked if the table has tool call columns."""
    return format_transcripts(
        read_text_table(spark, tables_dir, "conversations"), tools or {}
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in :data:`URL_RULES` and verdict. Unmatched pages are allowed."""
    rules = spark.range(1, numPartitions=1).select(
        explode(lit([list(rule) for rule in URL_RULES])).alias("rule")
    )
    rules = rules.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict")
    return classify_urls(read_table(spark, tables_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_text_table(spark, tables_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_passage_words",
        "longest_repeat",
    )
