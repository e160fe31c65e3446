"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. Each result is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
A stage's checkpoint is deleted as soon as the next one is complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegerType, LongType

from snpwinnow.llm.decontamination import drop_contaminated
from snpwinnow.llm.quality import evaluate_quality
from snpwinnow.llm.queries import encode_and_decode, load_tokenizer
from snpwinnow.llm.simhash import drop_near_duplicates
from snpwinnow.llm.substring_dedup import remove_repeated_phrases
from snpwinnow.llm.tables import read_table, read_text_table
from snpwinnow.scratch import RollingTables, releasing_shuffles


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` and pack all non-text columns into a ``rest`` struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")


def _unpack_extra_columns(
    packed_df: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``original_df``, replacing the values of those in ``overrides``."""
    column_exprs = {"text": col("text"), **overrides}
    return packed_df.select(
        *(
            column_exprs.get(name, col("rest")[name]).alias(name)
            for name in original_df.columns
        )
    )


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return _unpack_extra_columns(
        evaluate_quality(_pack_extra_columns(docs)).filter("kept"), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near and exact duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word phrases, and drop documents that have all their words removed.

    Documents with nothing to remove are unchanged, even if their text is null. For the others, ``n_chars`` is
    recomputed if it is an int or long column; with any other type it is passed through unchanged.
    """
    deduped_df = remove_repeated_phrases(_pack_extra_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    text = expr("if(n_removed > 0, kept_text, text)")
    if "n_chars" not in docs.columns or not isinstance(
        docs.schema["n_chars"].dataType, IntegerType | LongType
    ):
        return _unpack_extra_columns(deduped_df, docs, text=text)
    return _unpack_extra_columns(
        deduped_df,
        docs,
        text=text,
        n_chars=expr("if(n_removed > 0, length(kept_text), rest.n_chars)"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, token count and round-trip verification digests. Null text has no tokens."""
    return encode_and_decode(docs, load_tokenizer())


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_phrases),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. An empty table gives an empty result."""
    docs = read_text_table(spark, sf_dir, "documents")
    checkpoints = RollingTables(spark)
    for _, stage in STAGES:
        with releasing_shuffles(spark):
            docs = checkpoints.store(stage(spark, docs, sf_dir)).read(spark)
    return docs
