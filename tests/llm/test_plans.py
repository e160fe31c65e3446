"""Tests for the physical plan properties that the text operators rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from snpwinnow.llm import queries
from snpwinnow.llm.chat import format_transcripts
from snpwinnow.llm.documents import DOCUMENT_KEY, join_results, select_keyed_text
from snpwinnow.llm.quality import evaluate_quality
from snpwinnow.llm.suffix_dedup import remove_repeated_bytes


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_quality_filter_evaluates_udf_once_without_shuffle(odd_table, plan_of):
    plan = plan_of(evaluate_quality(odd_table).filter("kept"))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_join_prunes_unselected_text_column_before_shuffle(odd_table, plan_of, tight):
    joined_df, result_col = join_results(
        odd_table, select_keyed_text(odd_table).select(*DOCUMENT_KEY).distinct()
    )
    exchanges = re.findall(
        r"\) Exchange\n(.*)", plan_of(joined_df.select(result_col), "formatted")
    )
    assert exchanges and not any("text#" in columns for columns in exchanges)


def test_repeat_detection_and_removal_reuse_text_exchange(odd_table, plan_of, tight):
    result = remove_repeated_bytes(odd_table).select("doc_id", "removed_spans")
    result.collect()
    assert re.search(r"ReusedExchange \[.*text#", plan_of(result))


def test_chat_messages_are_shuffled_once(spark, sample_dir, plan_of, tight):
    plan = plan_of(
        format_transcripts(
            spark.read.parquet(f"{sample_dir}/conversations.parquet"), {}
        ),
        "formatted",
    )
    exchanges = re.findall(r"Exchange\n(Input.*)", plan)
    assert sum("json#" in columns or "text#" in columns for columns in exchanges) == 1


def test_url_filter_has_no_python_udf_or_nested_loop_join(spark, sample_dir, plan_of):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        plan_of(queries.url_verdicts(spark, sample_dir)),
    )
