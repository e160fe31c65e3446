from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from snpwinnow.llm.queries import load_tokenizer
from snpwinnow.scratch import materialize
from tests.llm.corpus import prose, count_rows, table

LEAK = prose(1, 15)
PASSAGE = prose(2, 60)
ORIGINAL = prose(3, 900)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        ORIGINAL,
        None,
        "too short",
        "spam and eggs " * 40,
        ORIGINAL,
        ORIGINAL + " more",
        f"{prose(4, 70)}\n{PASSAGE}",
        f"{prose(5, 70)}\n{PASSAGE}\n{prose(6, 5)}",
        PASSAGE,
        f"{prose(7, 40)} {LEAK} {prose(8, 40)}",
    ]
    documents = table(spark, [*enumerate(texts), (0, ORIGINAL)])
    documents.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    expected = [
        (0, ORIGINAL),
        (6, f"{prose(4, 70)}\n{PASSAGE}"),
        (7, f"{prose(5, 70)}\n{prose(6, 5)}"),
    ]
    assert [(row.doc_id, row.text) for row in rows] == expected
    assert [row.n_chars for row in rows] == [len(text) for _, text in expected]
    assert load_tokenizer().decode(
        pa.array([row.token_ids for row in rows])
    ).to_pylist() == [row.text for row in rows]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stages_preserve_columns_on_edge_cases(
    spark, folder, odd_table, name, stage
):
    result = materialize(stage(spark, odd_table, folder))
    assert result.dtypes == odd_table.dtypes
    assert set(count_rows(result.drop("doc_id", "text"), "*")) == {
        ("mine",) * (len(odd_table.columns) - 2)
    }


def test_tokenization_stage_encodes_every_edge_case_row(
    spark, folder, odd_table, odd_rows
):
    encoded_df = corpus_pipeline.encode_tokens(spark, odd_table, folder)
    assert count_rows(encoded_df, "doc_id", "text", "decoded") == Counter(
        (*row, "mine") for row in odd_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_table(spark, folder, no_documents, name, stage):
    assert stage(spark, no_documents, folder).collect() == []
