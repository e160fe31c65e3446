"""Test that text jobs with materialized intermediate steps return the same rows after losing shuffle files mid-run."""

import pytest

from snpwinnow.llm import queries
from snpwinnow.llm.manifest import build_manifest
from snpwinnow.llm.spelling import spelling_variants
from snpwinnow.llm.tables import read_text_table
from snpwinnow.scratch import new_scratch_path
from tests.recovery import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [queries.repeated_phrases, queries.document_likelihoods],
    ids=["phrases", "model"],
)
def test_query_recovers_from_shuffle_loss(spark, sample_dir, tight, query):
    assert_recovers_from_shuffle_loss(
        spark, lambda: query(spark, sample_dir), query(spark, sample_dir).toArrow()
    )


def _verify_manifest(documents):
    manifest = build_manifest(
        documents, new_scratch_path(documents.sparkSession, "manifest")
    )
    return manifest.verify(documents).drop("proof")


@pytest.mark.parametrize(
    "operator", [spelling_variants, _verify_manifest], ids=["spelling", "manifest"]
)
def test_ranks_and_leaf_indices_are_stable_after_shuffle_loss(
    spark, sample_dir, tight, operator
):
    documents = read_text_table(spark, sample_dir, "documents")
    assert_recovers_from_shuffle_loss(
        spark, lambda: operator(documents), operator(documents).toArrow()
    )
