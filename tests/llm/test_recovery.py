"""Test that multi-stage operators return the same rows after executors lose shuffle data."""

import pytest

import corpus_pipeline
from colophon.llm import queries
from tests.outages import assert_survives_outages


@pytest.mark.parametrize(
    "query",
    [queries.packing, queries.exact_top_k, queries.substring_dedup],
    ids=lambda query: query.__name__,
)
def test_query_output_unchanged_after_shuffle_loss(spark, sample_dir, query):
    assert_survives_outages(spark, lambda: query(spark, sample_dir))


@pytest.mark.parametrize("name", ["line_dedup", "simhash_dedup"])
def test_pipeline_stage_output_unchanged_after_shuffle_loss(spark, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = queries.read(spark, sample_dir, "documents")
    assert_survives_outages(spark, lambda: stage(spark, docs, sample_dir))
