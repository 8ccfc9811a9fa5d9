"""Test that jobs using caching, iteration or intermediate counts recover from executor data loss."""

import pytest

from colophon.plans import citations, collaboration, deliveries, headlines
from tests.outages import assert_survives_outages

QUERIES = [
    headlines.dump_to_report,
    deliveries.author_counts_refresh,
    citations.citation_pagerank,
    collaboration.coauthor_components,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_and_cache_loss(
    spark, odd_dir, as_if_huge, query
):
    assert_survives_outages(spark, lambda: query(spark, odd_dir))
