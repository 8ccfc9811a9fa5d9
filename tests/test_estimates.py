"""Tests comparing approximate aggregations with exact results."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, struct

from colophon.operators import sketches
from colophon.plans import estimates
from tests import brute_force
from tests.support import to_multiset, load_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_grouped_rows(data_dir: str, column: str) -> dict:
    groups = defaultdict(list)
    for row in load_rows(data_dir, "articles"):
        groups[row[column]].append(row)
    return groups


def approx_author_count(rows):
    return pytest.approx(len(brute_force.count_author_mentions(rows)), rel=0.03)


def test_distinct_authors(spark, data_dir):
    groups = {
        ("publisher", name): rows
        for name, rows in load_grouped_rows(data_dir, "publisher").items()
    }
    groups["all", None] = load_rows(data_dir, "articles")
    result = estimates.approx_distinct_authors(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in result} == {
        key: (len(rows), approx_author_count(rows)) for key, rows in groups.items()
    }


def test_authors_to_date(spark, data_dir):
    by_year = load_grouped_rows(data_dir, "year")
    expected = []
    cumulative_rows = []
    for year in sorted(by_year.keys() - {None}):
        cumulative_rows += by_year[year]
        expected.append(
            (
                year,
                approx_author_count(by_year[year]),
                approx_author_count(cumulative_rows),
            )
        )
    assert (
        sorted(estimates.approx_authors_to_date(spark, data_dir).collect()) == expected
    )


def test_large_sketches_are_bounded_mergeable_and_ignore_duplicates(spark):
    articles = spark.range(300_000).select(
        (col("id") % 3).alias("year"), array(struct("id")).alias("authors")
    )
    baseline_df = sketches.build_author_sketches(articles, "year")
    duplicated_df = sketches.build_author_sketches(
        articles.union(articles).repartition(5), "year"
    )
    assert to_multiset(
        sketches.estimate_cumulative_authors(baseline_df)
    ) == to_multiset(sketches.estimate_cumulative_authors(duplicated_df))
    assert all(len(row.sketch) < 140_000 for row in baseline_df.collect())
    assert sketches.estimate_authors_between(baseline_df, 1, 2).first()[
        0
    ] == pytest.approx(200_000, rel=0.03)


def test_top_authors(spark, data_dir):
    counts = brute_force.count_author_mentions(load_rows(data_dir, "articles"))
    total = counts.total()
    result = {
        row.id: row[1:]
        for row in estimates.approx_top_authors(spark, data_dir).collect()
    }
    assert result.keys() >= {
        author for author, n in counts.items() if n >= 0.002 * total
    }
    assert result.keys() <= {
        author for author, n in counts.items() if n >= 0.001 * total
    }
    assert result == {author: (counts[author], total) for author in result}


def test_citation_quantiles(spark, data_dir):
    citations_by_year = {
        year: sorted(
            n for row in rows if (n := row["n_citation"]) is not None and n >= 0
        )
        for year, rows in load_grouped_rows(data_dir, "year").items()
    }
    result = estimates.approx_citation_quantiles(spark, data_dir).collect()
    assert {row.year for row in result} == {
        year for year, values in citations_by_year.items() if values
    }
    for year, n_rows, *quantiles in result:
        assert n_rows == len(citations_by_year[year])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, n in enumerate(citations_by_year[year], 1)
                if n == estimate
            ]
            assert (
                min(abs(rank - probability * n_rows) for rank in ranks)
                <= 0.005 * n_rows + 1
            )
