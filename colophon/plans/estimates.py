"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs import exports
from colophon.operators import sketches
from colophon.sources.tables import read_articles
from colophon.workspace import scratch_path


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors, overall and per publisher."""
    return sketches.estimate_authors_by_publisher(read_articles(spark, data_dir))


def approx_authors_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly author sketches and estimate cumulative distinct authors from them alone."""
    articles = read_articles(spark, data_dir)
    yearly_sketches = exports.write_yearly_sketches(
        articles, scratch_path(spark, "yearly-sketches")
    )
    return sketches.estimate_cumulative_authors(yearly_sketches)


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the authors with at least 0.2% of all mentions, without counting every author."""
    return sketches.prolific_authors(
        read_articles(spark, data_dir), share=0.002, error=0.001
    )


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per year."""
    return sketches.citation_quantiles(read_articles(spark, data_dir))
