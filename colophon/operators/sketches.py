"""Approximate aggregations that use bounded-size sketches to avoid shuffling every author id.

Distinct counts use theta sketches. They are exact for small groups and, unlike HLL estimates,
are unaffected by row order or duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from colophon.operators.relations import explode_author_ids
from colophon.workspace import checkpoint

# A sketch keeps 2**14 hashes at most (128 kB), for a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14
QUANTILE_ACCURACY = 2_000


def _union_sketches(sketch_col: str) -> Column:
    return theta_union_agg(sketch_col, SKETCH_SIZE_LOG2)


def build_author_sketches(articles: DataFrame, group_col: str) -> DataFrame:
    """Return ``n_rows`` and a mergeable ``sketch`` of author ids for each ``group_col`` value."""
    ids = articles.select(
        group_col, posexplode_outer("authors.id").alias("index", "author_id")
    )
    return ids.groupBy(group_col).agg(
        count_if(coalesce("index", lit(0)) == 0).alias("n_rows"),
        theta_sketch_agg("author_id", SKETCH_SIZE_LOG2).alias("sketch"),
    )


def estimate_authors_by_publisher(articles: DataFrame) -> DataFrame:
    """Estimate distinct authors per publisher, and overall from the union of those sketches."""
    sketches = build_author_sketches(articles, "publisher")
    per_publisher = sketches.select(lit("publisher").alias("level"), "*")
    overall = sketches.agg(
        lit("all").alias("level"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        _union_sketches("sketch").alias("sketch"),
    )
    return per_publisher.unionByName(overall, allowMissingColumns=True).select(
        "level",
        "publisher",
        "n_rows",
        theta_sketch_estimate("sketch").alias("approx_authors"),
    )


def estimate_cumulative_authors(yearly_sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct authors. The window has only one row per year."""
    cumulative_sketch = _union_sketches("sketch").over(Window.orderBy("year"))
    return yearly_sketches.select(
        "year",
        theta_sketch_estimate("sketch").alias("approx_in_year"),
        theta_sketch_estimate(cumulative_sketch).alias("approx_to_date"),
    )


def estimate_authors_between(
    yearly_sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct authors over an inclusive range of years."""
    in_range = yearly_sketches.filter(col("year").between(first_year, last_year))
    return in_range.agg(
        theta_sketch_estimate(_union_sketches("sketch")).alias("approx_authors")
    )


def prolific_authors(
    articles: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find the authors with at least ``share`` of all identified mentions.

    A frequent-items summary yields at most ``1 / error`` candidate ids, including every id whose
    share exceeds ``error``. A second scan counts the candidates and puts all others in one group.
    """
    if not 1e-4 <= error < share:
        raise ValueError("error must be at least 0.0001 and smaller than share.")
    ids = explode_author_ids(articles)
    candidates = ids.freqItems(["id"], error).select(
        explode("id_freqItems").alias("nominee")
    )
    counts = checkpoint(
        ids.join(broadcast(candidates), col("id") == col("nominee"), "left")
        .groupBy(col("nominee").alias("id"))
        .agg(count("*").alias("approx_articles"))
    )
    return (
        counts.dropna()
        .withColumn("n_mentions", counts.agg(F.sum("approx_articles")).scalar())
        .filter(col("approx_articles") >= (share + error) / 2 * col("n_mentions"))
    )


def citation_quantiles(articles: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of declared citation counts per year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "n_citation", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        articles.filter(col("n_citation") >= 0)
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
