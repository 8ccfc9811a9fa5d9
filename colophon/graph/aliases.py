"""Entity resolution for author ids, based on manually labelled pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit

from colophon.graph.traversal import connected_components
from colophon.operators.authors import mention_counts
from colophon.operators.skew import salted_join
from colophon.workspace import checkpoint


def compute_vote_margins(labels: DataFrame) -> DataFrame:
    """Return (author_a, author_b, margin) per unordered pair, with author_a < author_b.

    ``margin`` is the number of match labels minus the number of non-match labels.
    """
    return (
        labels.filter(
            col("same_person").isin(0, 1) & (col("author_a") != col("author_b"))
        )
        .groupBy(
            least("author_a", "author_b").alias("author_a"),
            greatest("author_a", "author_b").alias("author_b"),
        )
        .agg(F.sum(2 * col("same_person") - 1).alias("margin"))
    )


def merge_aliases(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (id, person_id, n_ids, n_articles) for every mentioned author id.

    A person is a connected component of the pairs matched by majority vote, including ids with no
    mentions. ``person_id`` is its smallest id, and ``n_articles`` sums the mentions of all its ids.
    """
    match_edges = compute_vote_margins(labels).filter(col("margin") > 0).drop("margin")
    authors = checkpoint(
        mention_counts(articles).join(connected_components(match_edges), "id", "left")
    )
    singletons = authors.filter(isnull("component_id")).select(
        "id",
        col("id").alias("person_id"),
        lit(1).cast("bigint").alias("n_ids"),
        "n_articles",
    )
    matched = authors.dropna(subset="component_id")
    totals = matched.groupBy("component_id").agg(F.sum("n_articles").alias("total"))
    with_totals = salted_join(matched, totals, "component_id")
    return singletons.union(
        with_totals.select("id", "component_id", "component_size", "total")
    )
