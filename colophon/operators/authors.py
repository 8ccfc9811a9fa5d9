"""Aggregate author mentions into one row per author, and look up mentions by author."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, count_distinct, lit

from colophon.functions.rows import first_name_and_org
from colophon.operators.ranking import filter_max_rows
from colophon.operators.relations import (
    article_author_bridge,
    identified_authors,
    explode_author_ids,
    mentions,
)
from colophon.operators.skew import Lookup


def mention_counts(articles: DataFrame) -> DataFrame:
    """Return (id, n_articles) per author id. An author listed twice on an article counts twice."""
    return (
        explode_author_ids(articles).groupBy("id").agg(count("*").alias("n_articles"))
    )


def article_counts(articles: DataFrame) -> DataFrame:
    """Return ``mention_counts`` plus ``n_distinct_articles``, which counts each article once."""
    return (
        article_author_bridge(articles)
        .filter(col("author_id").isNotNull())
        .groupBy(col("author_id").alias("id"))
        .agg(
            count("*").alias("n_articles"),
            count_distinct("article_id").alias("n_distinct_articles"),
        )
    )


def leaders(articles: DataFrame) -> DataFrame:
    """Return the ``mention_counts`` rows with the highest count, including ties."""
    return filter_max_rows(mention_counts(articles), "n_articles")


def _deduplicate_authors(authors: DataFrame) -> DataFrame:
    grouped_df = authors.groupBy("id").agg(
        first_name_and_org().alias("first"), count("*").alias("n_articles")
    )
    return grouped_df.select("id", "first.name", "first.org", "n_articles")


def build_author_master(articles: DataFrame) -> DataFrame:
    """Return (id, name, org, n_articles) per author id, with name and org from the same mention."""
    return _deduplicate_authors(identified_authors(articles))


def with_name_and_org(selected_df: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the ``build_author_master`` rows for the ids in ``selected_df``.

    Only the selected authors' strings are compared and shuffled.
    """
    id_lookup = Lookup.of(selected_df.select("id"))
    return _deduplicate_authors(
        id_lookup.join_onto(identified_authors(articles), "id", "left_semi")
    )


def authors_with_count(articles: DataFrame, n_articles: int) -> DataFrame:
    """Return the ``build_author_master`` rows for authors with exactly ``n_articles`` mentions."""
    selected_df = mention_counts(articles).filter(col("n_articles") == n_articles)
    return with_name_and_org(selected_df, articles)


def smallest_attributes(articles: DataFrame) -> DataFrame:
    """Return the minimum name and minimum org per author id, so any mention can fill a null."""
    return (
        identified_authors(articles)
        .groupBy("id")
        .agg(F.min("name").alias("name"), F.min("org").alias("org"))
    )


def publication_lists(articles: DataFrame, author_ids: Iterable[int]) -> DataFrame:
    """Return every mention of the given authors, with its article's id, title and year."""
    target_ids = sorted(set(author_ids))
    matched_df = articles.filter(
        arrays_overlap("authors.id", lit(target_ids).cast("array<bigint>"))
    )
    return (
        mentions(matched_df, "title", "year")
        .filter(col("author_id").isin(target_ids))
        .select("author_id", "name", "org", "article_id", "title", "year")
    )


def top_author_mentions(articles: DataFrame) -> DataFrame:
    """Return every mention of the top authors, with its article id and author position."""
    id_lookup = Lookup.of(leaders(articles).select(col("id").alias("author_id")))
    return id_lookup.join_onto(mentions(articles), "author_id", "left_semi").select(
        "author_id", "name", "org", "article_id", "author_position"
    )
