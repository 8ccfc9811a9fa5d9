"""Flatten the nested catalog into relational tables.

The catalog has no primary key: an id may have several rows, identical or not, or may be null. There
are thus two ways to count. A *mention* is one element of ``authors`` in any row, including
duplicates. *Authorship* and *links* are sets of distinct id pairs, unaffected by duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    posexplode,
    transform,
    xxhash64,
)

from colophon.functions.rows import list_length
from colophon.operators.skew import HotKeys


def author_elements(articles: DataFrame) -> DataFrame:
    """Return one row (article_id, author) per mention, including null ``author`` elements."""
    return articles.select(
        col("id").alias("article_id"), explode("authors").alias("author")
    )


def mentions(articles: DataFrame, *article_columns: Column | str) -> DataFrame:
    """Return one row (article_id, author_position, author_id, name, org) per mention.

    Positions start at 1. A null element still occupies a position and has null fields.
    """
    exploded = articles.select("*", posexplode("authors").alias("_index", "_author"))
    return exploded.select(
        col("id").alias("article_id"),
        (col("_index") + 1).alias("author_position"),
        col("_author.id").alias("author_id"),
        "_author.name",
        "_author.org",
        *article_columns,
    )


def author_info(articles: DataFrame, *article_columns: str) -> DataFrame:
    """Return one row (id, name, org) per mention, without deduplicating."""
    exploded = articles.select(explode("authors").alias("_author"), *article_columns)
    return exploded.select(
        "_author.id", "_author.name", "_author.org", *article_columns
    )


def identified_authors(articles: DataFrame, *article_columns: str) -> DataFrame:
    """Return the rows of ``author_info`` with a non-null id."""
    return author_info(articles, *article_columns).filter(col("id").isNotNull())


def explode_author_ids(articles: DataFrame, *article_columns: str) -> DataFrame:
    """Return one row (id) per mention with a non-null id, without reading names or affiliations."""
    ids = articles.select(explode("authors.id").alias("id"), *article_columns)
    return ids.filter(col("id").isNotNull())


def author_id_arrays(articles: DataFrame) -> DataFrame:
    """Return each row's author ids in byline order, with a null for every unidentified author."""
    return articles.select(
        col("id").alias("article_id"), col("authors.id").alias("author_ids")
    )


def article_author_bridge(articles: DataFrame) -> DataFrame:
    """Return one row (article_id, author_id) per mention, keeping nulls and duplicates."""
    return articles.select(
        col("id").alias("article_id"), explode("authors.id").alias("author_id")
    )


def authorship(articles: DataFrame) -> DataFrame:
    """Return the distinct (article_id, author_id) pairs where both ids are non-null."""
    return article_author_bridge(articles).dropna().distinct()


def explode_references(articles: DataFrame) -> DataFrame:
    """Return (citing_id, cited_id) per reference where both are non-null, keeping duplicates."""
    return articles.select(
        col("id").alias("citing_id"), explode("references").alias("cited_id")
    ).dropna()


def links(articles: DataFrame) -> DataFrame:
    """Return distinct (citing_id, cited_id) without self-loops. Cited ids may be uncataloged."""
    return (
        explode_references(articles)
        .filter(col("citing_id") != col("cited_id"))
        .distinct()
    )


def article_facts(articles: DataFrame, **aggregates: Column) -> DataFrame:
    """Return article_id, the earliest ``year`` and any extra aggregates for each non-null id."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        articles.filter(col("id").isNotNull())
        .groupBy(col("id").alias("article_id"))
        .agg(F.min("year").alias("year"), *agg_exprs)
    )


def find_hot_ids(articles: DataFrame, *array_columns: str) -> HotKeys:
    """Find the hot ids in the relations derived from ``array_columns`` in one column-pruned scan.

    ``find_hot_ids(articles, "authors.id")`` covers both prolific authors and article ids with very
    many authors; ``"references"`` does the same for cited and citing ids.
    """
    id_arrays = []
    for array_column in array_columns:
        id_arrays.append(coalesce(array_column, array()))
        id_arrays.append(array_repeat("id", list_length(array_column)))
    ids = array_compact(concat(*id_arrays))
    return HotKeys.among(articles, transform(ids, lambda value: xxhash64(value)))
