"""The three summary queries: article count, distinct author count and most prolific authors.

Each has a DataFrame ("api") and a SQL ("sql") implementation. They agree on complete data but
intentionally handle missing and conflicting values differently, as described in their docstrings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from colophon.operators.authors import leaders, with_name_and_org
from colophon.operators.relations import author_info, explode_author_ids
from colophon.operators.skew import Lookup
from colophon.workspace import checkpoint_observed

ARTICLES_VIEW = "catalog_articles"
MENTIONS_VIEW = "catalog_mentions"
AUTHOR_IDS_VIEW = "catalog_author_ids"


def create_views(articles: DataFrame) -> None:
    """Register temp views for the articles and, if available, their mentions and known author ids.

    Existing views are replaced; DataFrames already built on them keep their original input.
    """
    articles.createOrReplaceTempView(ARTICLES_VIEW)
    if "authors" in articles.columns:
        explode_author_ids(articles).createOrReplaceTempView(AUTHOR_IDS_VIEW)
        if {"name", "org"} <= set(
            articles.schema["authors"].dataType.elementType.names
        ):
            author_info(articles).createOrReplaceTempView(MENTIONS_VIEW)


def run_sql(articles: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement against the temp views of ``articles``."""
    create_views(articles)
    return articles.sparkSession.sql(statement)


def count_articles_api(articles: DataFrame) -> DataFrame:
    """Count all rows, including those with a null id."""
    return articles.agg(count("*").alias("n_articles"))


def count_articles_sql(articles: DataFrame) -> DataFrame:
    """Count the rows with a non-null id."""
    return run_sql(articles, f"SELECT count(id) AS n_articles FROM {ARTICLES_VIEW}")


def distinct_authors_api(articles: DataFrame) -> DataFrame:
    """Count distinct authors. All null ids count as one author and all null elements as another."""
    authors = articles.select(explode("authors").alias("author"))
    keys = authors.select("author.id", col("author").isNull().alias("is_absent"))
    return keys.distinct().agg(count("*").alias("n_authors"))


def distinct_authors_sql(articles: DataFrame) -> DataFrame:
    """Count the distinct authors with a non-null id."""
    return run_sql(
        articles, f"SELECT count(DISTINCT id) AS n_authors FROM {AUTHOR_IDS_VIEW}"
    )


def most_articles_api(articles: DataFrame) -> DataFrame:
    """Return the authors tied for the most mentions, with a name and org that appeared together."""
    return with_name_and_org(leaders(articles), articles)


def leaders_sql(articles: DataFrame) -> DataFrame:
    """Return the author ids tied for the most mentions, with that count as ``n_articles``."""
    return run_sql(
        articles,
        f"""
        WITH counts AS (SELECT id, count(*) AS n_articles FROM {AUTHOR_IDS_VIEW} GROUP BY id)
        SELECT * FROM counts WHERE n_articles = (SELECT max(n_articles) FROM counts)
        """,
    )


def most_articles_sql(articles: DataFrame) -> DataFrame:
    """Return the authors tied for the most mentions, each with their minimum name and org.

    Name and org are aggregated independently and may come from different mentions.
    """
    spark = articles.sparkSession
    top_authors = Lookup.of(leaders_sql(articles))
    return spark.sql(
        "SELECT id, min(name) AS name, min(org) AS org, n_articles FROM {theirs} GROUP BY ALL",
        theirs=top_authors.join_onto(spark.table(MENTIONS_VIEW), "id"),
    )


def build_summary_report(articles: DataFrame) -> DataFrame:
    """Answer all three summary queries in a single pass over the articles.

    Returns one row (top_author_id, top_count, n_rows, n_ids, n_authors) per author tied for the
    most mentions, or one row with a null author if no mention has an id.
    """
    # Prepend a null to each article's author ids so that the null group counts the articles.
    author_ids = array_prepend(
        coalesce(array_compact("authors.id"), array()), lit(None)
    )
    is_author = isnotnull("author_id")
    group_size = col("n")
    counts, metrics = checkpoint_observed(
        articles.select("id", explode(author_ids).alias("author_id"))
        .groupBy("author_id")
        .agg(count("*").alias("n"), count("id").alias("n_with_id")),
        top_count=F.max(when(is_author, group_size)),
        n_rows=F.max(when(~is_author, group_size)),
        n_ids=F.max(when(~is_author, col("n_with_id"))),
        n_authors=count("author_id"),
    )
    if metrics["n_authors"]:
        top_authors = counts.filter(
            is_author & (group_size == metrics["top_count"])
        ).select("author_id", "n")
    else:
        top_authors = articles.sparkSession.sql("SELECT bigint(NULL), bigint(NULL)")
    return top_authors.toDF("top_author_id", "top_count").withColumns(
        {
            name: lit(metrics[name]).cast("bigint")
            for name in ("n_rows", "n_ids", "n_authors")
        }
    )
