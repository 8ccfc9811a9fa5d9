"""Clean author names and orgs, and find spelling conflicts per id and names shared across ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    when,
)

from colophon.functions.rows import most_frequent_value, or_zero
from colophon.functions.text import clean, match_key, name_key
from colophon.operators.relations import author_info, identified_authors
from colophon.operators.skew import salted_join
from colophon.workspace import checkpoint


def clean_field_values(articles: DataFrame, field: str) -> DataFrame:
    """Return each distinct raw ``name`` or ``org`` with its cleaned value and mention count."""
    mention_counts = (
        author_info(articles).groupBy(field).agg(count("*").alias("n_mentions"))
    )
    return mention_counts.select(
        field, clean(field).alias(f"clean_{field}"), "n_mentions"
    )


def clean_authors(articles: DataFrame) -> DataFrame:
    """Return each distinct raw (id, name, org) with ``clean_name`` and ``clean_org``."""
    return (
        articles.select(explode("authors").alias("author"))
        .filter(col("author").isNotNull())
        .select("author.id", "author.name", "author.org")
        .distinct()
        .withColumns({"clean_name": clean("name"), "clean_org": clean("org")})
    )


def find_spelling_conflicts(articles: DataFrame) -> DataFrame:
    """Find ids with multiple raw names or orgs, with raw/cleaned counts and most frequent name."""
    is_name = col("field") == "name"
    cleaned = (
        identified_authors(articles)
        .unpivot("id", ["name", "org"], "field", "raw")
        .filter(col("raw").isNotNull())
        .groupBy("id", "field", "raw")
        .count()
        .groupBy("id", "field", clean("raw").alias("cleaned"))
        .agg(count("*").alias("n_raw"), F.sum("count").alias("n_mentions"))
        .withColumn("clean_name", when(is_name, col("cleaned")))
    )
    return (
        cleaned.groupBy("id")
        .agg(
            F.sum(when(is_name, col("n_raw")).otherwise(0)).alias("n_names"),
            F.sum(when(~is_name, col("n_raw")).otherwise(0)).alias("n_orgs"),
            count_if(is_name).alias("n_clean_names"),
            count_if(~is_name).alias("n_clean_orgs"),
            most_frequent_value("clean_name", "n_mentions").alias("usual_name"),
        )
        .filter((col("n_names") > 1) | (col("n_orgs") > 1))
    )


def find_shared_names(articles: DataFrame) -> DataFrame:
    """Find names shared by two or more author ids, ignoring markers, case and spacing."""
    spellings = identified_authors(articles).groupBy("id", "name").count()
    return (
        spellings.groupBy(name_key("name").alias("name_key")).agg(
            count_distinct("id").alias("n_ids"),
            F.min("id").alias("first_id"),
            F.sum("count").alias("n_mentions"),
        )
        # Use a single predicate so that filter pushdown does not recompute the key per mention.
        .filter(when(col("n_ids") > 1, col("name_key")).isNotNull())
    )


def recover_author_ids(articles: DataFrame) -> DataFrame:
    """Match each mention without an id to known author ids by cleaned name and org.

    ``author_id`` is filled only where there is exactly one candidate. Candidates are counted per
    name and org before the join, so a common name does not cause join fan-out.
    """
    join_keys = [match_key("name").alias("name_key"), match_key("org").alias("org_key")]
    unidentified = checkpoint(
        articles.select("id", posexplode("authors").alias("index", "author"))
        .filter(col("author").isNotNull() & col("author.id").isNull())
        .select("id", "index", "author.name", "author.org")
        .select("id", "index", *join_keys)
    )
    candidates = (
        identified_authors(articles)
        .dropna()
        .groupBy(*join_keys)
        .agg(count_distinct("id").alias("n_candidates"), F.min("id").alias("candidate"))
    )
    return salted_join(
        unidentified, candidates, ["name_key", "org_key"], "left"
    ).select(
        col("id").alias("article_id"),
        (col("index") + 1).alias("author_position"),
        or_zero("n_candidates"),
        when(col("n_candidates") == 1, col("candidate")).alias("author_id"),
    )
