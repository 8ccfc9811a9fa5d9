"""JSON profiles for mentions and authors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from colophon.functions.profiles import profile_json
from colophon.operators.authors import build_author_master
from colophon.operators.relations import author_elements


def build_mention_profiles(articles: DataFrame) -> DataFrame:
    """Build an author profile with an article count of 1 for every non-null mention."""
    mentions = author_elements(articles).filter(col("author").isNotNull())
    return mentions.select(
        "article_id",
        col("author.id").alias("author_id"),
        profile_json("author.name", "author.org", lit(1)).alias("profile"),
    )


def build_author_profiles(articles: DataFrame) -> DataFrame:
    """Return (id, n_articles, profile) for each author id."""
    profile = profile_json("name", "org", col("n_articles"), col("id"))
    return build_author_master(articles).select(
        "id", "n_articles", profile.alias("profile")
    )


def get_profiles_with_fallback(articles: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each author's stored response, falling back to a profile with an article count of 0.

    Empty or malformed responses are returned as is. ``responses`` has at most one row
    (author_id, response) per author.
    """
    stored_responses = responses.select(col("author_id").alias("id"), "response")
    fallback_profile = profile_json("name", "org", lit(0), col("id"))
    return (
        build_author_master(articles)
        .join(stored_responses, "id", "left")
        .select(
            "id",
            col("response").isNotNull().alias("is_stored"),
            coalesce("response", fallback_profile).alias("profile"),
        )
    )
