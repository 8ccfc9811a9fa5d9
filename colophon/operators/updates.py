"""Apply a change feed of new and corrected articles to the catalog and its derived tables.

Each feed row is a full snapshot of an article. The latest version has the greatest
``changed_at``, with ties broken by the greatest ``update_id``, so duplicate deliveries and arrival
order have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, max_by, struct, when

from colophon.functions.profiles import profile_count, profile_json
from colophon.functions.rows import or_zero
from colophon.operators.authors import build_author_master
from colophon.operators.records import conform_to_schema
from colophon.operators.relations import explode_author_ids
from colophon.operators.skew import Lookup
from colophon.schemas import TABLE_SCHEMA
from colophon.workspace import checkpoint


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest row for each non-null id, with all of the feed's columns."""
    version = struct(*(column for column in feed.columns if column != "id"))
    latest = max_by(version, struct("changed_at", "update_id")).alias("latest")
    deduplicated = feed.dropna(subset="id").groupBy("id").agg(latest)
    return deduplicated.select("id", "latest.*").select(*feed.columns)


def latest_author_lists(feed: DataFrame) -> DataFrame:
    """Return ``latest_versions`` with only the id, version and author columns."""
    return latest_versions(feed.select("id", "changed_at", "update_id", "authors"))


def merge_articles(articles: DataFrame, feed: DataFrame) -> tuple[DataFrame, Lookup]:
    """Upsert the latest feed version of each id into the catalog, replacing all rows for that id.

    Also returns an (id, action) lookup that marks each feed id as updated or inserted.
    Unchanged rows, the bulk of a catalog, skip the shuffle even if the feed has millions of ids.
    """
    latest = checkpoint(conform_to_schema(latest_versions(feed), TABLE_SCHEMA))
    existing_ids = articles.select("id", lit("updated").alias("action")).distinct()
    actions = Lookup.of(
        latest.select("id")
        .join(existing_ids, "id", "left")
        .fillna("inserted", "action")
    )
    unchanged = actions.join_onto_wide(
        articles.select(*TABLE_SCHEMA.names), "id", "left_anti"
    )
    return unchanged.unionByName(latest), actions


def refresh_counts(
    counts: DataFrame, articles: DataFrame, feed: DataFrame
) -> DataFrame:
    """Incrementally update the per-author ``counts`` (id, n_articles) of ``articles`` from a feed.

    Only mentions in replaced and incoming rows are counted. Authors who drop to 0 are retained.
    """
    latest = checkpoint(latest_author_lists(feed))
    replaced = Lookup.of(latest.select("id")).join_onto_wide(
        articles.select("id", col("authors.id").alias("author_ids")), "id", "left_semi"
    )
    removed = replaced.select(explode("author_ids").alias("id")).dropna()
    added = explode_author_ids(latest)
    counts_and_deltas = (
        counts.select("id", col("n_articles").alias("old_count"))
        .unionByName(removed.withColumn("n_removed", lit(1)), allowMissingColumns=True)
        .unionByName(added.withColumn("n_added", lit(1)), allowMissingColumns=True)
    )
    count_columns = ["old_count", "n_removed", "n_added"]
    return (
        counts_and_deltas.groupBy("id")
        .agg(*(F.sum(or_zero(column)).alias(column) for column in count_columns))
        .withColumn("new_count", col("old_count") - col("n_removed") + col("n_added"))
    )


def merge_profiles(
    responses: DataFrame, articles: DataFrame, feed: DataFrame
) -> DataFrame:
    """Upsert author profiles, adding the counts of feed articles that are not yet in the catalog.

    Authors of such articles get a new ``response``, with a name and org from those articles. All
    other responses are unchanged.
    """
    new_articles = latest_author_lists(feed).join(
        articles.select("id").distinct(), "id", "left_anti"
    )
    updates = build_author_master(new_articles).toDF(
        "author_id", "name", "org", "n_added"
    )
    existing = responses.select("author_id", "response", lit(True).alias("is_stored"))
    merged = existing.join(updates, "author_id", "full").withColumns(
        {"old_count": profile_count("response"), "n_added": or_zero("n_added")}
    )
    n_articles = col("old_count") + col("n_added")
    has_new_articles = col("n_added") > 0
    action = when(isnull("is_stored"), "inserted").when(has_new_articles, "updated")
    new_response = profile_json("name", "org", n_articles, col("author_id"))
    return merged.select(
        "author_id",
        "old_count",
        "n_added",
        n_articles.alias("n_articles"),
        action.otherwise("kept").alias("action"),
        when(has_new_articles, new_response)
        .otherwise(col("response"))
        .alias("response"),
    )
