"""Apply a delivery of new and corrected articles to stored tables.

Snapshot tables are published atomically, so an interrupted job leaves each in its old or new state.
Reapplying a delivery would double-count it, so versions of the count tables are labelled with their
delivery id, and deliveries that have already been applied are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnull, xxhash64

from colophon.operators import updates
from colophon.operators.authors import mention_counts
from colophon.sources.snapshots import SnapshotTable, publish
from colophon.sources.stores import read_store


def compute_delivery_id(feed: DataFrame) -> str:
    """Return a deterministic id for the updates in ``feed``, ignoring order and duplicates."""
    n_updates, digest = (
        feed.select("update_id")
        .distinct()
        .agg(count("*"), F.hex(bit_xor(xxhash64("update_id"))))
        .first()
    )
    return f"delivery_{n_updates}_{digest or 0}"


def _apply_idempotently(
    feed: DataFrame, table_path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    spark = feed.sparkSession
    table = SnapshotTable(spark, table_path)
    delivery_id = compute_delivery_id(feed)
    if existing_snapshot := table.labelled(delivery_id):
        return read_store(spark, existing_snapshot.path)
    return table.publish(transform(table.read()), delivery_id)


def upsert_articles(
    feed: DataFrame, catalog_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert a delivery into the catalog published at ``catalog_path``.

    Returns the merged table with an ``action`` column, not persisted, that shows whether this
    delivery kept, updated or inserted the row. Updates without an article id cannot be merged. The
    quarantine table accumulates them across deliveries, deduplicated by ``update_id``.
    """
    spark = feed.sparkSession
    quarantine = SnapshotTable(spark, quarantine_path)
    catalog = SnapshotTable(spark, catalog_path)
    rejected = feed.filter(isnull("id"))
    if quarantine.current():
        rejected = quarantine.read().unionByName(rejected)
    quarantine.publish(rejected.dropDuplicates(["update_id"]))
    merged, actions = updates.merge_articles(catalog.read(), feed)
    published = catalog.publish(merged, "merged")
    return actions.join_onto_wide(published, "id", "left").fillna("kept", "action")


def write_author_counts(articles: DataFrame, counts_path: str) -> DataFrame:
    """Recompute every author's mention count and publish the result as (id, new_count)."""
    return publish(mention_counts(articles).toDF("id", "new_count"), counts_path)


def refresh_author_counts(
    feed: DataFrame, articles: DataFrame, counts_path: str
) -> DataFrame:
    """Incrementally update the stored counts; ``articles`` is the catalog before the delivery.

    The stored rows include the deltas: (id, old_count, n_removed, n_added, new_count).
    """

    def refresh(stored: DataFrame) -> DataFrame:
        counts = stored.select("id", col("new_count").alias("n_articles"))
        return updates.refresh_counts(counts, articles, feed)

    return _apply_idempotently(feed, counts_path, refresh)


def upsert_profiles(
    feed: DataFrame, articles: DataFrame, profiles_path: str
) -> DataFrame:
    """Merge a delivery's new articles into the profile store published at ``profiles_path``.

    ``articles`` is the catalog before the delivery.
    """
    return _apply_idempotently(
        feed,
        profiles_path,
        lambda stored: updates.merge_profiles(stored, articles, feed),
    )
