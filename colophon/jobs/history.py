"""Article version history for point-in-time queries.

The history is a snapshot table with two datasets that are published together. ``versions`` serves
queries. ``updates`` also retains no-op updates, because a late-arriving update that sorts just
before a no-op turns it into a change.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from colophon.operators.questions import build_summary_report
from colophon.operators.skew import Lookup
from colophon.operators.versions import deduplicate_updates, versions
from colophon.schemas import RECORD_SCHEMA
from colophon.sources.snapshots import SnapshotTable, resolve_current_path
from colophon.sources.stores import read_store, write_store


def record_delivery(feed: DataFrame, history_path: str) -> DataFrame:
    """Add a delivery to the history, including late-arriving updates, and return all versions.

    Versions are recomputed only for the ids in the delivery. The operation is idempotent.
    """
    spark = feed.sparkSession
    table = SnapshotTable(spark, history_path)
    previous_snapshot = table.current()
    with table.drafting() as path:
        if previous_snapshot is None:
            updated_versions = versions(
                write_store(deduplicate_updates(feed), f"{path}/updates")
            )
        else:
            existing_updates = read_store(spark, f"{previous_snapshot.path}/updates")
            merged = deduplicate_updates(
                existing_updates.unionByName(feed.select(*existing_updates.columns))
            )
            updates = write_store(merged, f"{path}/updates")
            affected_ids = Lookup.of(feed.select("id").dropna().distinct())
            existing_versions = read_store(spark, f"{previous_snapshot.path}/versions")
            updated_versions = versions(
                affected_ids.join_onto_wide(updates, "id", "left_semi")
            ).unionByName(
                affected_ids.join_onto_wide(existing_versions, "id", "left_anti")
            )
        return write_store(updated_versions, f"{path}/versions")


def articles_as_of(
    spark: SparkSession, history_path: str, as_of: datetime
) -> DataFrame:
    """Return the article versions valid at ``as_of``, using the record schema."""
    history = read_store(spark, f"{resolve_current_path(spark, history_path)}/versions")
    is_expired = coalesce(col("valid_to") <= as_of, lit(False))
    return history.filter((col("valid_from") <= as_of) & ~is_expired).select(
        *RECORD_SCHEMA.names
    )


def summary_metrics_as_of(
    spark: SparkSession, history_path: str, as_of: datetime
) -> DataFrame:
    """Return (top_author_id, top_count, n_articles, n_authors) at time ``as_of``.

    There is one row per author tied for the most mentions, or a single row of counts if there are
    no authors.
    """
    report = build_summary_report(articles_as_of(spark, history_path, as_of))
    return report.drop("n_rows").withColumnRenamed("n_ids", "n_articles")
