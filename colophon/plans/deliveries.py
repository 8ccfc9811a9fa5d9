"""Apply the feed as a single batch to stored copies of the catalog and its derived tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, unix_seconds

from colophon.jobs import deliveries, history
from colophon.plans import shared_sql as sql
from colophon.schemas import RECORD_SCHEMA
from colophon.sources.snapshots import publish
from colophon.sources.tables import read_articles, read_table
from colophon.workspace import scratch_path


def articles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated articles into a stored copy of the catalog.

    An id's latest version replaces all its existing rows; appending would create a duplicate.
    """
    output_dir = scratch_path(spark, "upsert")
    publish(read_articles(spark, data_dir), f"{output_dir}/articles")
    feed = read_table(spark, data_dir, "article_feed")
    return deliveries.upsert_articles(
        feed, f"{output_dir}/articles", f"{output_dir}/quarantine"
    )


MERGED_ARTICLES_SQL = f"""
WITH {sql.LATEST}
SELECT *, 'kept' AS action FROM articles ANTI JOIN latest USING (id)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM articles) THEN 'updated' ELSE 'inserted' END
FROM ({sql.select_with_table_schema("latest")})"""


def author_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-author counts, then refresh them incrementally from the feed.

    Only the mentions that the batch removes and adds are counted, but the result matches a full
    recomputation.
    """
    counts_path = scratch_path(spark, "author-counts")
    articles = read_articles(spark, data_dir)
    deliveries.write_author_counts(articles, counts_path)
    feed = read_table(spark, data_dir, "article_feed")
    return deliveries.refresh_author_counts(feed, articles, counts_path)


REFRESHED_COUNTS_SQL = f"""
WITH {sql.LATEST}, entries AS (
    SELECT unnest(authors) AS author, true AS is_old, id IN (SELECT id FROM latest) AS is_replaced
    FROM articles
    UNION ALL SELECT unnest(authors), false, false FROM latest)
SELECT author.id AS id, count(*) FILTER (is_old) AS old_count,
       count(*) FILTER (is_replaced) AS n_removed, count(*) FILTER (NOT is_old) AS n_added,
       old_count - n_removed + n_added AS new_count
FROM entries WHERE author.id IS NOT NULL GROUP BY 1"""


def author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts of the feed's new articles into a stored copy of the author profiles.

    Existing profiles have their counts incremented and missing profiles are inserted. Updates to
    articles already in the catalog are not counted.
    """
    profiles_path = scratch_path(spark, "profiles")
    publish(read_table(spark, data_dir, "author_responses"), profiles_path)
    feed = read_table(spark, data_dir, "article_feed")
    articles = read_articles(spark, data_dir)
    return deliveries.upsert_profiles(feed, articles, profiles_path).drop("response")


MERGED_PROFILE_COUNTS_SQL = f"""
WITH {sql.LATEST}, added AS (
    SELECT author.id AS author_id, count(*) AS n
    FROM (SELECT unnest(authors) AS author FROM latest ANTI JOIN articles USING (id))
    WHERE author.id IS NOT NULL GROUP BY ALL)
SELECT author_id,
       coalesce(try_cast(regexp_extract(response, '"numArticles":"([0-9]{{1,9}})"', 1) AS BIGINT),
                0) AS old_count,
       coalesce(n, 0) AS n_added, old_count + n_added AS n_articles,
       CASE WHEN s.author_id IS NULL THEN 'inserted' WHEN n > 0 THEN 'updated' ELSE 'kept' END
           AS action
FROM author_responses s FULL JOIN added USING (author_id)"""


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's article versions and return their validity intervals and changed fields.

    Unlike an upsert, this SCD Type 2 history retains old versions for point-in-time queries.
    """
    feed = read_table(spark, data_dir, "article_feed")
    return history.record_delivery(feed, scratch_path(spark, "history")).select(
        "id", "version_no", "update_id", "valid_from", "valid_to", "changed_fields"
    )


_CHANGED_FIELDS = ", ".join(
    f"""CASE WHEN "{name}" IS DISTINCT FROM lag("{name}") OVER in_time THEN '{name}' END"""
    for name in sorted(RECORD_SCHEMA.names)
)

ARTICLE_VERSIONS_SQL = f"""
WITH effective AS (
    SELECT * FROM article_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1),
compared AS (
    SELECT id, update_id, changed_at, row_number() OVER in_time = 1 AS is_first,
           [{_CHANGED_FIELDS}] AS fields
    FROM effective WINDOW in_time AS (PARTITION BY id ORDER BY changed_at))
SELECT id, (row_number() OVER changes)::INT AS version_no, update_id, changed_at AS valid_from,
       lead(changed_at) OVER changes AS valid_to,
       [name FOR name IN fields IF name IS NOT NULL AND NOT is_first] AS changed_fields
FROM compared WHERE is_first OR list_count(fields) > 0
WINDOW changes AS (PARTITION BY id ORDER BY changed_at)"""


def author_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's article count, author count and top authors as of its midpoint in time.

    This reproduces a past report from the stored history, excluding later updates.
    """
    feed = read_table(spark, data_dir, "article_feed")
    history_path = scratch_path(spark, "history")
    history.record_delivery(feed, history_path)
    epoch_seconds = unix_seconds(col("changed_at").cast("timestamp"))
    (midpoint,) = feed.agg(
        shiftright(F.min(epoch_seconds) + F.max(epoch_seconds), 1)
    ).first()
    return history.summary_metrics_as_of(
        spark, history_path, datetime.fromtimestamp(midpoint or 0, UTC)
    )


MIDPOINT_SUMMARY_SQL = """
WITH timed AS (SELECT *, floor(epoch(changed_at))::BIGINT AS at_second FROM article_feed),
state AS (
    SELECT * FROM timed WHERE id IS NOT NULL
    AND epoch(changed_at) <= (SELECT (min(at_second) + max(at_second)) >> 1 FROM timed)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1),
counts AS (
    SELECT author.id AS top_author_id, count(*) AS top_count
    FROM (SELECT unnest(authors) AS author FROM state) WHERE author.id IS NOT NULL GROUP BY ALL)
SELECT counts.*, (SELECT count(*) FROM state) AS n_articles, n_authors
FROM (SELECT count(*) AS n_authors, max(top_count) AS most FROM counts)
LEFT JOIN counts ON top_count = most"""
