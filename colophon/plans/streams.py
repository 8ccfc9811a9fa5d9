"""Queries that run each streaming job over the full feed from a new checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from colophon.plans import shared_sql as sql
from colophon.session import choose_partition_count
from colophon.sources.filesystem import Location
from colophon.sources.tables import read_articles, table_path
from colophon.streaming.articles import LatestArticles, UpdateArchive
from colophon.streaming.authors import CitationAlerts, Leaderboard, NewAuthors
from colophon.streaming.feed import FeedJob, read_feed
from colophon.streaming.totals import CatalogTotals, HourlyProgress
from colophon.workspace import scratch_path

_MIN_PARTITION_BYTES = 256 * 1024


def _run(job: FeedJob, data_dir: str) -> DataFrame:
    spark = job.spark
    path = table_path(data_dir, "article_feed")
    n_partitions = choose_partition_count(
        spark, Location(spark, path).size(), _MIN_PARTITION_BYTES
    )
    return job.catch_up(read_feed(spark, path), n_partitions)


def stream_append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every update exactly once, despite redeliveries and restarts."""
    return _run(UpdateArchive(spark, scratch_path(spark, "archive")), data_dir)


DISTINCT_UPDATES_SQL = f"WITH {sql.UPDATES} SELECT * FROM updates"


def stream_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each article from out-of-order updates."""
    return _run(LatestArticles(spark, scratch_path(spark, "latest")), data_dir)


LATEST_ARTICLES_SQL = f"""
WITH {sql.LATEST} SELECT {sql.RECORD_FIELDS}, update_id, changed_at FROM latest"""


def stream_catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact running counts of updates, articles and authors, per type and overall."""
    return _run(CatalogTotals(spark, scratch_path(spark, "totals")), data_dir)


FEED_TOTALS_SQL = """
SELECT ['type', 'all'][grouping(doc_type) + 1] AS level, doc_type,
       count(DISTINCT update_id) AS n_updates, count(DISTINCT id) AS n_articles,
       count(DISTINCT author.id) AS n_authors
FROM (SELECT doc_type, update_id, id FROM article_feed
      UNION ALL BY NAME SELECT doc_type, unnest(authors) AS author FROM article_feed)
GROUP BY ROLLUP (doc_type) HAVING n_updates > 0"""


def stream_hourly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor ingestion by counting updates, mentions and late arrivals per event-time hour."""
    return _run(HourlyProgress(spark, scratch_path(spark, "progress")), data_dir)


HOURLY_PROGRESS_SQL = f"""
WITH {sql.UPDATES}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, count(*) AS n_updates,
       count(*) FILTER (id IS NULL) AS n_without_id,
       coalesce(sum(len(authors)), 0)::BIGINT AS n_mentions,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM updates GROUP BY ALL"""


def stream_most_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a top-ten author leaderboard as updates add and remove mentions."""
    return _run(Leaderboard(spark, scratch_path(spark, "leaderboard"), k=10), data_dir)


LEADERBOARD_SQL = f"""
WITH {sql.LATEST}
SELECT author.id AS id, count(*) AS n_articles,
       (rank() OVER (ORDER BY n_articles DESC))::INT AS author_rank
FROM (SELECT unnest(authors) AS author FROM latest)
WHERE author.id IS NOT NULL GROUP BY 1 QUALIFY author_rank <= 10"""


def stream_new_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register authors who appear in the feed but not in the catalog."""
    catalog_df = read_articles(spark, data_dir)
    return _run(
        NewAuthors(spark, scratch_path(spark, "new-authors"), catalog_df), data_dir
    )


NEW_AUTHORS_SQL = f"""
WITH {sql.COUNTS}
SELECT author.id AS id, changed_at AS first_changed_at, article_id AS first_article_id,
       author.name AS name, author.org AS org
FROM (SELECT update_id, changed_at, id AS article_id, unnest(authors) AS author,
             generate_subscripts(authors, 1) AS place FROM article_feed)
WHERE author.id IS NOT NULL AND author.id NOT IN (SELECT id FROM counts)
QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY changed_at, update_id, place) = 1"""


def stream_citation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per catalog author for each new citation of their work in the feed.

    A citation is new if it is not in the catalog. Alerts are not retracted if a later update
    removes the citation.
    """
    catalog_df = read_articles(spark, data_dir)
    return _run(
        CitationAlerts(spark, scratch_path(spark, "alerts"), catalog_df), data_dir
    )


CITATION_ALERTS_SQL = f"""
WITH {sql.AUTHORSHIP}, {sql.LINKS}, fresh AS (
    SELECT id AS citing_id, unnest("references") AS cited_id FROM article_feed
    EXCEPT SELECT * FROM links)
SELECT author_id, cited_id, citing_id
FROM fresh JOIN authorship ON article_id = cited_id WHERE citing_id <> cited_id"""
