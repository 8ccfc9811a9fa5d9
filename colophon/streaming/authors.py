"""Streaming jobs that track the authors of incoming articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from colophon.operators.ranking import top_k_per_group
from colophon.operators.relations import (
    authorship,
    find_hot_ids,
    links,
    explode_references,
    explode_author_ids,
    mentions,
)
from colophon.operators.skew import salted_join
from colophon.operators.updates import latest_versions
from colophon.streaming.feed import FeedJob, deduplicate_stream
from colophon.streaming.tables import MergedTable, sum_by_keys
from colophon.workspace import checkpoint, checkpoint_counted

# The leaderboard tracks this many times as many ranks as it returns.
_RESERVE_FACTOR = 4


class Leaderboard(FeedJob):
    """Maintains the authors ranked up to ``k`` by mentions in the latest version of each article.

    Each batch subtracts the mentions of superseded versions and adds those of the new ones,
    looking up only its own articles and authors. Ranks are stored for a candidate set: all authors
    at or above a count threshold. Only changed authors can enter or leave that set. A full scan of
    the counts is needed only if corrections leave fewer than ``k`` candidates.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        super().__init__(spark, path)
        self._k = k
        byline_schema = "id bigint, changed_at timestamp, update_id bigint, author_ids array<bigint>"
        count_schema = "id bigint, n_articles bigint"
        self._bylines = MergedTable(
            spark, f"{path}/bylines", byline_schema, latest_versions, key="id"
        )
        self._counts = MergedTable(
            spark, f"{path}/counts", count_schema, sum_by_keys("id"), key="id"
        )
        self._board = MergedTable(
            spark, f"{path}/board", f"{count_schema}, author_rank int"
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        author_ids = col("authors.id").alias("author_ids")
        bylines = feed.select("id", "changed_at", "update_id", author_ids)
        return bylines.writeStream.foreachBatch(self._apply)

    def _apply(self, bylines: DataFrame, batch_id: int) -> None:
        def to_deltas(versions: DataFrame, delta: int) -> DataFrame:
            ids = versions.select(explode("author_ids").alias("id")).dropna()
            return ids.withColumn("n_articles", lit(delta).cast("bigint"))

        incoming = checkpoint(latest_versions(bylines))
        previous = self._bylines.look_up(incoming, before=batch_id)
        latest = latest_versions(previous.unionByName(incoming))
        deltas = checkpoint(
            sum_by_keys("id")(to_deltas(latest, 1).union(to_deltas(previous, -1)))
        )
        self._counts.upsert(deltas, batch_id)
        self._bylines.upsert(incoming, batch_id)
        candidates = self._contenders(deltas, batch_id)
        ranked = top_k_per_group(
            candidates, [], "n_articles", _RESERVE_FACTOR * self._k, "author_rank"
        )
        # Most authors may tie for the last rank, so store it only if it is within the top k.
        rank = col("author_rank")
        should_store = (rank <= self._k) | (rank < ranked.agg(F.max(rank)).scalar())
        self._board.replace(ranked.filter(should_store), batch_id)

    def _contenders(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Return (id, n_articles) of the candidates, or of all authors if fewer than ``k`` remain."""
        n_articles = col("n_articles")
        previous = self._board.read_unmerged(before=batch_id).drop("author_rank")
        if threshold := previous.agg(F.min(n_articles)).first()[0]:
            changed = self._counts.look_up(deltas).filter(n_articles >= threshold)
            unchanged = previous.join(deltas, "id", "left_anti")
            candidates, n_candidates = checkpoint_counted(unchanged.union(changed))
            if n_candidates >= self._k:
                return candidates
        return self._counts.read().filter(n_articles > 0)

    def result(self) -> DataFrame:
        return self._board.read().filter(col("author_rank") <= self._k)


def _get_earliest_per_author(appearances: DataFrame) -> DataFrame:
    value_cols = [column for column in appearances.columns if column != "author_id"]
    first = min_by(
        struct(*value_cols), struct("changed_at", "update_id", "author_position")
    )
    return (
        appearances.groupBy("author_id")
        .agg(first.alias("first"))
        .select("author_id", "first.*")
    )


class NewAuthors(FeedJob):
    """Records authors missing from the static catalog, each with their earliest update."""

    _SCHEMA = (
        "author_id bigint, changed_at timestamp, update_id bigint, author_position int,"
        " article_id bigint, name string, org string"
    )

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame):
        super().__init__(spark, path)
        self._catalog = catalog
        self._authors = MergedTable(
            spark, f"{path}/authors", self._SCHEMA, _get_earliest_per_author
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        known_ids = self._pin(
            explode_author_ids(self._catalog).toDF("author_id").distinct(), "author_id"
        )

        def upsert_new_authors(appearances: DataFrame, batch_id: int) -> None:
            incoming = checkpoint(_get_earliest_per_author(appearances))
            self._authors.upsert(known_ids.lacking(incoming), batch_id)

        mentions_with_id = mentions(feed, "changed_at", "update_id").dropna(
            subset="author_id"
        )
        return mentions_with_id.writeStream.foreachBatch(upsert_new_authors)

    def result(self) -> DataFrame:
        return self._authors.read().select(
            col("author_id").alias("id"),
            col("changed_at").alias("first_changed_at"),
            col("article_id").alias("first_article_id"),
            "name",
            "org",
        )


class CitationAlerts(FeedJob):
    """Appends one alert per cited catalog author for each citation not already in the catalog."""

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame):
        super().__init__(spark, path)
        self._catalog = catalog
        schema = "author_id bigint, cited_id bigint, citing_id bigint"
        self._alerts = MergedTable(spark, f"{path}/alerts", schema)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        known_citations = self._pin(links(self._catalog), ["citing_id", "cited_id"])
        bylines = self._pin(
            authorship(self._catalog).toDF("cited_id", "author_id"),
            "cited_id",
            find_hot_ids(self._catalog, "authors.id"),
        )

        def append_alerts(citations: DataFrame, batch_id: int) -> None:
            new_citations = checkpoint(known_citations.lacking(checkpoint(citations)))
            cited_authors = bylines.join(new_citations.select("cited_id").distinct())
            self._alerts.append(
                salted_join(new_citations, cited_authors, "cited_id"), batch_id
            )

        references = explode_references(feed).filter(
            col("citing_id") != col("cited_id")
        )
        return (
            deduplicate_stream(references)
            .writeStream.outputMode("update")
            .foreachBatch(append_alerts)
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
