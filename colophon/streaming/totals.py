"""Streaming jobs that maintain running totals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from colophon.functions.rows import list_length
from colophon.streaming.feed import FeedJob, deduplicate_stream
from colophon.streaming.tables import MergedTable, sum_by_keys

LATE_AFTER = timedelta(hours=1)


class CatalogTotals(FeedJob):
    """Exact distinct counts of updates, articles and authors, per document type and overall.

    Each batch increments the counts by the number of IDs not seen in earlier batches.
    """

    _COUNTS = ("n_updates", "n_articles", "n_authors")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "level string, doc_type string, " + ", ".join(
            f"{n} bigint" for n in self._COUNTS
        )
        self._totals = MergedTable(
            spark, f"{path}/totals", schema, sum_by_keys("level", "doc_type")
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        def build_key(level: str, doc_type: Column) -> Column:
            return struct(lit(level).alias("level"), doc_type.alias("doc_type"))

        group_keys = array(
            build_key("type", col("doc_type")), build_key("all", lit(None))
        )
        id_lists = array(array("update_id"), array("id"), "authors.id")
        ids_by_metric = map_from_arrays(lit(list(self._COUNTS)), id_lists)
        exploded_ids = (
            feed.select("doc_type", explode(ids_by_metric).alias("count", "ids"))
            .select("doc_type", "count", explode(array_compact("ids")).alias("id"))
            .select(inline(group_keys), "count", "id")
        )
        return (
            deduplicate_stream(exploded_ids)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _apply(self, new_ids: DataFrame, batch_id: int) -> None:
        increments = [
            (col("count") == name).cast("bigint").alias(name) for name in self._COUNTS
        ]
        self._totals.upsert(new_ids.select("level", "doc_type", *increments), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class HourlyProgress(FeedJob):
    """Counts updates, mentions and late arrivals per UTC event-time hour, including late data."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "hour_start timestamp, n_updates bigint, n_without_id bigint,"
            " n_mentions bigint, n_late bigint"
        )
        self._hours = MergedTable(
            spark, f"{path}/hours", schema, sum_by_keys("hour_start")
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        increments = feed.select(
            "update_id",
            window("changed_at", "1 hour")["start"].alias("hour_start"),
            lit(1).cast("bigint").alias("n_updates"),
            isnull("id").cast("bigint").alias("n_without_id"),
            list_length("authors.id").cast("bigint").alias("n_mentions"),
            (delay_micros > LATE_AFTER // timedelta(microseconds=1))
            .cast("bigint")
            .alias("n_late"),
        )
        deduplicated = deduplicate_stream(increments).drop("update_id")
        return deduplicated.writeStream.outputMode("update").foreachBatch(
            self._hours.upsert
        )

    def result(self) -> DataFrame:
        return self._hours.read()
