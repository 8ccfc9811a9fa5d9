"""Streaming jobs that persist incoming article updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from colophon.operators.updates import latest_versions
from colophon.schemas import FEED_SCHEMA, RECORD_SCHEMA
from colophon.sources.stores import read_store
from colophon.streaming.feed import FeedJob
from colophon.streaming.tables import MergedTable


class UpdateArchive(FeedJob):
    """Appends every update to a Parquet archive exactly once, even if it is redelivered."""

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        # Salt by input partition and deduplicate in two stages to avoid skew from mass redeliveries.
        salted_df = feed_df.withColumn("_origin", spark_partition_id())
        partially_deduped_df = salted_df.dropDuplicates(["update_id", "_origin"]).drop(
            "_origin"
        )
        deduped_df = partially_deduped_df.dropDuplicates(["update_id"])
        return deduped_df.writeStream.format("parquet").option(
            "path", f"{self.path}/archive"
        )

    def result(self) -> DataFrame:
        return read_store(self.spark, f"{self.path}/archive", schema=FEED_SCHEMA)


class LatestArticles(FeedJob):
    """Upserts the latest version of each article, ignoring older versions that arrive late.

    Selecting the latest version is idempotent, so redeliveries need no deduplication state.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._articles = MergedTable(
            spark, f"{path}/articles", FEED_SCHEMA, latest_versions
        )
        self._quarantine = MergedTable(
            spark, f"{path}/quarantine", FEED_SCHEMA, DataFrame.distinct
        )

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        return feed_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quarantine.upsert(batch_df.filter(isnull("id")), batch_id)
        self._articles.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._articles.read().select(
            *RECORD_SCHEMA.names, "update_id", "changed_at"
        )

    def quarantined(self) -> DataFrame:
        """Return the updates quarantined for having a null article id."""
        return self._quarantine.read()
