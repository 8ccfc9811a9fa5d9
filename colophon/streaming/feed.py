"""Streaming source for the update feed, and the base class for jobs that consume it.

An update may be redelivered weeks later and every late row must be counted, so no watermark can
safely evict state. State is therefore stored off-heap in RocksDB and holds only keys.
"""

import re
from abc import ABC, abstractmethod
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from colophon.operators.pinned import Pinned
from colophon.operators.skew import HotKeys, Keys
from colophon.schemas import FEED_SCHEMA
from colophon.session import (
    fixed_partitioning,
    partition_settings,
    shuffle_partitions,
    temporary_settings,
)
from colophon.sources.filesystem import Location

BATCH_BYTES = 8 * 1024**3

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream updates from a Parquet directory or file in batches of about ``batch_bytes``."""
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so turn the file name into a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot row to one task; partial aggregation
    combines them first. ``current_timestamp`` is constant within a batch, even on replay.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*stream.columns)
    is_new = F.min("_batch") == F.max("_batch")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pinned: list[Pinned] = []

    @abstractmethod
    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query over ``feed``, including its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, feed: DataFrame, n_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job with an optional trigger, e.g. ``processingTime="1 minute"``.

        ``n_partitions`` defaults to the session's shuffle partitions. The state store's partition
        count is fixed when the job first starts. Call ``close`` once the query has stopped.
        """
        n_partitions = n_partitions or shuffle_partitions(self.spark)
        settings = {**_STATE_SETTINGS, **partition_settings(n_partitions)}
        with temporary_settings(self.spark, settings):
            writer = self.writer(feed).option(
                "checkpointLocation", f"{self.path}/checkpoint"
            )
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame, n_partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        with closing(self):
            self.start(feed, n_partitions, availableNow=True).awaitTermination()
        return self.result()

    def close(self) -> None:
        """Release the job's cached static tables."""
        while self._pinned:
            self._pinned.pop().close()

    def _pin(
        self, static_df: DataFrame, on: Keys, hot_keys: HotKeys | None = None
    ) -> Pinned:
        """Partition and cache a static table once, so that joins shuffle only the batch side."""
        with fixed_partitioning(self.spark, shuffle_partitions(self.spark)):
            self._pinned.append(Pinned(static_df, on, hot_keys))
        return self._pinned[-1]
