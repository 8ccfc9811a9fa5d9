"""Spark session configuration. The library is tuned for these settings but runs on any session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates plan building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("colophon")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fixed_partitioning(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Use exactly ``n_partitions`` partitions for every shuffle planned within the block.

    Adaptive query execution (AQE) is disabled within the block because it coalesces partitions
    and hides a plan's output partitioning from caches and checkpoints.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        **partition_settings(n_partitions),
    }
    return temporary_settings(spark, settings)


def partition_settings(n_partitions: int) -> dict[str, str]:
    """Return the settings that control the shuffle partition count, with and without AQE."""
    return dict.fromkeys(
        ["spark.sql.shuffle.partitions", _INITIAL_PARTITIONS], str(n_partitions)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, total_size: int, size_per_partition: int
) -> int:
    """Return the shuffle partition count, reduced for small inputs that Spark will not coalesce."""
    return max(
        1, min(shuffle_partitions(spark), math.ceil(total_size / size_per_partition))
    )
