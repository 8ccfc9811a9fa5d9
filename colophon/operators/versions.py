"""Build SCD Type 2 article history from updates that may arrive out of order.

Updates can be heavily skewed by id, so row-level windows are partitioned by (id, day) rather than
by id alone. Values needed from other days are joined in from a daily aggregate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    size,
    struct,
    to_date,
    when,
)

from colophon.schemas import RECORD_SCHEMA
from colophon.workspace import write_scratch

_ID_DAY_KEYS = ["id", "day"]


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep the update with the highest ``update_id`` per non-null id and ``changed_at``."""
    update = struct("update_id", "changed_at", *RECORD_SCHEMA.names)
    grouped = updates.dropna(subset="id").groupBy("id", "changed_at")
    return grouped.agg(max_by(update, "update_id").alias("update")).select("update.*")


def versions(updates: DataFrame) -> DataFrame:
    """Build numbered versions with validity intervals, dropping no-op updates.

    Expects the output of ``deduplicate_updates``. Returns the record fields plus ``version_no``,
    ``update_id``, ``valid_from``, ``valid_to`` (exclusive, null for the current version) and
    ``changed_fields``. ``updates`` is read twice.
    """
    cross_day_window = Window.partitionBy("id").orderBy("day")
    intraday_window = Window.partitionBy(*_ID_DAY_KEYS).orderBy("changed_at")
    content = struct(*RECORD_SCHEMA.names).alias("content")
    dated_updates = updates.select(
        "id", to_date("changed_at").alias("day"), "changed_at", "update_id", content
    )
    daily_state = dated_updates.groupBy(*_ID_DAY_KEYS).agg(
        max_by("content", "changed_at").alias("last")
    )
    daily_state = daily_state.select(
        *_ID_DAY_KEYS, lag("last").over(cross_day_window).alias("overnight")
    )
    field_diffs = [
        when(~col("content")[name].eqNullSafe(col("previous")[name]), name)
        for name in sorted(RECORD_SCHEMA.names)
    ]
    is_first = isnull("previous")
    changed_fields = when(is_first, array()).otherwise(
        array_compact(array(*field_diffs))
    )
    changes = write_scratch(
        dated_updates.join(daily_state, _ID_DAY_KEYS)
        .withColumn(
            "previous", coalesce(lag("content").over(intraday_window), "overnight")
        )
        .withColumn("changed_fields", changed_fields)
        .filter(is_first | (size("changed_fields") > 0))
        .drop("previous", "overnight"),
        "changes",
    )
    daily_stats = changes.groupBy(*_ID_DAY_KEYS).agg(
        count("*").alias("n"), F.min("changed_at").alias("first")
    )
    daily_stats = daily_stats.select(
        *_ID_DAY_KEYS,
        (F.sum("n").over(cross_day_window) - col("n")).alias("n_earlier"),
        lead("first").over(cross_day_window).alias("next_day"),
    )
    return changes.join(daily_stats, _ID_DAY_KEYS).select(
        "content.*",
        (col("n_earlier") + row_number().over(intraday_window))
        .cast("int")
        .alias("version_no"),
        "update_id",
        col("changed_at").alias("valid_from"),
        coalesce(lead("changed_at").over(intraday_window), "next_day").alias(
            "valid_to"
        ),
        "changed_fields",
    )
