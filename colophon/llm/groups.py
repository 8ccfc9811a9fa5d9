"""Shared helpers for corpus-wide operators: document keys and skew-tolerant group aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, struct, xxhash64

from colophon.operators.skew import HotKeys, Keys, Lookup, as_list
from colophon.session import temporary_settings
from colophon.workspace import write_scratch

DOCUMENT_KEY = ["precedence", "text_hash"]

_NULLS_LAST_SENTINEL = 2**63 - 1
_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def keyed(documents: DataFrame) -> DataFrame:
    """Return (precedence, text_hash, row), giving each document a non-null composite key.

    ``precedence`` is the id, with null ids sorted last. The hash distinguishes different texts with
    the same id. ``row`` nests the input columns so they cannot collide with intermediate columns.
    """
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(_NULLS_LAST_SENTINEL)).alias(
            "precedence"
        ),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialise a DataFrame to shared scratch storage and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _STORE_SETTINGS):
        return write_scratch(df, name)


def look_up(df: DataFrame) -> Lookup:
    """Like ``store``, but return a lookup table that is broadcast in joins if small enough."""
    with temporary_settings(df.sparkSession, _STORE_SETTINGS):
        return Lookup.of(df)


def with_group_aggregates(
    df: DataFrame, on: Keys, having: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Return the rows of groups that satisfy ``having``, adding ``group_size`` and ``aggregates``.

    By default, groups of two or more rows are kept. This acts as a window aggregation without
    holding a whole group in one task: groups use partial aggregation, and hot keys are split
    across tasks when joining back. ``df`` is evaluated twice.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    summary = df.groupBy(*as_list(on)).agg(count("*").alias("group_size"), *agg_exprs)
    groups = store(
        summary.filter(col("group_size") > 1 if having is None else having), "groups"
    )
    return HotKeys.counted(groups, on, "group_size").join(df, groups, on)


def filter_non_uniform_groups(df: DataFrame, on: Keys, column: str) -> DataFrame:
    """Keep groups with multiple distinct ``column`` values, adding the minimum as ``least``."""
    is_non_uniform = col("least") < col("greatest")
    return with_group_aggregates(
        df, on, is_non_uniform, least=F.min(column), greatest=F.max(column)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, chosen by the hash of ``key``."""
    key_hash = pmod(xxhash64(key), lit(2**32))
    # Pre-filter so the final task does not have to merge `max_rows` rows from every partition.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction * 2**32).orderBy(key_hash, key).limit(max_rows)
