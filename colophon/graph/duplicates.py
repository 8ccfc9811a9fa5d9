"""Detect duplicate works listed under more than one id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, col, count, sort_array

from colophon.functions.rows import fingerprint, list_length, or_zero
from colophon.functions.text import title_key
from colophon.graph.network import Network
from colophon.operators.evaluation import with_column_evaluated_once
from colophon.operators.skew import HotKeys, Lookup
from colophon.workspace import checkpoint, checkpoint_counted


def _signatures(articles: DataFrame) -> DataFrame:
    """Return distinct (id, signature) rows, where a signature hashes title key and author ids."""
    return (
        with_column_evaluated_once(
            articles.dropna(subset="id"), "title_key", title_key("title")
        )
        .withColumn("team", sort_array(array_distinct(array_compact("authors.id"))))
        .filter(col("title_key").isNotNull() & (list_length("team") > 0))
        .select("id", fingerprint("title_key", "team").alias("signature"))
        .distinct()
    )


def find_duplicate_works(articles: DataFrame) -> DataFrame:
    """Return (id, work_id, n_matches) for each id that shares a signature with another id.

    ``work_id`` is the minimum of the id and its matches. Matching is not transitive, and counts are
    derived from signature group sizes without enumerating pairs.
    """
    signatures, n_rows = checkpoint_counted(_signatures(articles))
    groups = signatures.groupBy("signature").agg(
        count("*").alias("size"), F.min("id").alias("first")
    )
    hot_keys = HotKeys.of(signatures, "signature", n_rows)
    matched = checkpoint(
        hot_keys.join(signatures, groups.filter(col("size") > 1), "signature")
    )
    match_stats = matched.groupBy("id").agg(
        F.min("first").alias("work_id"),
        F.sum(col("size") - 1).alias("n_matches"),
        count("*").alias("n_groups"),
    )
    multi_group_ids = Lookup.of(match_stats.filter(col("n_groups") > 1).select("id"))
    if multi_group_ids.is_empty:
        return match_stats.drop("n_groups")
    overcounts = _count_duplicate_matches(
        multi_group_ids.join_onto(matched, "id", "left_semi"), hot_keys
    )
    return match_stats.join(overcounts, "id", "left").select(
        "id", "work_id", (col("n_matches") - or_zero("n_repeats")).alias("n_matches")
    )


def _count_duplicate_matches(
    multi_group_rows: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each id's overcount from summing group sizes.

    A pair can be counted more than once only if both ids belong to multiple groups.
    """
    matches_per_group = multi_group_rows.groupBy("signature").agg(
        (count("*") - 1).alias("n_others")
    )
    total_matches = (
        hot_keys.join(multi_group_rows, matches_per_group, "signature")
        .groupBy("id")
        .agg(F.sum("n_others").alias("n_meetings"))
    )
    distinct_matches = Network.of(
        multi_group_rows.select("signature", "id"), ranked=False
    ).degrees()
    return total_matches.join(distinct_matches, "id").select(
        "id", (col("n_meetings") - col("degree")).alias("n_repeats")
    )
