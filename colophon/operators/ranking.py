"""Top-k ranking that includes ties without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, struct

from colophon.operators.skew import Lookup


def filter_max_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows where ``value_col`` equals its global maximum."""
    return df.filter(col(value_col) == df.agg(F.max(value_col)).scalar())


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked at most ``k`` in their group by descending ``value_col``.

    The rank is added as ``rank_col``. Null keys form their own group, and an empty ``group_cols``
    ranks the whole table.

    A ``rank()`` window would send all of a group's tied rows to one task, and most authors are
    tied at one article. Ranks are computed on the histogram of values instead: only a group's
    ``k`` largest values can qualify, and Spark applies that limit before the window's shuffle.

    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    with_group_key = df.withColumn("_group", struct(lit(0).alias("_all"), *group_cols))
    rank_window = Window.partitionBy("_group").orderBy(desc(value_col))
    n_greater = F.sum("_n_tied").over(rank_window) - col("_n_tied")
    top_values = (
        with_group_key.groupBy("_group", value_col)
        .agg(count("*").alias("_n_tied"))
        .withColumn("_place", row_number().over(rank_window))
        .filter(col("_place") <= k)
        .select("_group", value_col, (n_greater + 1).alias(rank_col))
        .filter(col(rank_col) <= k)
    )
    ranked = Lookup.of(top_values).join_onto(with_group_key, ["_group", value_col])
    return ranked.select(*df.columns, col(rank_col).cast("int"))
