"""Self-joins that generate the pairs of members within each group.

Callers first filter down to the members whose pairs can affect the result. The self-join is then
split into tiles of bounded size, so even the largest group is distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from colophon.functions.rows import most_frequent_value
from colophon.operators.skew import Lookup

TILE_SIDE = 256


def find_large_groups(members: DataFrame, group: str, max_size: int) -> Lookup:
    """Return a (group, group_size) lookup of the groups with more than ``max_size`` rows."""
    sizes = members.groupBy(group).agg(count("*").alias("group_size"))
    return Lookup.of(sizes.filter(col("group_size") > max_size))


def generate_small_group_pairs(
    members: DataFrame, group: str, member: str
) -> DataFrame:
    """Like ``generate_group_pairs``, but untiled. The caller must ensure the groups are small."""
    join_input = _with_clique(members, None).withColumn("_in_bulk", lit(False))
    return _join_sides(join_input, join_input, [group], members.columns, member)


def generate_group_pairs(
    members: DataFrame, group: str, member: str, clique: str | None = None
) -> DataFrame:
    """Return one row per pair of members in each group, with the smaller ``member`` value first.

    ``members`` has one row per group and member and is read several times. Its non-group columns
    appear twice in the output, with the suffixes ``_a`` and ``_b``. Members with the same non-null
    ``clique`` are not paired. Pairs within a large group's biggest clique (``_bulk``) are pruned
    before the join.
    """
    with_clique = _with_clique(members, clique)
    clique_size = when(col("_clique").isNotNull(), col("count")).otherwise(0)
    tile_grids = Lookup.of(
        with_clique.groupBy(group, "_clique")
        .count()
        .groupBy(group)
        .agg(
            most_frequent_value("_clique", "count").alias("_bulk"),
            ceil((F.sum("count") - F.max(clique_size)) / TILE_SIDE).alias("_n_rows"),
            ceil(F.sum("count") / TILE_SIDE).alias("_n_columns"),
        )
        .filter(col("_n_columns") > 1)
    )
    if tile_grids.is_empty:
        join_input = with_clique.withColumn("_in_bulk", lit(False))
        return _join_sides(join_input, join_input, [group], members.columns, member)

    def hash_to_tile(n_tiles_col: str) -> Column:
        return pmod(xxhash64(member), n_tiles_col)

    def explode_tiles(n_tiles_col: str) -> Column:
        return explode(sequence(lit(0), col(n_tiles_col) - 1))

    with_grid = (
        tile_grids.join_onto(with_clique, group, "left")
        .fillna(1, ["_n_rows", "_n_columns"])
        .withColumn("_in_bulk", coalesce(col("_clique") == col("_bulk"), lit(False)))
    )
    left = with_grid.filter(~col("_in_bulk")).select(
        "*",
        hash_to_tile("_n_rows").alias("_row"),
        explode_tiles("_n_columns").alias("_column"),
    )
    right = with_grid.filter(col("_n_rows") > 0).select(
        "*",
        explode_tiles("_n_rows").alias("_row"),
        hash_to_tile("_n_columns").alias("_column"),
    )
    return _join_sides(left, right, [group, "_row", "_column"], members.columns, member)


def _with_clique(members: DataFrame, clique: str | None) -> DataFrame:
    return members.withColumn(
        "_clique", col(clique) if clique else lit(None).cast("int")
    )


def _join_sides(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    columns: list[str],
    member: str,
) -> DataFrame:
    in_order = col(f"l.{member}") < col(f"r.{member}")
    is_cross_clique = coalesce(col("l._clique") != col("r._clique"), lit(True))
    # The biggest clique is only on the right side, so pairs with one of its members occur once.
    is_valid_pair = (in_order | col("r._in_bulk")) & is_cross_clique
    joined = left.alias("l").join(right.alias("r"), join_keys).filter(is_valid_pair)

    def select_side(column: str, first: str, second: str) -> Column:
        return when(in_order, col(f"{first}.{column}")).otherwise(
            col(f"{second}.{column}")
        )

    non_key_columns = [column for column in columns if column not in join_keys]
    return joined.select(
        join_keys[0],
        *(
            select_side(column, "l", "r").alias(f"{column}_a")
            for column in non_key_columns
        ),
        *(
            select_side(column, "r", "l").alias(f"{column}_b")
            for column in non_key_columns
        ),
    )
