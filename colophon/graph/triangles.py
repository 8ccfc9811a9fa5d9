"""Triangle counting for a ranked ``Network``.

Only triangles made of three explicit edges (``Network.ties``) are enumerated at member level. All
others have two vertices in the same large team and are counted on a small cohort graph. That graph
has three edge types, and an edge's ``n`` is the number of member pairs it represents:

- a *bridge* connects every member of one cohort to every member of another;
- a *bundle* aggregates the explicit edges between two cohorts;
- a *fan* aggregates the explicit edges between a single member (a node of size 1) and a cohort.

Counts are accumulated as *contributions* (src, dst, n) in half-triangle units. If ``dst`` is null,
the contribution applies to every member of ``src``. Otherwise it applies to a member of ``src``
once for each explicit edge that member has into ``dst``.
"""

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from colophon.graph.edges import symmetrize_edges
from colophon.graph.network import Network
from colophon.operators.evaluation import with_column_evaluated_once
from colophon.operators.skew import HotKeys, Lookup, salted_join
from colophon.session import shuffle_partitions, temporary_settings
from colophon.workspace import checkpoint, checkpoint_counted, checkpoint_measured

# Approximate number of adjacency list entries that one task holds while finding triangles.
ARCS_PER_BLOCK = 2_000_000

_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_BRIDGE, _BUNDLE, _FAN = range(3)
_NODE_TYPE = "struct<key: bigint, size: bigint, home: bigint>"


def count_triangles(network: Network) -> DataFrame:
    """Return (id, n_triangles), counting the connected pairs among each member's neighbours."""
    endpoints = (
        f"struct(id_{side} AS id, cohort_{side} AS cohort) AS {side}" for side in "ab"
    )
    explicit_edges = symmetrize_edges(
        network.ties.selectExpr(*endpoints), "a", "b"
    ).filter(isnotnull("src.cohort"))
    cohort_edges, n_edges = checkpoint_counted(
        _build_cohort_edges(network.bridges.rows, explicit_edges)
    )
    hot_keys = HotKeys.of(cohort_edges, "src", n_edges)
    members = network.members
    contributions = Lookup.of(
        _count_same_home_triangles(members)
        .union(_count_two_home_triangles(cohort_edges))
        .union(_count_cross_home_triangles(cohort_edges, hot_keys))
        .groupBy("src", "dst")
        .agg(F.sum("n").alias("n"))
        .select(_edge_key("src", "dst"), "n")
    )
    null_dst = lit(None).cast("bigint")
    member_keys = array(_edge_key("id", null_dst), _edge_key("cohort.key", null_dst))
    edge_keys = array(
        *(_edge_key("src.cohort.key", dst) for dst in ("dst.id", "dst.cohort.key"))
    )
    lookup_keys = members.select("id", explode(member_keys).alias("address")).union(
        explicit_edges.select("src.id", explode(edge_keys).alias("address")).filter(
            isnotnull("address.dst")
        )
    )
    doubled_counts = (
        contributions.join_onto(lookup_keys, "address", "left")
        .select("id", "n")
        .fillna(0, "n")
    )
    by_member = doubled_counts.union(
        _count_explicit_edge_triangles(network.ties)
    ).groupBy("id")
    return by_member.agg(shiftright(F.sum("n"), 1).alias("n_triangles"))


def _edge_key(src: Column | str, dst: Column | str) -> Column:
    return struct(src, dst).cast("struct<src: bigint, dst: bigint>").alias("address")


def _triangle_contribution(src: Column, dst: Column | None, n: Column) -> Column:
    dst_key = lit(None).cast("bigint") if dst is None else dst["key"]
    return struct(src["key"].alias("src"), dst_key.alias("dst"), n.alias("n"))


def _build_cohort_edges(bridges: DataFrame, explicit_edges: DataFrame) -> DataFrame:
    """Build symmetric (src, dst, kind, n) edges from bridges and explicit edges out of cohorts."""
    singleton_node = struct("dst.id", lit(1), lit(None)).cast(_NODE_TYPE)
    fans = explicit_edges.groupBy(
        col("src.cohort").alias("a"), singleton_node.alias("b")
    ).count()
    bundles = (
        explicit_edges.select("src.cohort", "dst.cohort").toDF("src", "dst").dropna()
    )
    return (
        bridges.select("src", "dst", lit(_BRIDGE), col("src.size") * col("dst.size"))
        .union(bundles.groupBy("src", "dst").agg(lit(_BUNDLE), count("*")))
        .union(
            symmetrize_edges(
                fans.withColumn("kind", lit(_FAN)), "a", "b", "kind", "count"
            )
        )
        .toDF("src", "dst", "kind", "n")
    )


def _count_same_home_triangles(members: DataFrame) -> DataFrame:
    cohorts = members.select("cohort", "cohort.home").dropna().distinct()
    home_sizes = Lookup.of(
        cohorts.groupBy("home").agg(F.sum("cohort.size").alias("size"))
    )
    n_ordered_pairs = (col("size") - 1) * (col("size") - 2)
    contribution = _triangle_contribution(col("cohort"), None, n_ordered_pairs)
    return home_sizes.join_onto(cohorts, "home").select(inline(array(contribution)))


def _count_two_home_triangles(cohort_edges: DataFrame) -> DataFrame:
    """Compute triangle contributions from edge totals per source node and ``home``.

    Any two edges from one node into the same home form a triangle, so no enumeration is needed.
    """
    src = col("src")
    dst = col("dst")
    kind = col("kind")
    home_edges = cohort_edges.withColumn("home", dst["home"]).dropna(subset="home")
    neighbours_per_member = (
        when(kind == _BRIDGE, dst["size"]).when(kind == _FAN, col("n")).otherwise(0)
    )
    home_totals = home_edges.groupBy("src", "home").agg(
        F.sum(neighbours_per_member).alias("n_known"),
        F.sum(when(kind == _BUNDLE, col("n")).otherwise(0)).alias("n_ties"),
    )
    n_neighbours = col("n_known")
    bridge_contribution = _triangle_contribution(
        dst, None, 2 * (src["size"] * (n_neighbours - 1) + col("n_ties"))
    )
    contributions = (
        when(kind == _BRIDGE, array(bridge_contribution))
        .when(
            kind == _FAN,
            array(_triangle_contribution(dst, src, 2 * (n_neighbours - 1))),
        )
        .otherwise(
            array(
                _triangle_contribution(src, dst, 2 * n_neighbours),
                _triangle_contribution(dst, src, 2 * n_neighbours),
            )
        )
    )
    src_contributions = home_totals.select(
        inline(
            array(_triangle_contribution(src, None, n_neighbours * (n_neighbours - 1)))
        )
    )
    return src_contributions.union(
        salted_join(home_edges, home_totals, ["src", "home"]).select(
            inline(contributions)
        )
    )


def _orient_by_degree(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Orient each of E edges towards its higher-degree endpoint, bounding out-degree by sqrt(2E)."""
    degrees = edges.groupBy("src").count()
    src, dst = col("src"), col("dst")
    with_degrees = hot_keys.join(
        edges.filter(src < dst), degrees.toDF("dst", "dst_arcs"), "dst"
    )
    with_degrees = hot_keys.join(with_degrees, degrees.toDF("src", "src_arcs"), "src")
    is_oriented = col("src_arcs") <= col("dst_arcs")
    lower = when(is_oriented, src).otherwise(dst)
    upper = when(is_oriented, dst).otherwise(src)
    return with_degrees.withColumns({"src": lower, "dst": upper}).select(*edges.columns)


def _count_cross_home_triangles(
    cohort_edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Enumerate the triangles in the cohort graph and emit contributions for each vertex."""
    oriented_edges = checkpoint(
        _orient_by_degree(cohort_edges, hot_keys).select(
            "src", "dst", struct("kind", "n")
        )
    )
    wedges = oriented_edges.toDF("x", "y", "xy").join(
        oriented_edges.toDF("x", "z", "xz"), "x"
    )
    closing_edges = cohort_edges.select("src", "dst", struct("kind", "n")).toDF(
        "y", "z", "yz"
    )
    is_ordered = col("y") < col("z")
    triangles = wedges.filter(is_ordered).join(
        closing_edges.filter(is_ordered), ["y", "z"]
    )

    def build_vertex_contribution(x: str, y: str, z: str) -> Column:
        xy, xz, yz = (
            col("".join(sorted(endpoints))) for endpoints in (x + y, x + z, y + z)
        )

        def has_edge_kinds(*kinds: int) -> Column:
            return array(xy["kind"], xz["kind"], yz["kind"]) == lit(list(kinds))

        vertex, neighbour = col(x), col(y)
        return (
            when(
                (xy["kind"] == _BRIDGE) & (xz["kind"] == _BRIDGE),
                _triangle_contribution(vertex, None, yz["n"]),
            )
            .when(
                has_edge_kinds(_FAN, _FAN, _BRIDGE),
                _triangle_contribution(vertex, None, xy["n"] * xz["n"]),
            )
            .when(
                has_edge_kinds(_FAN, _BRIDGE, _FAN),
                _triangle_contribution(vertex, neighbour, 2 * yz["n"]),
            )
            .when(
                has_edge_kinds(_BUNDLE, _BRIDGE, _BRIDGE),
                _triangle_contribution(vertex, neighbour, 2 * col(z)["size"]),
            )
        )

    contributions = array(
        *(build_vertex_contribution(*order) for order in permutations("xyz"))
    )
    return triangles.select(inline(contributions)).dropna(subset="n")


def _count_explicit_edge_triangles(explicit_edges: DataFrame) -> DataFrame:
    """Return (id, n) in half-triangle units for the triangles made of three explicit edges.

    Each triangle is found once, from its vertex with the fewest teams. Given S memberships in
    total, a member of c teams has fewer than c * LARGE_TEAM explicit edges and at most S / c
    members rank higher, so no adjacency list is longer than sqrt(S * LARGE_TEAM).
    """
    oriented_edges = explicit_edges.select("id_a", "id_b", "rank_b").toDF(
        "src", "dst", "rank"
    )
    hot_keys = HotKeys.of(oriented_edges, "dst")
    common_neighbours = array_intersect("above", "above_dst")
    intersections = with_column_evaluated_once(
        _join_adjacency_lists(oriented_edges, hot_keys), "apexes", common_neighbours
    )
    vertices = intersections.filter(size("apexes") > 0).select(
        size("apexes").alias("n"), posexplode(concat(array("src", "dst"), "apexes"))
    )
    doubled_count = 2 * when(col("pos") < 2, col("n")).otherwise(1)
    with temporary_settings(explicit_edges.sparkSession, _COPARTITION_JOIN_CONF):
        return checkpoint(vertices.groupBy("col").agg(F.sum(doubled_count)))


def _join_adjacency_lists(oriented_edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return candidate triangle edges with their adjacency lists, ``above`` and ``above_dst``.

    Edges are partitioned into blocks by destination, with hot keys salted across several blocks.
    A source's adjacency list is shuffled once to each block that needs it and copied to its edges
    only after the shuffle. A triangle's third vertex ranks higher than the destination, so a block
    receives only the part of the list after its first destination.
    """
    spark = oriented_edges.sparkSession
    join_keys = hot_keys.keys("dst")
    by_source = hot_keys.scatter(oriented_edges, "dst").groupBy("src")
    sorted_by_rank = sort_array(collect_list(struct("rank", *join_keys)))
    out_edges = transform(sorted_by_rank, lambda edge: edge.dropFields("rank")).alias(
        "arcs"
    )
    adjacency_lists, n_edges = checkpoint_measured(
        by_source.agg(out_edges), F.sum(size("arcs"))
    )
    n_blocks = max(shuffle_partitions(spark), math.ceil(n_edges / ARCS_PER_BLOCK))

    def get_block_id(edge: Column) -> Column:
        return pmod(
            F.hash(*(edge[name].cast("bigint") for name in join_keys)), lit(n_blocks)
        )

    first_position = array_position("blocks", col("block"))
    higher_neighbours = F.slice("arcs.dst", first_position + 1, size("arcs"))
    block_edges = F.filter("arcs", lambda edge: get_block_id(edge) == col("block"))
    src_adjacency = (
        adjacency_lists.filter(size("arcs") > 1)
        .withColumn("blocks", transform("arcs", get_block_id))
        .withColumn("block", explode(array_distinct("blocks")))
        .filter(first_position < size("arcs"))
        .select(
            "block",
            "src",
            higher_neighbours.alias("above"),
            block_edges.alias("in_block"),
        )
        .repartitionById(n_blocks, "block")
        .select("block", "src", "above", inline("in_block"))
    )
    dst_adjacency = (
        hot_keys.replicate(
            adjacency_lists.select("src", "arcs.dst").toDF("dst", "above_dst"), "dst"
        )
        .withColumn("block", get_block_id(struct(*join_keys)))
        .repartitionById(n_blocks, "block")
    )
    # A sort-merge join would sort, and therefore spill, every copy of the adjacency lists.
    return src_adjacency.join(dst_adjacency.hint("shuffle_hash"), ["block", *join_keys])
