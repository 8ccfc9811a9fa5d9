"""Breadth-first search and connected components, for graphs of any depth."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from colophon.graph.edges import symmetrize_edges
from colophon.operators.skew import HotKeys, Lookup
from colophon.workspace import checkpoint, checkpoint_counted, write_scratch

# BFS levels are merged into one checkpoint at this interval to keep query plans small.
_MAX_SEPARATE_LEVELS = 16
_STEPS_PER_ORDER = 3


def bfs_distances(
    seeds: DataFrame, get_neighbours: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return (id, hops) for every node reachable from the ``id`` column of ``seeds``.

    ``get_neighbours`` maps a single-column DataFrame of nodes to a single-column DataFrame of
    their neighbours, which may contain duplicates.
    """
    visited, n_new = checkpoint_counted(
        seeds.select("id").distinct().withColumn("hops", lit(0))
    )
    frontier, hops = visited, 0
    while n_new:
        hops += 1
        neighbours = get_neighbours(frontier.select("id")).toDF("id").distinct()
        unvisited = neighbours.join(visited.hint("merge"), "id", "left_anti")
        frontier, n_new = checkpoint_counted(unvisited.withColumn("hops", lit(hops)))
        visited = visited.union(frontier)
        if hops % _MAX_SEPARATE_LEVELS == 0:
            visited = checkpoint(visited)
    return visited


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (id, component_id, component_size) for every node in a two-column edge list.

    ``component_id`` is the component's smallest id. A node with only a self-loop forms its own
    component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is mapped to the
    node with the lowest hash in its closed neighbourhood. The graph shrinks by a constant factor
    per step, so even a long chain takes a logarithmic number of steps, and the total cost is
    little more than that of the first step.
    """
    edges, n_edges = checkpoint_counted(pairs.toDF("a", "b"))
    steps = []
    while n_edges or not steps:
        directed_edges = symmetrize_edges(edges, "a", "b")
        hot_keys = HotKeys.of(directed_edges, "src", n_edges)
        # Reuse the seed for a few steps so that a contraction target can absorb its new neighbours.
        mapping = write_scratch(
            _contraction_targets(directed_edges, seed=len(steps) // _STEPS_PER_ORDER),
            "moves",
        )
        edges, n_edges = checkpoint_counted(_contract_edges(edges, mapping, hot_keys))
        steps.append((mapping, hot_keys))
    roots, _ = steps.pop()
    for mapping, hot_keys in reversed(steps):
        with_roots = hot_keys.join(
            mapping, roots.toDF("target", "root"), "target", "left"
        )
        roots = with_roots.select("id", coalesce("root", "target"))
    roots = checkpoint(roots.toDF("id", "root"))
    components = roots.groupBy("root").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    return Lookup.of(components).join_onto(roots, "root").drop("root")


def _contraction_targets(directed_edges: DataFrame, seed: int) -> DataFrame:
    """Return (id, target), where the target has the lowest hash of the node and its neighbours."""

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_neighbours = directed_edges.groupBy("src").agg(
        min_by("dst", hash_node("dst")).alias("dst")
    )
    target = when(hash_node("dst") < hash_node("src"), col("dst")).otherwise(col("src"))
    return min_neighbours.select(col("src").alias("id"), target.alias("target"))


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    remapped = hot_keys.join(
        hot_keys.join(edges, mapping.toDF("a", "x"), "a"), mapping.toDF("b", "y"), "b"
    )
    return (
        remapped.filter(col("x") != col("y"))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .distinct()
    )
