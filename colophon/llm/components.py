"""Connected components of similar items, without expanding candidate buckets into pairs.

Bucket members are partitioned into *tiles* of bounded size. A task compares the members of a tile
and returns only a spanning forest of the matches, so there are never more edges than members.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from colophon.graph.traversal import connected_components
from colophon.llm.batches import rebatch_by_key
from colophon.llm.groups import store
from colophon.operators.skew import Lookup

LINKS_PER_TASK = 1_000_000


def bucket_components(
    members: DataFrame, find_edges: Callable[[DataFrame], DataFrame], tile_side: int
) -> DataFrame:
    """Return (id, component) for each id with an edge, labelled by its component's smallest id.

    ``members`` has the columns (bucket, id, n_copies, weight) and is evaluated several times. A
    member occupies ``weight`` slots in a tile, so a tile holds fewer large members. ``find_edges``
    takes rows of (tile, id) and returns edges that connect all similar ids in each tile.

    The result is exact: no connection within a bucket is lost. A bucket larger than ``tile_side``
    is split into blocks, and each block is first compared internally and with the bucket's most
    duplicated member. This connects a large cluster of near-duplicates in linear time. Only members
    still outside the bucket's largest component are then compared with every block.
    """
    oversized_buckets = Lookup.of(
        members.groupBy("bucket")
        .agg(
            ceil(F.sum("weight") / tile_side).alias("n_blocks"),
            max_by("id", "n_copies").alias("leader"),
        )
        .filter(col("n_blocks") > 1)
    )
    if oversized_buckets.is_empty:
        return _compute_components(
            find_edges(members.select(col("bucket").alias("tile"), "id"))
        )

    joined = oversized_buckets.join_onto(members, "bucket", "left")
    blocks = joined.select("bucket", "id", _hash_partition_id("n_blocks"))
    leaders = oversized_buckets.rows.select(
        "bucket", "leader", _explode_partition_ids("n_blocks")
    )
    components = _compute_components(find_edges(_assign_tiles(blocks.union(leaders))))

    labelled = joined.filter(col("n_blocks").isNotNull()).join(components, "id", "left")
    labelled = store(
        labelled.withColumn("component", coalesce("component", "id")), "crowds"
    )
    multi_component_buckets = Lookup.of(
        labelled.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("component", "weight").alias("largest"),
            ceil((F.sum("weight") - F.max("weight")) / tile_side).alias("n_rows"),
        )
        .filter(col("n_rows") > 0)
    )
    if multi_component_buckets.is_empty:
        return components
    candidates = multi_component_buckets.join_onto(labelled, "bucket")
    unmerged = candidates.filter(col("component") != col("largest"))
    row_blocks = unmerged.select(
        "bucket", "id", _hash_partition_id("n_rows"), _explode_partition_ids("n_blocks")
    )
    col_blocks = candidates.select(
        "bucket", "id", _explode_partition_ids("n_rows"), _hash_partition_id("n_blocks")
    )
    return _compute_components(
        components.union(find_edges(_assign_tiles(row_blocks.union(col_blocks))))
    )


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("bucket", "id"), count_col).alias(f"of_{count_col}")


def _explode_partition_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1)).alias(f"of_{count_col}")


def _assign_tiles(blocks: DataFrame) -> DataFrame:
    return blocks.select(xxhash64(*blocks.drop("id").columns).alias("tile"), "id")


def spanning_links(
    tiles: DataFrame, label: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the spanning forest edges (a, b) for rows of (tile, id, ...).

    ``label`` receives a batch of complete tiles, sorted by tile, and returns for each row the
    row index of its component's root.
    """

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            ids = batch["id"].to_numpy()
            roots = ids[label(batch)]
            yield pa.record_batch({"a": ids[ids != roots], "b": roots[ids != roots]})

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(emit_edges, "a long, b long")
    )


def merged(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Vectorised union-find: return each node's root after adding the edges ``(a[i], b[i])``.

    A root is the smallest node in its component. ``roots`` holds the roots before the new edges.
    It is mutated, so callers must not reuse it.
    """
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compute_components(edges: DataFrame) -> DataFrame:
    """Contract partitions of about ``LINKS_PER_TASK`` edges into star graphs, then merge them."""
    stored_edges = store(edges.toDF("a", "b"), "links")
    n_partitions = max(1, math.ceil(stored_edges.count() / LINKS_PER_TASK))
    stars = stored_edges.repartition(n_partitions).mapInArrow(
        _contract_to_stars, "id long, component long"
    )
    if n_partitions > 1:
        stars = connected_components(stars).select(
            "id", col("component_id").alias("component")
        )
    return store(stars, "components")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        ids, nodes = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        roots = merged(np.arange(len(ids)), nodes[::2], nodes[1::2])
        yield pa.record_batch({"id": ids, "component": ids[roots]})
