"""Edge helpers for iterative graph algorithms that partition edges once and join them repeatedly."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from colophon.operators.pinned import Pinned
from colophon.operators.skew import HotKeys
from colophon.session import fixed_partitioning, choose_partition_count

MIN_PARTITION_EDGES = 40_000


def symmetrize_edges(pairs: DataFrame, a: str, b: str, *extra_cols: str) -> DataFrame:
    """Expand each undirected pair into two directed (src, dst) edges."""
    directions = [
        struct(col(src).alias("src"), col(dst).alias("dst"))
        for src, dst in ((a, b), (b, a))
    ]
    return pairs.select(inline(array(*directions)), *extra_cols)


@contextmanager
def pinned(
    edges: DataFrame, key: str, n_edges: int | None = None, hot: HotKeys | None = None
) -> Iterator[Pinned]:
    """Pre-partition ``edges`` by ``key`` for repeated joins with nodes.

    ``edges`` should be checkpointed unless both ``n_edges`` and ``hot`` are provided.

    Within the context, every shuffle uses the edges' partitioning and checkpoints preserve it, so
    the nodes aggregated in one iteration are already co-partitioned for the next join.
    """
    spark = edges.sparkSession
    n_edges = edges.count() if n_edges is None else n_edges
    with (
        fixed_partitioning(
            spark, choose_partition_count(spark, n_edges, MIN_PARTITION_EDGES)
        ),
        closing(
            Pinned(edges, key, hot or HotKeys.of(edges, key, n_edges))
        ) as pinned_edges,
    ):
        yield pinned_edges
