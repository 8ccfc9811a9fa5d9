"""Exact top-k inner-product search on a pivot-distance index (Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance from it. A query first searches one
nearby shard to get a lower bound on its k-th score. It is then routed only to the cells that can
still reach that bound, and within them only to the annuli that can. Shards and query blocks have
bounded size, so neither side is broadcast and a skewed cell is split across many tasks. Duplicate
vectors are pruned to the few that can win a tie-break.

Pruning efficiency depends on how clustered the vectors are, but the result is always exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from colophon.llm.annuli import (
    NO_SCORE,
    Annuli,
    as_matrix,
    euclidean_distances,
    search_shard,
)
from colophon.llm.groups import bounded_sample, store

MAX_PIVOTS = 1024
PIVOT_SAMPLE_ROWS = 8192
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192

_LLOYD_STEPS = 5
_ROWS_PER_STEP = 1024
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return (vec_id, vector), mapping each component x of ``embedding`` to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Values are
    clamped to the 64-bit range. Rows are deduplicated by id, keeping the smallest vector. Other
    columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    vectors = valid_rows.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class PivotIndex:
    """Materialised ``rows`` of (vec_id, vector, pivot, distance, norm) and their ``pivots``."""

    rows: DataFrame
    pivots: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = PIVOT_SAMPLE_ROWS
    ) -> "PivotIndex":
        """Index the output of ``quantise``, fitting the pivots on at most ``sample_rows`` rows.

        Vectors may differ in length; shorter ones are treated as zero-padded.
        """
        vectors = store(vectors.select("vec_id", "vector"), "vectors")
        n_rows, n_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
        sample = bounded_sample(vectors, "vec_id", sample_rows).toArrow()["vector"]
        n_pivots = min(MAX_PIVOTS, math.ceil(math.sqrt(n_rows) / 4))
        pivots = _fit_centroids(
            as_matrix(sample.combine_chunks(), n_dims or 1), n_pivots
        )

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _chunk_batches(batches):
                points = as_matrix(batch["vector"], pivots.shape[1]).astype(float)
                nearest = euclidean_distances(points, pivots).argmin(axis=1)
                norms = [
                    np.linalg.norm(v, axis=1)
                    for v in (points - pivots[nearest], points)
                ]
                names = [*batch.column_names, "pivot", "distance", "norm"]
                yield pa.record_batch([*batch.columns, nearest, *norms], names)

        schema = (
            "vec_id long, vector array<long>, pivot long, distance double, norm double"
        )
        return cls(
            store(vectors.mapInArrow(assign_pivots, schema), "pivot-index"), pivots
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's top ``k`` inner products as (query_id, rank, vec_id, score).

        ``queries`` has one row of (query_id, vector) per id. The vector with a query's own id is
        excluded. Ties go to the smaller ``vec_id``. If there are fewer than ``k`` candidates, all
        are returned. Scores are clamped to the 64-bit range.
        """
        queries = store(queries.select("query_id", "vector"), "queries")
        n_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))
        no_bound = lit(int(NO_SCORE))
        shards = _Shards.of(store(self.contenders(k), "contenders"), self.pivots)
        seed_hits = shards.top(
            queries.withColumn("floor", no_bound), k, n_blocks, everywhere=False
        )
        lower_bounds = seed_hits.filter(col("rank") == k).select("query_id", "score")
        bounded_queries = queries.join(lower_bounds, "query_id", "left").select(
            "query_id", "vector", coalesce("score", no_bound).alias("floor")
        )
        return shards.top(bounded_queries, k, n_blocks, everywhere=True)

    def contenders(self, k: int) -> DataFrame:
        """Return the indexed rows, dropping duplicate vectors that can never rank in the top ``k``.

        Identical vectors have the same score, and at most one of them is the query itself, so only
        their ``k + 1`` smallest ids can rank. Spark applies this limit per task before the shuffle.
        """
        row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        return (
            self.rows.withColumn("copy", row_num)
            .filter(col("copy") <= k + 1)
            .drop("copy")
        )


@dataclass(frozen=True)
class _Shards:
    """Indexed ``rows``, with the bounds and shard count of each pivot's cell."""

    rows: DataFrame
    cells: Annuli
    n_shards: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, pivots: np.ndarray) -> "_Shards":
        cell_stats = np.zeros((len(pivots), 4))
        aggregates = [count("*"), F.min("distance"), F.max("distance"), F.max("norm")]
        for pivot, *values in rows.groupBy("pivot").agg(*aggregates).collect():
            cell_stats[pivot] = values
        sizes, *bounds = cell_stats.T
        return cls(
            rows, Annuli(pivots, *bounds), np.ceil(sizes / SHARD_ROWS).astype(np.int64)
        )

    def top(
        self, queries: DataFrame, k: int, n_blocks: int, everywhere: bool
    ) -> DataFrame:
        """Return the top ``k`` hits for each query.

        With ``everywhere``, search all shards that can reach the query's lower bound (``floor``).
        Otherwise, search one shard of its nearest cell.
        """
        pivots = self.cells.pivots
        shard_counts = from_json(lit(str(self.n_shards.tolist())), "array<long>")
        n_shards = shard_counts[col("pivot")]
        hashed_shard = array(pmod(xxhash64("query_id"), n_shards))
        shards = sequence(lit(0), n_shards - 1) if everywhere else hashed_shard
        probes = (
            store(self._routed(queries, everywhere), "routes")
            .withColumn("pivot", explode("pivots"))
            .drop("pivots")
            .withColumn("shard", explode(shards))
            .withColumn("block", pmod(F.hash("query_id"), lit(n_blocks)))
        )
        keys = store(probes.select("pivot", "shard", "block").distinct(), "meetings")
        sharded = self.rows.withColumn("shard", pmod(xxhash64("vec_id"), n_shards))
        candidates = sharded.join(keys, ["pivot", "shard"])

        def search_group(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard):
                return pa.table(
                    dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, int))
                )
            return search_shard(
                shard, query_block, pivots[shard["pivot"][0].as_py()], k
            )

        cogrouped = candidates.groupBy(*keys.columns).cogroup(
            probes.groupBy(*keys.columns)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        hits = cogrouped.applyInArrow(search_group, _HITS_SCHEMA).select(
            "query_id", rank, "vec_id", "score"
        )
        return hits.filter(col("rank") <= k)

    def _routed(self, queries: DataFrame, everywhere: bool) -> DataFrame:
        cells, non_empty = self.cells, self.n_shards > 0

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _chunk_batches(batches):
                points = as_matrix(batch["vector"], cells.pivots.shape[1])
                if everywhere:
                    mask = cells.ceilings(points) >= batch["floor"].to_numpy()[:, None]
                else:
                    dists = np.where(
                        non_empty, euclidean_distances(points, cells.pivots), np.inf
                    )
                    mask = dists == dists.min(axis=1, initial=np.inf, keepdims=True)
                pivot_ids = [np.flatnonzero(row) for row in mask & non_empty]
                yield batch.append_column(
                    "pivots", pa.array(pivot_ids, pa.list_(pa.int64()))
                )

        schema = "query_id long, vector array<long>, floor long, pivots array<long>"
        return queries.mapInArrow(route_queries, schema)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            yield batch[start : start + _ROWS_PER_STEP]


def _fit_centroids(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Run a few k-means iterations. Any pivots give exact results, but centroids prune more."""
    pivots = sample[:n_pivots].astype(float)
    for _ in range(_LLOYD_STEPS if len(pivots) else 0):
        nearest = euclidean_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots
