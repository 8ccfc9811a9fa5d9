"""Inner-product upper bounds and per-shard top-k search for ``pivot_search``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ANNULUS_ROWS = 256
NO_SCORE = np.iinfo(np.int64).min

# Margin for floating-point error in the bounds, as a fraction of the squared scale.
_TOLERANCE = 1e-6


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack integer vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def euclidean_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances, with a row per point and a column per pivot."""
    points = points.astype(float)
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norms - 2 * points @ pivots.T, 0))


@dataclass(frozen=True)
class Annuli:
    """Sets of vectors at distance ``inner`` to ``outer`` from a pivot, with norm <= ``longest``.

    ``pivots`` has one row per set, or a single row shared by all.
    """

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and annulus.

        The triangle inequality gives |q - x| >= ``gap``, and 2 <q, x> = |q|^2 + |x|^2 - |q - x|^2.
        Also, <q, x> <= <q, p> + |q| |x - p| for pivot p. The tighter of the two bounds is used.
        """
        norms = np.linalg.norm(queries.astype(float), axis=1)[:, None]
        pivot_dist = euclidean_distances(queries, self.pivots)
        gap = np.maximum(
            np.maximum(self.inner - pivot_dist, pivot_dist - self.outer), 0
        )
        gap_bound = (norms**2 + self.longest**2 - gap**2) / 2
        radius_bound = queries @ self.pivots.T + norms * self.outer
        scale = norms + self.longest + self.outer
        return np.maximum(
            np.minimum(gap_bound, radius_bound) + _TOLERANCE * scale**2, NO_SCORE
        )


class TopKAccumulator:
    """The running top ``k`` (score, id) pairs per query; ties go to the smaller id."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the top k of the queries at ``query_idx`` with their scores against ``ids``."""
        meets_threshold = scores.max(axis=1) >= self.floors[query_idx]
        query_idx = query_idx[meets_threshold]
        scores = scores[meets_threshold]
        all_ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([self.scores[query_idx], scores])
        top_idx = np.lexsort((all_ids, ~all_scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(all_ids, top_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(all_scores, top_idx, axis=1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )


def search_shard(
    shard: pa.Table, probes: pa.Table, pivot: np.ndarray, k: int
) -> pa.Table:
    """Return each probe's top ``k`` (query_id, vec_id, score) in a shard, with score >= ``floor``.

    The shard is sorted by distance from its pivot and split into annuli. Each query scans them in
    descending order of upper bound, and stops at the first bound below its k-th score.
    """
    shard = shard.sort_by("distance")
    ids = shard["vec_id"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    vectors = as_matrix(shard["vector"].combine_chunks(), len(pivot))
    queries = as_matrix(probes["vector"].combine_chunks(), len(pivot))
    radii = shard["distance"].to_numpy()
    norms = shard["norm"].to_numpy()
    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    outer = np.maximum.reduceat(radii, starts)
    max_norms = np.maximum.reduceat(norms, starts)
    upper_bounds = Annuli(pivot[None], radii[starts], outer, max_norms).ceilings(
        queries
    )
    # Multiply in the fastest dtype that represents every partial sum exactly.
    max_score = norms.max() * np.linalg.norm(queries.astype(float), axis=1).max()
    exact_dtype = (
        float if max_score < 2**52 else np.int64 if max_score < 2**62 else object
    )
    vectors = vectors.astype(exact_dtype)
    queries = queries.astype(exact_dtype)

    top_k = TopKAccumulator(probes["floor"].to_numpy(), k)
    active = np.arange(len(queries))
    for next_annuli in np.argsort(-upper_bounds, axis=1).T:
        active = active[
            upper_bounds[active, next_annuli[active]] >= top_k.floors[active]
        ]
        for annulus in np.unique(next_annuli[active]):
            query_idx = active[next_annuli[active] == annulus]
            rows = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
            products = queries[query_idx] @ vectors[rows].T
            scores = products.clip(NO_SCORE + 1, ~NO_SCORE).astype(np.int64)
            scores[query_ids[query_idx, None] == ids[rows]] = NO_SCORE
            top_k.offer(query_idx, scores, ids[rows])

    found = (top_k.scores > NO_SCORE) & (top_k.scores >= top_k.floors[:, None])
    return pa.table(
        {
            "query_id": query_ids[found.nonzero()[0]],
            "vec_id": top_k.ids[found],
            "score": top_k.scores[found],
        }
    )
