import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from colophon.llm import annuli, queries
from colophon.llm.pivot_search import PivotIndex, quantise
from tests.llm.corpora import write_data_folder, add_conflicting_columns
from tests.support import to_multiset, load_rows, get_physical_plan


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return results


def integers(embedding) -> list[int]:
    return [math.floor(1024 * x) for x in embedding]


def search_all(spark, rows, k: int, query_stride: int = 1):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = PivotIndex.build(
        quantise(add_conflicting_columns(embeddings_df, "vector", "pivot", "score"))
    )
    queries_df = index.rows.filter(f"vec_id % {query_stride} = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return to_multiset(index.search(queries_df, k))


def test_matches_brute_force_on_sample(spark, large_sample_dir):
    rows = load_rows(large_sample_dir, "embeddings")
    vectors = {row["vec_id"]: integers(row["embedding"]) for row in rows}
    expected = brute_force_top_k(vectors, [i for i in vectors if i % 100 == 0], 10)
    assert to_multiset(queries.exact_top_k(spark, large_sample_dir)) == to_multiset(
        expected
    )


def test_matches_reference_sql_on_sample_with_edge_case_vectors(
    spark, sample_dir, tmp_path
):
    edge_cases = [None, [], [1.0, None], [math.nan], [math.inf], [0.5, -0.0004]]
    rows = [
        {"vec_id": -100 * n, "embedding": vector}
        for n, vector in enumerate(edge_cases, 1)
    ]
    table = pa.Table.from_pylist(rows + load_rows(sample_dir, "embeddings"))
    with duckdb.connect() as conn:
        conn.register("embeddings", table)
        expected = conn.execute(queries.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    result_df = queries.exact_top_k(
        spark, write_data_folder(tmp_path, embeddings=table)
    )
    assert expected and to_multiset(result_df) == to_multiset(expected)


def test_handles_clusters_with_varying_norms_and_many_duplicates(spark, any_crowd):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 3)) * rng.uniform(0.1, 4, (6, 1))
    points = centroids[rng.integers(0, 6, 300)] + rng.normal(0, 0.05, (300, 3))
    points[::3] = points[0]
    rows = list(enumerate(points.round(2).tolist()))
    vectors = {vec_id: integers(embedding) for vec_id, embedding in rows}
    assert search_all(spark, rows, 5, 10) == to_multiset(
        brute_force_top_k(vectors, range(0, 300, 10), 5)
    )


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark, capsys):
    vectors_df = spark.range(30_000).selectExpr(
        "id AS vec_id", "array(id % 3, 1) AS vector"
    )
    index = PivotIndex.build(vectors_df)
    assert to_multiset(index.contenders(2).select("vec_id")) == to_multiset(
        (i,) for i in range(9)
    )
    assert "row_number(), 3, Partial" in get_physical_plan(index.contenders(2), capsys)
    queries_df = vectors_df.filter("vec_id IN (2, 29999)").withColumnRenamed(
        "vec_id", "query_id"
    )
    expected = [(2, 1, 5, 5), (2, 2, 8, 5), (29_999, 1, 2, 5), (29_999, 2, 5, 5)]
    assert to_multiset(index.search(queries_df, 2)) == to_multiset(expected)


def test_handles_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1.0, -0.0004]), (2, [0.0, 0.0]), (3, []), (-4, [0.5, 1.0, 2.0])]
    valid_rows += [
        (5, [2e6 + 0.001, 3.0]),
        (6, [2e6 + 0.003, -1e6]),
        (11, [0.0, 0.0, -1e12]),
    ]
    invalid_rows = [(7, None), (8, [1.0, None]), (9, [math.nan]), (10, [-math.inf])]
    bad_id_rows = [(None, [9.0, 9.0]), valid_rows[0], (2, [5.0, 5.0])]
    vectors = {vec_id: integers(embedding) for vec_id, embedding in valid_rows}
    expected = brute_force_top_k(vectors, vectors, 10)
    assert search_all(
        spark, valid_rows + invalid_rows + bad_id_rows, 10
    ) == to_multiset(expected)


def test_clamps_scores_on_int64_overflow(spark):
    rows = [(0, [1e300]), (1, [-1e30]), (2, [1.0])]
    assert search_all(spark, rows, 3, 100) == to_multiset(
        [(0, 1, 2, 2**63 - 1), (0, 2, 1, 1 - 2**63)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search_all(spark, rows, 3) == to_multiset([])


def test_score_bounds_terminate_search_early(monkeypatch):
    offer_calls = []
    original_offer = annuli.TopKAccumulator.offer
    monkeypatch.setattr(
        annuli.TopKAccumulator,
        "offer",
        lambda *args: offer_calls.append(original_offer(*args)),
    )
    radii = np.arange(20 * annuli.ANNULUS_ROWS)
    vectors = [[radius, 0] for radius in radii]
    shard = pa.table(
        {"vec_id": radii, "vector": vectors, "distance": radii, "norm": radii}
    )
    probes = pa.table(
        {"query_id": [-1], "vector": [[3, 0]], "floor": [annuli.NO_SCORE]}
    )
    hits = annuli.search_shard(shard, probes, np.zeros(2), 2)
    assert (
        hits["vec_id"].to_pylist() == [radii[-1], radii[-2]] and len(offer_calls) == 1
    )
