"""Test HNSW search and threshold search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tapewire.llm import jobs, nearest_neighbours
from tapewire.llm.small_world import HnswGraph
from tapewire.llm.threshold_search import top_inner_products

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [NAN, 1.0]),
    (94, [-INF, 1.0]),
    (None, [1.0, 1.0]),
]


def table(spark, rows):
    rows = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def cosine(a, b) -> float:
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def quantised_product(a, b) -> int:
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def brute_force_search(vectors: dict, query_ids, score_fn, k: int = 5) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidate_ids = (
            i
            for i in vectors
            if i != query_id and len(vectors[i]) == len(vectors[query_id])
        )
        top_k = sorted(
            (-score_fn(vectors[query_id], vectors[i]), i) for i in candidate_ids
        )[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(results)


def search_nearest_neighbours(vectors_df, queries_df, **options) -> list[tuple]:
    index = nearest_neighbours.build_index(vectors_df, **options)
    return sorted(
        map(
            tuple, nearest_neighbours.search(index, queries_df, block_size=20).collect()
        )
    )


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


@pytest.mark.parametrize("clusters", [0, 30])
def test_hnsw_recall_on_random_and_clustered_vectors(clusters):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2100, 32))
    if clusters:
        vectors = (
            rng.normal(size=(clusters, 32))[rng.integers(clusters, size=2100)]
            + vectors / 100
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, vectors = vectors[:100], vectors[100:]
    graph = HnswGraph.build(vectors, degree=16, breadth=64)
    assert graph.layer_sizes.tolist() == [2000, 125, 7]
    assert graph.neighbours.shape == (2000 * 32 + 132 * 16,)
    expected = np.argsort(-queries @ vectors.T)[:, :5]
    actual = graph.search(queries, 64)
    assert (
        np.mean([np.isin(top_k, row).mean() for top_k, row in zip(expected, actual)])
        > 0.97
    )


def test_nearest_neighbours_merges_shards_and_breaks_ties_by_id(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(900, 16)).tolist()))
    vectors |= dict.fromkeys(range(0, 900, 3), vectors[0])
    df = table(spark, vectors)
    actual = search_nearest_neighbours(df, df.where("vec_id % 20 = 0"), shard_size=300)
    assert recall(actual, brute_force_search(vectors, range(0, 900, 20), cosine)) > 0.98
    assert [row[2] for row in actual if row[0] == 60] == [0, 3, 6, 9, 12]
    assert all(
        score == pytest.approx(cosine(vectors[q], vectors[i]))
        for q, _, i, score in actual
    )


def test_nearest_neighbours_handles_edge_case_rows(spark):
    vectors = {1: [1.0, 0.0], 2: [1.0, 1.0], 3: [-1.0, 0.0], 4: [1.0, 2.0, 3.0]}
    rows = [
        *vectors.items(),
        (2, [1.0, 1.0]),
        (1, [0.0, 1.0]),
        (95, [0.0, 0.0]),
        *INVALID_VECTORS,
    ]
    rows = table(spark, rows).withColumns({"vector": lit(1), "shard": lit(2)})
    assert [row[:3] for row in search_nearest_neighbours(rows, rows)] == [
        r[:3] for r in brute_force_search(vectors, vectors, cosine)
    ]
    extreme_df = table(spark, {1: [1e300, 1e300], 2: [1e-300, 0.0]})
    assert search_nearest_neighbours(extreme_df, extreme_df)[0][3] == pytest.approx(
        0.5**0.5
    )
    assert (
        search_nearest_neighbours(table(spark, []), rows)
        == search_nearest_neighbours(rows, table(spark, []))
        == []
    )


@pytest.mark.parametrize(("lists", "spread"), [(2, 1.0), (3, 0.004), (9, 3e5)])
def test_threshold_search_is_exact(spark, lists, spread):
    values = np.random.default_rng(lists).normal(0, spread, size=(300, 7))
    values[::3], values[10], values[20] = values[0], 0, -np.abs(values[20])
    vectors = dict(enumerate(values.tolist()))
    df = table(spark, vectors)
    options = {"lists": lists, "depth": 5, "shard_size": 120, "block_size": 20}
    actual = top_inner_products(df, df.where("vec_id % 10 = 0"), **options).collect()
    assert sorted(map(tuple, actual)) == brute_force_search(
        vectors, range(0, 300, 10), quantised_product
    )


def test_threshold_search_handles_edge_case_rows(spark):
    vectors = {
        1: [1.0, 0.0],
        2: [0.0, 0.0],
        3: [-1.0, 0.3],
        4: [1.0, 2.0, 3.0],
        5: [],
        91: [],
    }
    df = table(spark, [*vectors.items(), (1, [1.0, 0.0]), *INVALID_VECTORS])
    df = df.withColumns({"list": lit(1), "score": lit(2)})
    actual = sorted(map(tuple, top_inner_products(df, df).collect()))
    assert actual == brute_force_search(vectors, vectors, quantised_product)
    assert top_inner_products(table(spark, []), table(spark, [])).count() == 0


def test_large_vectors_are_supported_unless_returned_score_overflows(spark):
    vectors = {
        1: [1.0, 0.5],
        2: [6e6, 1.0],
        3: [-7e6, 2.0],
        4: [0.0, 3.0],
        5: [-1.7e308, 9.0],
    }
    df = table(spark, vectors)
    result_df = top_inner_products(df, df.where("vec_id IN (1, 2, 4)"), k=3)
    assert sorted(map(tuple, result_df.collect())) == [
        (query_id, rank, neighbour_id, score * 256**2)
        for query_id, top_k in {
            1: [(2, 6_000_000.5), (4, 1.5), (3, -6_999_999)],
            2: [(1, 6_000_000.5), (4, 3), (3, 2 - 42 * 10**12)],
            4: [(5, 27), (3, 6), (2, 3)],
        }.items()
        for rank, (neighbour_id, score) in enumerate(top_k, 1)
    ]
    with pytest.raises(Exception, match="score of 5 for 3 does not fit"):
        top_inner_products(df, df.where("vec_id = 3"))


def test_search_jobs_agree_with_brute_force(spark, small_dir):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    exact_rows = sorted(
        map(tuple, jobs.highest_inner_products(spark, small_dir).collect())
    )
    assert exact_rows == brute_force_search(vectors, query_ids, quantised_product)
    approx_rows = jobs.nearest_embeddings(spark, small_dir).collect()
    assert recall(approx_rows, brute_force_search(vectors, query_ids, cosine)) >= 0.95
