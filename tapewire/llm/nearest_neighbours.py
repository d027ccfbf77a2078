"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so dense clusters and duplicates are spread across all shards.
Each query searches every shard's graph, the candidates are reranked by exact score, and the
per-shard results are merged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from tapewire.llm import vectors
from tapewire.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges
from tapewire.llm.frames import OutputSchema, create_persistent_scratch
from tapewire.llm.small_world import HnswGraph

_SHARD_SCHEMA = (
    "dim int, shard int, vectors array<double>, ids array<long>, id_offsets array<long>, "
    "layer_sizes array<long>, degree int, neighbours array<int>"
)
_SHARD_ARRAY_COLUMNS = "vectors", "ids", "id_offsets", "layer_sizes", "neighbours"
_QUERY_BATCH_SIZE = 256


class HnswIndex(NamedTuple):
    """A sharded HNSW index with one row of flat arrays per shard, storable as a regular table."""

    graphs: DataFrame
    shards: int


def build_index(
    rows: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_size: int = 8192,
    degree: int = 16,
    breadth: int = 64,
) -> HnswIndex:
    """Index valid rows in shards of about ``shard_size`` and write the index to shared storage.

    A search costs one graph traversal per shard, so make shards as large as task memory allows.
    Each node links to ``degree`` neighbours, chosen from the ``breadth`` nearest candidates found
    during insertion.

    Rows are dropped if the key is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by key, keeping the greatest vector. Identical
    vectors within a shard share one node. Other columns are ignored.
    """
    if min(degree, breadth) < 2:
        raise ValueError("The degree and the breadth must be at least 2.")
    output = OutputSchema(rows.sparkSession, _SHARD_SCHEMA)
    num_shards = vectors.num_partitions(rows.count(), shard_size)

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points, node_indices = np.unique(
            vectors.to_matrix(shard), axis=0, return_inverse=True
        )
        permutation = np.argsort(mix64(np.arange(len(points), dtype=np.uint64)))
        ids = shard["id"].to_numpy()[np.argsort(node_indices, kind="stable")]
        ids = RaggedArray(ids, lengths_to_offsets(np.bincount(node_indices))).take(
            permutation
        )
        points = points[permutation]
        graph = HnswGraph.build(_l2_normalize(points), degree, breadth)
        arrays = points.ravel(), ids.values, ids.offsets, graph.layer_sizes
        group_keys = shard["dim"][:1], shard["shard"][:1]
        return output.table(
            *group_keys, *([array] for array in arrays), [degree], [graph.neighbours]
        )

    sharded_df = _filter_nonzero_vectors(rows, key, vector).withColumn(
        "shard", vectors.hash_partition_id("id", num_shards)
    )
    # Use more partitions than shards so that shards rarely collide; empty partitions are cheap.
    grouped = sharded_df.repartition(4 * num_shards, "dim", "shard").groupBy(
        "dim", "shard"
    )
    graphs_df = create_persistent_scratch(rows.sparkSession).write(
        grouped.applyInArrow(build_shard, output.schema)
    )
    return HnswIndex(graphs_df, num_shards)


def search(
    index: HnswIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    breadth: int = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the double-precision cosine similarity of the original vectors, with ties broken by smaller id.
    A query is compared only with vectors of the same dimension, excluding the row with its own key.
    Queries are filtered and deduplicated like indexed rows. If there are fewer than ``k``
    candidates, all are returned; with no candidates or no queries, the result is empty.
    """
    num_blocks = vectors.num_partitions(queries.count(), block_size)
    valid_queries_df = _filter_nonzero_vectors(queries, key, vector).withColumn(
        "block", vectors.hash_partition_id("id", num_blocks)
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> list[np.ndarray]:
        arrays = {
            name: RaggedArray.of_lists(shard[name]).values
            for name in _SHARD_ARRAY_COLUMNS
        }
        points = arrays["vectors"].reshape(-1, shard["dim"][0].as_py())
        ids = RaggedArray(arrays["ids"], arrays["id_offsets"])
        degree = shard["degree"][0].as_py()
        graph = HnswGraph(
            _l2_normalize(points), arrays["layer_sizes"], degree, arrays["neighbours"]
        )
        results = []
        for offset in range(0, len(query_block), _QUERY_BATCH_SIZE):
            batch = query_block.slice(offset, _QUERY_BATCH_SIZE)
            query_vectors = vectors.to_matrix(batch)
            nodes = graph.search(_l2_normalize(query_vectors), max(breadth, k + 1))
            results.append(
                _rerank_candidates(
                    batch["id"].to_numpy(), query_vectors, nodes, points, ids, k
                )
            )
        return [np.concatenate(column) for column in zip(*results)]

    candidates_df = vectors.on_tiles(
        vectors.replicate_to_partitions(index.graphs, "block", num_blocks),
        vectors.replicate_to_partitions(valid_queries_df, "shard", index.shards),
        ["dim", "shard", "block"],
        2 * index.shards * num_blocks,
        "query_id long, vec_id long, score double",
        search_shard,
    )
    return vectors.rank_top_k(candidates_df, k)


def _rerank_candidates(
    query_ids, queries, nodes, points, ids: RaggedArray, k: int
) -> tuple:
    """Score candidate nodes exactly and return the rows that could rank in the top ``k``."""
    queries = _rescale(queries)[:, None]
    candidates = _rescale(points[nodes])
    scores = (candidates * queries).sum(axis=-1) / (
        _l2_norms(candidates) * _l2_norms(queries)
    )
    scores[nodes < 0] = -np.inf
    # Keep k + 1 candidates, because one of them may be the query itself.
    top_indices = np.lexsort((ids.values[ids.offsets[:-1]][nodes], -scores))[:, : k + 1]
    nodes, scores = (
        np.take_along_axis(a, top_indices, axis=1).ravel() for a in (nodes, scores)
    )
    counts = np.where(nodes < 0, 0, np.minimum(ids.lengths[nodes], k + 1))
    neighbour_ids = ids.values[concat_ranges(ids.offsets[nodes], counts)]
    repeated_query_ids = np.repeat(np.repeat(query_ids, top_indices.shape[1]), counts)
    not_self = repeated_query_ids != neighbour_ids
    return (
        repeated_query_ids[not_self],
        neighbour_ids[not_self],
        np.repeat(scores, counts)[not_self],
    )


def _filter_nonzero_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    return vectors.filter_finite_vectors(rows, key, vector).where(
        exists("vector", lambda x: x != 0)
    )


def _rescale(points: np.ndarray) -> np.ndarray:
    """Scale by a power of two to avoid overflow when squaring; cosine similarity is unchanged."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=-1, keepdims=True))[1])


def _l2_norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt((points * points).sum(axis=-1))


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale(points)
    return points / _l2_norms(points)[:, None]
