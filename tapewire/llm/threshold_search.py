"""Exact top-k inner products by the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vectors are split into ``lists`` slices, and a candidate's score is the sum of its partial scores
over those slices. No task sees more than one slice until the last phase.

1. Take the top candidates of each list. Their full scores give a cutoff that at least ``k``
   candidates reach.
2. A candidate that reaches the cutoff must score at least ``cutoff / lists`` in some list. Fetch
   only those entries from each list, then prune with upper bounds on the missing partial scores.
3. Compute exact scores for the remaining candidates.

Partial scores can be negative, so a missing one cannot be treated as zero. That is why the first
phase computes full scores for its candidates. The lists hold 64-bit integers. The rare vector that
is empty, or whose norm could overflow them, is scored with arbitrary-precision integers instead.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    format_string,
    lit,
    raise_error,
    transform,
    when,
)

from tapewire.llm import vectors
from tapewire.llm.arrays import RaggedArray
from tapewire.llm.frames import create_persistent_scratch, passing_scratch
from tapewire.operators.grouping import get_top_n_per_group, union_all

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_PAIR_KEY = ["query_id", "vec_id"]
_SCORE_BATCH_SIZE = 2**21
# Below this squared norm, no score or bound can overflow a long.
_MAX_SQUARED_NORM = 2.0**61


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: float = 256,
    lists: int = 2,
    depth: int = 32,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and the score is the integer inner
    product. Ties go to the smaller id. A query is only compared with vectors of the same dimension,
    and never with the row that has the same key. Each list contributes ``depth`` candidates in the
    first phase; like the shard and block sizes, this affects the cost but never the result.

    Rows with a null key, a null vector, or a null or non-finite component are dropped. All other
    vectors are scored regardless of magnitude; an error is raised only if a returned score
    overflows 64 bits. Empty vectors score 0 against each other. Rows are deduplicated by key,
    keeping the greatest vector. Other columns are ignored. If there are fewer than ``k``
    candidates, all are returned; with no candidates or no queries, the result is empty.
    """
    spark = rows.sparkSession
    with passing_scratch(spark) as scratch:
        # Among identical vectors only the k + 1 smallest ids can be returned, so drop the rest.
        candidates = _quantise_vectors(rows, key, vector, scale)
        candidates = get_top_n_per_group(
            candidates, ["vector", "unlisted"], ["id"], k + 1
        )
        candidates = scratch.write(candidates.drop("place"))
        queries = scratch.write(_quantise_vectors(queries, key, vector, scale))
        corpus, corpus_fallback = _Side.split(candidates, shard_size)
        probes, probes_fallback = _Side.split(queries, block_size)
        search = _ScoreLists(
            corpus.rows, probes.rows, lists, corpus.parts, probes.parts
        )

        exact = scratch.write(search.resolved(search.nominees(max(depth, k))))
        # A query with fewer than k first-phase candidates has no others, so it needs no cutoff.
        entries = search.entries_reaching(_kth_score_cutoffs(exact, k))
        partial = entries.groupBy(*_PAIR_KEY).agg(
            F.sum("score").alias("score"),
            (lists - F.count("*")).alias("missing"),
            F.max("ceiling").alias("ceiling"),
        )
        partial = scratch.write(partial.join(exact, _PAIR_KEY, "left_anti"))
        exact = exact.unionByName(
            partial.where("missing = 0").select(*_PAIR_KEY, "score")
        )
        bounded = partial.where("missing > 0").join(
            _kth_score_cutoffs(exact, k), "query_id"
        )
        unresolved = bounded.where("score + missing * ceiling >= cutoff").select(
            *_PAIR_KEY
        )
        sides = (
            (corpus, probes_fallback),
            (corpus_fallback, probes),
            (corpus_fallback, probes_fallback),
        )
        fallback = [
            _brute_force_top_k(a, b, k, scale) for a, b in sides if a.count and b.count
        ]
        scores = union_all([exact, search.resolved(unresolved)]).withColumn(
            "fits", lit(True)
        )
        order = [desc("score"), col("fits") == (col("score") > 0), "vec_id"]
        top = get_top_n_per_group(
            union_all([scores, *fallback]), ["query_id"], order, k
        )
        overflow = format_string(
            "The score of %d for %d does not fit 64 bits.", *_PAIR_KEY[::-1]
        )
        score = when(col("fits"), col("score")).otherwise(raise_error(overflow))
        top = top.select(
            "query_id", col("place").alias("rank"), "vec_id", score.alias("score")
        )
        return create_persistent_scratch(spark).write(top)


def _quantise_vectors(
    rows: DataFrame, key: str, vector: str, scale: float
) -> DataFrame:
    """Quantise ``vector`` to integers, moving empty or oversized vectors to ``unlisted`` as is."""
    finite = vectors.filter_finite_vectors(rows, key, vector)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + (x * scale) ** 2)
    quantised = transform("vector", lambda x: floor(x * scale))
    fits = (squared_norm < _MAX_SQUARED_NORM) & (col("dim") > 0)
    return finite.withColumns(
        {"vector": when(fits, quantised), "unlisted": when(~fits, col("vector"))}
    )


@dataclass(frozen=True)
class _Side:
    """A subset of the candidates or queries, with its row count and number of shards or blocks."""

    rows: DataFrame
    count: int
    parts: int

    @classmethod
    def split(cls, rows: DataFrame, partition_size: int) -> list["_Side"]:
        """Split rows into quantised vectors and ``unlisted`` ones for the brute-force fallback."""
        columns = "vector", "unlisted"
        sides = (
            rows.select("id", "dim", col(name).alias("vector")).dropna()
            for name in columns
        )
        counts = rows.agg(*map(F.count, columns)).first()
        return [
            cls(side, n, vectors.num_partitions(n, partition_size))
            for side, n in zip(sides, counts)
        ]


def _brute_force_top_k(
    candidates: _Side, queries: _Side, k: int, scale: float
) -> DataFrame:
    """Return each query's top ``k`` per tile. Overflows are clamped and have ``fits`` false."""
    limits = np.iinfo(np.int64)

    def to_bigint_matrix(rows: pa.Table) -> np.ndarray:
        def quantise(x: int | float) -> int:
            if isinstance(x, int):
                return x
            product = x * scale
            return math.floor(
                product if math.isfinite(product) else Fraction(x) * Fraction(scale)
            )

        return np.frompyfunc(quantise, 1, 1)(vectors.to_matrix(rows).astype(object))

    def tile_top_k(shard: pa.Table, block: pa.Table) -> list[list]:
        points = to_bigint_matrix(shard)
        ids = shard["id"].to_pylist()
        results = []
        for query_id, query in zip(block["id"].to_pylist(), to_bigint_matrix(block)):
            scores = zip((points * query).sum(axis=1, initial=0), ids)
            for neg_score, vec_id in nsmallest(
                k, ((-s, i) for s, i in scores if i != query_id)
            ):
                clamped = min(max(-neg_score, limits.min), limits.max)
                results.append((query_id, vec_id, clamped, clamped == -neg_score))
        return [[row[column] for row in results] for column in range(4)]

    tiles = _ScoreLists(
        candidates.rows, queries.rows, 1, candidates.parts, queries.parts
    )
    replicated = vectors.replicate_to_partitions(
        queries.rows, "shard", candidates.parts
    )
    return tiles.on_tiles(
        candidates.rows, replicated, [], f"{_SCORES_SCHEMA}, fits boolean", tile_top_k
    )


def _kth_score_cutoffs(scores: DataFrame, k: int) -> DataFrame:
    kth = vectors.rank_top_k(scores, k).where(col("rank") == k)
    return kth.select(
        "query_id", col("score").alias("cutoff"), col("vec_id").alias("last_id")
    )


@dataclass(frozen=True)
class _ScoreLists:
    """The partial score lists of all queries, computed tile by tile and never materialised."""

    candidates: DataFrame
    queries: DataFrame
    lists: int
    shards: int
    blocks: int

    def nominees(self, depth: int) -> DataFrame:
        def tile_top_n(shard: pa.Table, block: pa.Table) -> list[np.ndarray]:
            ids, results = shard["id"].to_numpy(), []
            for batch, scores, is_self in _partial_scores(shard, block):
                scores[is_self] = np.iinfo(np.int64).min
                top = np.argpartition(scores, -min(depth, len(ids)), axis=1)[:, -depth:]
                selected = np.zeros(scores.shape, bool)
                np.put_along_axis(selected, top, True, axis=1)
                rows, columns = np.nonzero(selected & ~is_self)
                entries = (
                    batch["id"].to_numpy()[rows],
                    ids[columns],
                    scores[rows, columns],
                )
                results.append((*entries, batch["list"].to_numpy()[rows]))
            return [np.concatenate(column) for column in zip(*results)]

        local = self._on_lists(self.queries, f"{_SCORES_SCHEMA}, list int", tile_top_n)
        top = get_top_n_per_group(
            local, ["query_id", "list"], [desc("score"), "vec_id"], depth
        )
        return top.select(*_PAIR_KEY).distinct()

    def entries_reaching(self, cutoffs: DataFrame) -> DataFrame:
        """Return entries that reach the uniform threshold, with a ``ceiling`` bounding the rest."""
        lists = self.lists

        def filter_by_threshold(shard: pa.Table, block: pa.Table) -> list[np.ndarray]:
            ids, results = shard["id"].to_numpy(), []
            for batch, scores, is_self in _partial_scores(shard, block):
                cutoff, last_id = (
                    batch[name].to_numpy()[:, None] for name in ("cutoff", "last_id")
                )
                # An id larger than the k-th result's loses ties, so it must exceed the cutoff.
                ceilings = np.where(
                    ids > last_id, cutoff // lists, (cutoff - 1) // lists
                )
                rows, columns = np.nonzero((scores > ceilings) & ~is_self)
                pairs = batch["id"].to_numpy()[rows], ids[columns]
                results.append((*pairs, scores[rows, columns], ceilings[rows, columns]))
            return [np.concatenate(column) for column in zip(*results)]

        with_cutoffs = self.queries.join(
            cutoffs.withColumnRenamed("query_id", "id"), "id"
        )
        return self._on_lists(
            with_cutoffs, f"{_SCORES_SCHEMA}, ceiling long", filter_by_threshold
        )

    def resolved(self, pairs: DataFrame) -> DataFrame:
        """Compute full scores for ``pairs``, sending each shard ids and one vector per query."""
        shard = vectors.hash_partition_id("vec_id", self.shards).alias("shard")
        requested = pairs.groupBy(col("query_id").alias("id"), shard).agg(
            collect_list("vec_id").alias("wanted")
        )

        def score_pairs(shard: pa.Table, block: pa.Table) -> list[np.ndarray]:
            shard = shard.sort_by("id")
            vec_ids = RaggedArray.of_lists(block["wanted"])
            points = vectors.to_matrix(shard)
            indices = np.searchsorted(shard["id"], vec_ids.values)
            groups = zip(
                np.split(indices, vec_ids.offsets[1:-1]), vectors.to_matrix(block)
            )
            scores = np.concatenate([points[rows] @ query for rows, query in groups])
            return [block["id"].to_numpy()[vec_ids.owners()], vec_ids.values, scores]

        lookups = self.queries.join(requested, "id")
        return self.on_tiles(self.candidates, lookups, [], _SCORES_SCHEMA, score_pairs)

    def _on_lists(self, queries: DataFrame, schema: str, func) -> DataFrame:
        def slice_vectors(rows: DataFrame) -> DataFrame:
            width = ceil(col("dim") / self.lists).cast("int")
            subvector = F.slice("vector", col("list") * width + 1, width)
            return vectors.replicate_to_partitions(rows, "list", self.lists).withColumn(
                "vector", subvector
            )

        replicated = vectors.replicate_to_partitions(
            slice_vectors(queries), "shard", self.shards
        )
        return self.on_tiles(
            slice_vectors(self.candidates), replicated, ["list"], schema, func
        )

    def on_tiles(
        self, candidates, queries, keys: list[str], schema: str, func
    ) -> DataFrame:
        sharded = candidates.withColumn(
            "shard", vectors.hash_partition_id("id", self.shards)
        )
        return vectors.on_tiles(
            vectors.replicate_to_partitions(sharded, "block", self.blocks),
            queries.withColumn("block", vectors.hash_partition_id("id", self.blocks)),
            ["dim", "shard", "block", *keys],
            self.shards * self.blocks * self.lists,
            schema,
            func,
        )


def _partial_scores(shard: pa.Table, block: pa.Table) -> Iterator[tuple]:
    """Yield each batch of queries with its scores against the shard and a self-match mask."""
    points = vectors.to_matrix(shard)
    ids = shard["id"].to_numpy()
    batch_size = max(1, _SCORE_BATCH_SIZE // len(shard))
    for start in range(0, len(block), batch_size):
        batch = block.slice(start, batch_size)
        yield batch, _exact_inner_products(vectors.to_matrix(batch), points), batch[
            "id"
        ].to_numpy()[:, None] == ids


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using much faster doubles when they cannot round."""
    max_product = int(np.abs(queries).max(initial=0)) * int(
        np.abs(points).max(initial=0)
    )
    if max_product * points.shape[1] >= 2**53:
        return queries @ points.T
    return (queries.astype(float) @ points.T.astype(float)).astype(np.int64)
