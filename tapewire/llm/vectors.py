"""Shared helpers for the two vector searches: input cleaning and tiled candidate-query joins.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. A tile
pairs one shard with one block. Neither side is broadcast, so both can be large.
"""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tapewire.llm.arrays import RaggedArray
from tapewire.llm.frames import OutputSchema
from tapewire.operators.grouping import get_top_n_per_group


def filter_finite_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``id``, ``vector`` and ``dim`` for rows with a non-null key and a finite vector.

    Rows are deduplicated by key, keeping the greatest vector.
    """
    typed = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = typed.where(col("id").isNotNull() & is_finite)
    deduplicated = valid.groupBy("id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("dim", size("vector"))


def num_partitions(row_count: int, partition_size: int) -> int:
    return max(1, ceil(row_count / partition_size))


def hash_partition_id(key: str, partition_count: int) -> Column:
    return pmod(xxhash64(key), lit(partition_count)).cast("int")


def replicate_to_partitions(
    df: DataFrame, column: str, partition_count: int
) -> DataFrame:
    """Replicate each row once per partition of the other side, with its id in ``column``."""
    return df.withColumn(column, explode(sequence(lit(0), lit(partition_count - 1))))


def on_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    num_tasks: int,
    schema: str,
    func: Callable[[pa.Table, pa.Table], Sequence],
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each tile that has both candidates and queries."""
    output = OutputSchema(candidates.sparkSession, schema)

    def process_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            output.table(*func(shard, block))
            if len(shard) and len(block)
            else output.empty()
        )

    left, right = (
        df.repartition(num_tasks, *keys).groupBy(*keys) for df in (candidates, queries)
    )
    return left.cogroup(right).applyInArrow(process_tile, output.schema)


def to_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a 2-D array. All vectors must have the same dimension."""
    vectors = RaggedArray.of_lists(table["vector"])
    return vectors.values.reshape(vectors.rows, vectors.lengths[0])


def rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` scores, ranked from 1, with ties going to the smaller id."""
    top_k = get_top_n_per_group(scores, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
