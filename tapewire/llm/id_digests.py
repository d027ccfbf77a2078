"""Compute a digest of the ids in each group, for groups of any size."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, shiftright, sort_array

from tapewire.llm.frames import OutputSchema

EMPTY_DIGEST = hashlib.sha256().hexdigest()

_ID_RANGE_BITS = 10
_GROUP_BATCH_SIZE = 10_000


def compute_id_digests(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Return the hex SHA-256 ``digest`` of each group's ids, sorted ascending and comma-joined.

    Ids must be distinct integers within a group; null ids are dropped. SHA-256 cannot be computed
    in parallel, but the other steps are distributed: ids are bucketed by range, then sorted and
    serialised per bucket, so a single task only has to stream the buckets through the hash.
    """
    group_type = df.schema[group_col].dataType.simpleString()
    output = OutputSchema(df.sparkSession, f"key {group_type}, digest string")

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        batch_pairs = (
            zip(batch["key"].to_pylist(), batch["ids"].to_pylist()) for batch in batches
        )
        for key, buckets in groupby(
            (pair for pairs in batch_pairs for pair in pairs), itemgetter(0)
        ):
            digest = hashlib.sha256(next(buckets)[1])
            for _, ids in buckets:
                digest.update(b"," + ids)
            yield key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _GROUP_BATCH_SIZE)):
            yield output(*map(list, zip(*rows)))

    ids_df = df.select(
        col(group_col).alias("key"), col(id_col).cast("long").alias("id")
    )
    joined_ids = array_join(sort_array(collect_list("id")).cast("array<string>"), ",")
    return (
        ids_df.dropna(subset="id")
        .groupBy("key", shiftright("id", _ID_RANGE_BITS).alias("stretch"))
        .agg(joined_ids.cast("binary").alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "stretch")
        .mapInArrow(hash_partition, output.schema)
        .toDF(group_col, "digest")
    )
