"""Parquet folders bucketed by key, so Spark can join them on that key without a shuffle.

Rows are bucketed and sorted by ``_slot``, a hash of the key. The key itself is unsuitable as a
join key: it may contain nulls, and Spark shuffles both sides of a null-safe join.

Spark reads bucketing metadata only from the catalog, so a temporary external table is registered
in the current database while a folder is written or opened. Dropping it never deletes the files.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tapewire.folders import Folder

SLOT_COLUMN = "_slot"
BUCKET_METADATA_FILE = "_buckets"
ROWS_PER_BUCKET = 2_000_000
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"


def slotted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(SLOT_COLUMN, xxhash64(*keys))


def build_key_filter(values: Mapping[str, Column]) -> Column:
    """Build a single-key lookup predicate that lets Spark prune buckets and row groups."""
    condition = col(SLOT_COLUMN) == xxhash64(*values.values())
    for name, value in values.items():
        condition &= col(name).eqNullSafe(value)
    return condition


def write(rows: DataFrame, keys: Sequence[str], max_rows: int, folder: Folder) -> None:
    """Write a new folder with one sorted file per bucket. ``max_rows`` sets the bucket count."""
    max_buckets = int(rows.sparkSession.conf.get(_MAX_BUCKETS_KEY))
    num_buckets = min(max(math.ceil(max_rows / ROWS_PER_BUCKET), 1), max_buckets)
    writer = (
        slotted(rows, keys)
        .repartition(num_buckets, SLOT_COLUMN)
        .write.bucketBy(num_buckets, SLOT_COLUMN)
        .sortBy(SLOT_COLUMN)
    )
    with _temporary_catalog_table(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder.uri())
    folder.write_json(BUCKET_METADATA_FILE, {"buckets": num_buckets})


def read(folder: Folder, schema: StructType) -> DataFrame:
    """Read the folder as a bucketed table, including the ``_slot`` column."""
    num_buckets = int(folder.read_json(BUCKET_METADATA_FILE)["buckets"])
    location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}, {SLOT_COLUMN} BIGINT) USING parquet "
            f"CLUSTERED BY ({SLOT_COLUMN}) SORTED BY ({SLOT_COLUMN}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return folder.spark.table(table_name).select(*schema.names, SLOT_COLUMN)


def merge_changes(
    base_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    """Upsert changes into the base rows, except where the base row has a greater ``newest_by``.

    Both inputs must have ``_slot`` and unique keys. Filters on the result are still pushed down.
    """
    key = struct(*keys)
    version = struct(*newest_by)

    def drop_superseded(
        rows: DataFrame, other_df: DataFrame, is_superseded: Column
    ) -> DataFrame:
        other_df = other_df.select(SLOT_COLUMN, key, version).toDF(
            "_its_slot", "_its_key", "_its_age"
        )
        # Use BETWEEN: with an equality, Spark would require both sides partitioned by the key too.
        same_key = key.between(col("_its_key"), col("_its_key"))
        return rows.join(
            other_df,
            (col(SLOT_COLUMN) == col("_its_slot")) & same_key & is_superseded,
            "anti",
        )

    unchanged_df = drop_superseded(
        base_df, changes_df, col("_its_age") >= version if newest_by else lit(True)
    )
    if newest_by:
        changes_df = drop_superseded(changes_df, base_df, col("_its_age") > version)
    return unchanged_df.unionByName(changes_df, allowMissingColumns=True)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tapewire_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
