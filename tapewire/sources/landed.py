"""Readers for the tables that collectors land in a data directory, using their declared schemas.

A table's files may be at any depth under its directory. A ``fetched_date=yyyy-MM-dd`` partition
must contain only rows fetched on that UTC date, and scans of other dates never list its files.
If date partitions have ``name=value`` subpartitions, they must all use the same layout.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tapewire.folders import VISIBLE_FILES_GLOB, Folder
from tapewire.functions.times import instant, utc_day
from tapewire.operators.grouping import union_all
from tapewire.sinks.tables import create_empty_df
from tapewire.sources.consumed import ConsumedFiles

FETCHED_DATE = "fetched_date"

# A backlog is processed in micro-batches of this size, which bounds both the data cached per batch
# and the work repeated after a failure.
BYTES_PER_BATCH = 2**40


class DateRange(NamedTuple):
    """An inclusive range of UTC dates from ``first`` to ``last``. Either bound is optional."""

    first: date | None = None
    last: date | None = None

    def holds(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def cover(self, timestamp_col: str) -> Column:
        """Build a range filter on the raw timestamp, so it is pushed down to the Parquet scan."""
        condition = lit(True)
        if self.first:
            start = datetime.combine(self.first, time.min, timezone.utc)
            condition &= col(timestamp_col) >= instant(start)
        if self.last:
            end = datetime.combine(self.last, time.max, timezone.utc)
            condition &= col(timestamp_col) <= instant(end)
        return condition


@dataclass(frozen=True)
class LandingZone:
    """A landing directory for Parquet files, with an optional archive for consumed files."""

    folder: Folder
    schema: str
    consumed: ConsumedFiles | None = None

    def read(self) -> DataFrame:
        spark = self.folder.spark
        return union_all(
            [read_parquet(spark, root.path, self.schema) for root in self._roots()]
        )

    def read_days(self, date_range: DateRange = DateRange()) -> DataFrame:
        """Return the rows with ``fetched_at`` in the date range, adding ``fetched_date``.

        For date-partitioned files this is a partition column, so downstream filters and joins on it
        also prune partitions. Other files are filtered by Parquet statistics, with the same result.
        """
        dated_schema = f"{self.schema}, {FETCHED_DATE} DATE"
        dfs = [
            df
            for root in self._roots()
            for df in self._parts(root, date_range, dated_schema)
        ]
        combined_df = (
            union_all(dfs) if dfs else create_empty_df(self.folder.spark, dated_schema)
        )
        return combined_df.where(date_range.cover("fetched_at")).select(
            *StructType.fromDDL(dated_schema).names
        )

    def stream(
        self, progress: Folder | None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive, for the query that checkpoints to ``progress``."""
        spark = self.folder.spark
        if not self.consumed:
            return stream_parquet(spark, self.folder.path, self.schema, files_per_batch)
        options = self.consumed.claim(self.folder, progress)
        # Spark tolerates a subdirectory disappearing during listing only if a glob matched it.
        reader = (
            build_file_stream_reader(spark, files_per_batch)
            .schema(self.schema)
            .options(**options)
        )
        return reader.parquet((self.folder / VISIBLE_FILES_GLOB).path)

    def _roots(self) -> list[Folder]:
        archive_dir = self.consumed and self.consumed.of(self.folder)
        return (
            [self.folder, archive_dir]
            if archive_dir and archive_dir.exists()
            else [self.folder]
        )

    def _parts(
        self, root: Folder, date_range: DateRange, dated_schema: str
    ) -> list[DataFrame]:
        entries = {
            name: _parse_partition_date(name)
            for name in root.matching(VISIBLE_FILES_GLOB)
        }
        partition_paths = [
            (root / name).path
            for name, day in entries.items()
            if day and date_range.holds(day)
        ]
        unpartitioned_paths = [
            (root / name).path for name, day in entries.items() if not day
        ]
        if len(unpartitioned_paths) == len(entries):
            unpartitioned_paths = [root.path]
        dfs = []
        if partition_paths:
            reader = root.spark.read.schema(dated_schema).option("basePath", root.path)
            dfs.append(reader.parquet(*partition_paths))
        if unpartitioned_paths:
            reader = root.spark.read.schema(self.schema).option(
                "recursiveFileLookup", True
            )
            dfs.append(
                reader.parquet(*unpartitioned_paths).withColumn(
                    FETCHED_DATE, utc_day("fetched_at")
                )
            )
        return dfs


def write_partitioned_by_day(df: DataFrame, folder: Folder) -> None:
    """Atomically write a DataFrame to a new directory, partitioned by ``fetched_date``."""
    dated_df = df.withColumn(FETCHED_DATE, utc_day("fetched_at")).hint(
        "rebalance", FETCHED_DATE
    )
    writer = dated_df.sortWithinPartitions(
        FETCHED_DATE, "fetched_at"
    ).write.partitionBy(FETCHED_DATE)
    folder.publish(lambda staging_dir: writer.parquet(staging_dir.path))


def _parse_partition_date(entry: str) -> date | None:
    name, _, value = entry.partition("=")
    try:
        day = date.fromisoformat(value)
    except ValueError:
        return None
    return day if (name, value) == (FETCHED_DATE, day.isoformat()) else None


def get_table_path(data_dir: str, name: str) -> str:
    """Return a landed table's path, a Parquet file or directory named ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def build_file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataStreamReader:
    """Build a stream reader for all files under a path, regardless of age or arrival time.

    If set, ``files_per_batch`` takes precedence over ``bytes_per_batch``.
    """
    # By default, Spark silently skips files more than a week older than the newest one seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", bytes_per_batch)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the files at or below a path, including those that arrive later."""
    # Spark requires a directory unless the path is a glob, so express the path as a glob.
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = build_file_stream_reader(spark, files_per_batch, bytes_per_batch).schema(
        schema
    )
    return reader.parquet(f"{parent or '.'}/{{{name}}}")
