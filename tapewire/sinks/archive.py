"""Durable archive of topic messages, partitioned by topic and date."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, when

from tapewire.folders import Folder, cached
from tapewire.functions.times import utc_day
from tapewire.schemas import MESSAGE_POSITION, TOPIC_MESSAGE_SCHEMA
from tapewire.sinks.tables import LOAD_ID, VersionedTable, create_empty_df

_MESSAGE_KEY = ["topic", *MESSAGE_POSITION]
_ARCHIVE_SCHEMA = f"{TOPIC_MESSAGE_SCHEMA}, msg_date DATE"
_LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# Above this many date partitions per load and topic, a parallel listing job is worth the overhead.
_MAX_DAYS_LISTED_ON_DRIVER = 1000


class TopicArchive:
    """Append-only message archive, deduplicated by topic, partition and offset."""

    def __init__(self, folder: Folder):
        self._days = VersionedTable(
            folder, _ARCHIVE_SCHEMA, ["topic", "msg_date"], sort_by=["msg_time"]
        )

    def store(self, messages_df: DataFrame, load_id: str | None = None) -> None:
        """Append messages that are not yet archived, scanning only their date partitions."""
        deduped_df = messages_df.withColumn(
            "msg_date", utc_day("msg_time")
        ).dropDuplicates(_MESSAGE_KEY)
        if not self._days.current().folder.exists():
            return self._days.append(deduped_df, load_id)
        with cached(deduped_df):
            # Safe to collect: the size is bounded by the number of dates, not by data volume.
            days = [
                day for (day,) in deduped_df.select("msg_date").distinct().collect()
            ]
            self._days.append(
                deduped_df.join(self.read(days), _MESSAGE_KEY, "left_anti"), load_id
            )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read all messages, or only those for ``days`` without listing other date partitions."""
        with _avoid_parallel_listing(self._days.folder.spark):
            return self._days.read() if days is None else self._read_days(days)

    def together_with(self, live_df: DataFrame, topics: tuple[str, ...]) -> DataFrame:
        """Union and deduplicate archived and live messages, recording the source in ``held_in``."""
        columns = [*_MESSAGE_KEY, "msg_time", "msg_value"]
        archived_df = self.read().where(col("topic").isin(*topics)).select(*columns)
        combined_df = archived_df.withColumn("held_in", lit("archive")).unionByName(
            live_df.select(*columns, lit("topic").alias("held_in"))
        )
        held_in = when(
            F.min("held_in") == F.max("held_in"), F.min("held_in")
        ).otherwise("both")
        return combined_df.groupBy(*_MESSAGE_KEY).agg(
            first("msg_time").alias("msg_time"),
            held_in.alias("held_in"),
            first("msg_value").alias("msg_value"),
        )

    def _read_days(self, days: Sequence[date]) -> DataFrame:
        folder = self._days.current().folder
        date_partitions = {f"msg_date={day}" for day in days}
        partition_dirs = folder.matching(f"{LOAD_ID}=*/topic=*/msg_date=*")
        paths = [
            (folder / name).path
            for name in partition_dirs
            if name.rpartition("/")[2] in date_partitions
        ]
        if not paths:
            return create_empty_df(folder.spark, _ARCHIVE_SCHEMA)
        reader = folder.spark.read.schema(f"{_ARCHIVE_SCHEMA}, {LOAD_ID} STRING")
        df = reader.option("basePath", folder.path).parquet(*paths)
        return df.select(*self._days.schema.names)


@contextmanager
def _avoid_parallel_listing(spark: SparkSession) -> Iterator[None]:
    """List date partitions on the driver, unless the session sets its own listing threshold.

    By default, above 32 subdirectories Spark launches a task for each, which costs far more than
    listing a single partition.
    """
    if spark.conf.get(_LISTING_THRESHOLD_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_THRESHOLD_KEY, _MAX_DAYS_LISTED_ON_DRIVER)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_THRESHOLD_KEY)
