"""Topics backed by a Kafka cluster or a Parquet folder. Both expose the same columns."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    current_timestamp,
    explode,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
    when,
)

from tapewire.folders import VISIBLE_FILES_GLOB, PersistentCounter, Folder
from tapewire.functions.times import instant
from tapewire.schemas import TOPIC_MESSAGE_SCHEMA, TOPIC_CAPTURE_TABLES
from tapewire.sinks.tables import AppendTable, new_load_id, get_load_marker
from tapewire.sources.consumed import ConsumedFiles
from tapewire.sources.landed import LandingZone, get_table_path

EARLIEST = "earliest"
LATEST = "latest"

# Where a new subscription starts: EARLIEST, LATEST, per-partition offsets, or a timestamp.
# A stream that has recorded progress resumes from there instead.
StartPosition = str | Mapping[int, int] | datetime


class Topic(Protocol):
    name: str

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(
        self, start: StartPosition = EARLIEST, progress: Folder | None = None
    ) -> DataFrame:
        """Subscribe to the topic. ``progress`` is the consuming stream's progress folder."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Publish rows of ``msg_value`` and ``msg_headers``, raising on failure."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is atomic and idempotent per load.

    With ``consumed``, the single subscriber moves the files it has processed, and the publisher
    retires the resulting empty folders. Each trigger then lists only unread files.
    """

    name: str
    folder: Folder
    files_per_batch: int | None = None
    consumed: ConsumedFiles | None = None
    _unconsumed_loads: deque[str] = field(
        default_factory=deque, init=False, compare=False
    )

    # Each task writes one topic partition, using a separate offset range for each load.
    _OFFSETS_PER_LOAD = 2**33

    def read(self) -> DataFrame:
        return self._named(self._files().read())

    def stream(
        self, start: StartPosition = EARLIEST, progress: Folder | None = None
    ) -> DataFrame:
        messages = self._named(self._files().stream(progress, self.files_per_batch))
        if start == EARLIEST:
            return messages
        if progress is None:
            raise ValueError(
                "A start other than the earliest needs a folder to be recorded in."
            )
        # Persist the starting offsets on the first subscription only, so restarts reuse them.
        start_offsets = AppendTable(
            progress / "start", "msg_partition BIGINT, first_offset BIGINT"
        )
        start_offsets.append(self._first_offsets(start), load_id=self.name)
        return (
            messages.join(start_offsets.read_load(self.name), "msg_partition", "left")
            .where("first_offset IS NULL OR msg_offset >= first_offset")
            .select(*messages.columns)
        )

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        table = AppendTable(self.folder, TOPIC_MESSAGE_SCHEMA)
        load_id = load_id or new_load_id()
        if table.has(load_id):
            return
        row_in_partition = monotonically_increasing_id() % self._OFFSETS_PER_LOAD
        metadata_columns = {
            "topic": lit(self.name),
            "msg_partition": spark_partition_id(),
            "msg_offset": row_in_partition
            + self._next_load_number(table) * self._OFFSETS_PER_LOAD,
            "msg_time": timestamp_millis(unix_millis(current_timestamp())),
            "msg_time_type": lit(0),
            "msg_key": lit(None),
        }
        self.mirror(messages.withColumns(metadata_columns), load_id)

    def mirror(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append messages from another topic, preserving partitions, offsets and timestamps."""
        table = AppendTable(self.folder, TOPIC_MESSAGE_SCHEMA)
        load_id = load_id or new_load_id()
        pending_loads = self._unconsumed_loads
        while pending_loads and not table.load_folder(pending_loads[0]).matching(
            VISIBLE_FILES_GLOB
        ):
            get_load_marker(self.folder, pending_loads[0]).create()
            table.load_folder(pending_loads.popleft()).retire()
        table.append(messages, load_id)
        if self.consumed:
            pending_loads.append(load_id)

    def _files(self) -> LandingZone:
        return LandingZone(self.folder, TOPIC_MESSAGE_SCHEMA, self.consumed)

    def _next_load_number(self, table: AppendTable) -> int:
        """Allocate a load number. Only the first publisher lists loads, to seed the counter."""
        counter = PersistentCounter(self.folder / "_load_numbers")
        if not counter.folder.exists():
            existing_load_count = len(table.load_ids())

            def seed_counter(staging_folder: Folder) -> None:
                staging_folder.create()
                for number in range(existing_load_count):
                    PersistentCounter(staging_folder).entry(number).create()

            counter.folder.publish(seed_counter)
        return counter.advance()

    def _named(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("topic", lit(self.name))

    def _first_offsets(self, start: StartPosition) -> DataFrame:
        if isinstance(start, Mapping):
            pairs = [
                lit(number).cast("bigint") for pair in start.items() for number in pair
            ]
            offsets = create_map(*pairs).cast("map<bigint, bigint>")
            columns = explode(offsets).alias("msg_partition", "first_offset")
            return self.folder.spark.range(1).select(columns)
        first_offset = F.max("msg_offset") + 1
        if isinstance(start, datetime):
            eligible_offset = when(col("msg_time") >= instant(start), col("msg_offset"))
            first_offset = coalesce(F.min(eligible_offset), first_offset)
        elif start != LATEST:
            raise ValueError(f"Unknown start position {start!r}.")
        return (
            self.read().groupBy("msg_partition").agg(first_offset.alias("first_offset"))
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the spark-sql-kafka connector on the classpath.

    The Kafka sink has at-least-once delivery, so a retried task or load can send duplicates.
    """

    name: str
    spark: SparkSession
    servers: str
    messages_per_batch: int | None = None

    def options(self, start: StartPosition = EARLIEST) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(round(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        elif isinstance(start, Mapping):
            options["startingOffsets"] = json.dumps({self.name: dict(start)})
        else:
            options["startingOffsets"] = start
        return options

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.options()).load()
        )

    def stream(
        self, start: StartPosition = EARLIEST, progress: Folder | None = None
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.options(start))
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        writer = to_kafka(messages, self.name).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic message schema."""
    # Kafka allows duplicate header keys; keep the first occurrence of each.
    deduplicated_headers = F.filter(
        "headers", lambda h, i: array_position(col("headers.key"), h["key"]) == i + 1
    )
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("timestampType").alias("msg_time_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        map_from_entries(deduplicated_headers)
        .cast("map<string, string>")
        .alias("msg_headers"),
    )


def to_kafka(messages: DataFrame, topic: str) -> DataFrame:
    return messages.select(
        lit(topic).alias("topic"),
        col("msg_value").alias("value"),
        map_entries(col("msg_headers").cast("map<string, binary>")).alias("headers"),
    )


def get_captured_topic(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    consumed: ConsumedFiles | None = None,
) -> FolderTopic:
    """Return a topic backed by the messages captured in ``data_dir``."""
    folder = Folder(spark, get_table_path(data_dir, TOPIC_CAPTURE_TABLES[name]))
    return FolderTopic(name, folder, files_per_batch, consumed)
