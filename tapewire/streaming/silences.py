"""Streaming table of the intervals in which a topic received no messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tapewire.folders import Folder, cached
from tapewire.functions.numbers import floor_div
from tapewire.functions.times import to_micros, slot
from tapewire.operators.grouping import union_all
from tapewire.operators.sequences import build_exclusive_window
from tapewire.sinks.tables import KeyedTable
from tapewire.streaming.runner import StreamRunner

# Sentinel bound, in microseconds, for the gaps before a topic's first message and after its last.
_UNBOUNDED = 2**62


class TopicGaps:
    """Gaps longer than ``gap_threshold`` between consecutive messages on a topic.

    New messages can only shorten gaps, so only those above the threshold are stored. The updated
    gaps are the intersections of the stored gaps with the batch's gaps. Each batch reads the gaps
    that end after its earliest message and writes those that changed. For on-time data, that is
    just each topic's open-ended gap.
    """

    def __init__(self, folder: Folder, gap_threshold: timedelta = timedelta(hours=2)):
        schema = "topic STRING, since BIGINT, until BIGINT"
        self._gaps = KeyedTable(folder, schema, keys=["topic", "until"])
        self._allowed = gap_threshold

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        return stream.start(messages.select("topic", "msg_time"), self._update)

    def read(self) -> DataFrame:
        gap_start = col("since")
        gap_end = col("until")
        bounded_gaps = self._gaps.read().where(
            (gap_start > -_UNBOUNDED) & (gap_end < _UNBOUNDED)
        )
        return bounded_gaps.select(
            "topic",
            timestamp_micros(gap_start).alias("silent_from"),
            timestamp_micros(gap_end).alias("silent_until"),
            floor_div(gap_end - gap_start, 1_000_000).alias("silent_seconds"),
        )

    def _update(self, messages: DataFrame, load_id: str) -> None:
        # A gap above the threshold cannot fit in one slot, so each slot's min and max time suffice.
        time_micros = unix_micros("msg_time")
        slots = messages.groupBy("topic", slot("msg_time", self._allowed)).agg(
            F.min(time_micros).alias("first"), F.max(time_micros).alias("last")
        )
        with cached(slots):
            (min_time,) = slots.agg(F.min("first")).first()
            if min_time is None:
                return
            topics = slots.select("topic").distinct()
            stored_gaps = self._gaps.read().where(col("until") > min_time)
            stored_gaps = stored_gaps.join(topics, "topic", "left_semi")
            initial_gaps = topics.join(stored_gaps, "topic", "left_anti").withColumns(
                {"since": lit(-_UNBOUNDED), "until": lit(_UNBOUNDED)}
            )
            gaps = self._long_overlaps(
                union_all([stored_gaps, initial_gaps, _compute_slot_gaps(slots)])
            )
            joined = gaps.join(
                stored_gaps.withColumnRenamed("since", "was"),
                ["topic", "until"],
                "full",
            )
            changes = joined.where(~col("since").eqNullSafe(col("was")))
            self._gaps.upsert(changes, load_id, delete_if=col("since").isNull())

    def _long_overlaps(self, gaps: DataFrame) -> DataFrame:
        """Intersect two gap series, each internally disjoint, keeping overlaps above the threshold."""
        max_previous_end = F.max("until").over(
            build_exclusive_window(["topic"], ["since", "until"])
        )
        overlap_end = least("until", coalesce(max_previous_end, col("since")))
        overlaps = gaps.withColumn("until", overlap_end)
        return overlaps.where(col("until") > col("since") + to_micros(self._allowed))


def _compute_slot_gaps(slots: DataFrame) -> DataFrame:
    """Return the gap before each slot and the gap after each topic's last slot."""

    def build_gap_columns(gap_start: Column, gap_end: Column) -> list[Column]:
        return [col("topic"), gap_start.alias("since"), gap_end.alias("until")]

    previous_end = lag("last", default=-_UNBOUNDED).over(
        Window.partitionBy("topic").orderBy("first")
    )
    latest_times = slots.groupBy("topic").agg(F.max("last").alias("last"))
    return union_all(
        [
            slots.select(*build_gap_columns(previous_end, col("first"))),
            latest_times.select(*build_gap_columns(col("last"), lit(_UNBOUNDED))),
        ]
    )
