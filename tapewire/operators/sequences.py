"""Running aggregates over ordered groups that are too large for one task.

A window partitioned by symbol sends all rows of a skewed symbol to one task. To avoid this, each
group is split into blocks. One window runs within each block, a second runs over one summary row
per block, and the two results are combined. Hourly blocks suffice when a group has one row per
timestamp; when many rows can share a timestamp, ``with_even_blocks`` derives blocks from the data.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tapewire.folders import materialize
from tapewire.functions.times import HOUR, slot
from tapewire.operators.grouping import join_lookup_table, union_all

# Block ID for null timestamps, which sort first.
_MIN_BLOCK_ID = -(2**63)


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly before, or strictly after, the current one."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def max_before(value: Column) -> RunningAggregate:
    """Max over preceding rows; acts as ``lag`` on a struct that starts with the sort columns."""
    return RunningAggregate(value, F.max, greatest, looks_ahead=False)


def min_after(value: Column) -> RunningAggregate:
    """Min over following rows; acts as ``lead`` on a struct that starts with the sort columns."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, looks_ahead=False)


def max_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def build_exclusive_window(
    keys: Sequence[str], order: Sequence[str], ahead: bool = False
) -> WindowSpec:
    """Return a window over a group's preceding rows, or its following rows if ``ahead`` is set."""
    # Spark recomputes an unbounded-following frame for every row,
    # so use an unbounded-preceding frame with the sort order reversed instead.
    ordering = [desc(name) if ahead else asc(name) for name in order]
    return (
        Window.partitionBy(*keys)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_even_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column that splits the sorted rows into ranges of roughly equal size.

    Spark resamples the range boundaries for every plan, so cache or materialize the result before
    reading it twice. Either way, a lost executor's rows are recomputed with the same boundaries.
    """
    return rows.repartitionByRange(*keys, *order).withColumn(
        "block", spark_partition_id()
    )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    only: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns to rows that are unique on ``keys`` and ``order``.

    ``block`` must be non-null and non-decreasing along ``order``. Each window partition holds
    either one block of a group's rows or one summary row per block. The input is read twice, but
    is not shuffled if it is already partitioned by a struct of the keys and by ``block``.

    ``only`` filters the output; all rows still contribute to the aggregates. Unlike a downstream
    filter, it avoids joining totals back to blocks that have no matching row.
    """
    # Wrapping the keys in a struct makes the join null-safe and reuses the window's partitioning.
    with_blocks = rows.withColumns({"_group": struct(*keys), "_block": block})
    block_summaries = with_blocks.groupBy("_group", "_block").agg(
        bool_or(lit(True) if only is None else only).alias("_wanted"),
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()),
    )
    across_blocks = block_summaries.select(
        "_group",
        "_block",
        "_wanted",
        *(
            spec.aggregate(col(name))
            .over(build_exclusive_window(["_group"], ["_block"], spec.looks_ahead))
            .alias(f"_across_{name}")
            for name, spec in aggregates.items()
        ),
    )
    within_block = with_blocks.withColumns(
        {
            f"_within_{name}": spec.aggregate(spec.value).over(
                build_exclusive_window(["_group", "_block"], order, spec.looks_ahead)
            )
            for name, spec in aggregates.items()
        }
    )
    if only is not None:
        within_block = within_block.where(only)
        across_blocks = across_blocks.where("_wanted")
    return within_block.join(across_blocks, ["_group", "_block"]).select(
        *rows.columns,
        *(
            spec.combine(col(f"_within_{name}"), col(f"_across_{name}")).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def join_nearest_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_order: Sequence[str],
    omit: Sequence[str] = (),
) -> DataFrame:
    """Run a backward and forward as-of join, with no distance limit and no probe-event pairing.

    Adds two structs: ``before``, the key's last event at or before the probe time, and ``after``,
    its first event strictly later. ``event_order`` must start with the event time column. Any of
    its columns listed in ``omit`` serve only as tiebreakers and are dropped once ties are resolved.
    """
    event_time, *tiebreakers = event_order
    payload_cols = [
        name for name in events.columns if name != key and name not in event_order
    ]
    output_cols = [name for name in (*tiebreakers, *payload_cols) if name not in omit]

    def project_event(event: Column, *leading_cols: Column) -> Column:
        fields = (event[name].alias(name) for name in output_cols)
        return when(event.isNotNull(), struct(*leading_cols, *fields))

    timeline = union_all(
        [
            probes.select(key, probe_time, col(probe_time).isNotNull().alias("asked")),
            events.select(
                key,
                col(event_time).alias(probe_time),
                struct(*tiebreakers, *payload_cols).alias("event"),
            ),
        ]
    )
    # Many rows may share a timestamp, so pre-aggregate them to reduce the shuffle size.
    per_timestamp = timeline.groupBy(key, probe_time).agg(
        project_event(F.min("event")).alias("first"),
        project_event(F.max("event")).alias("last"),
        F.max("asked").alias("asked"),
    )
    hour = coalesce(slot(probe_time, HOUR), lit(_MIN_BLOCK_ID))
    # One shuffle serves both the hourly windows and the hourly summaries. Without an explicit
    # count, AQE would coalesce partitions by compressed size, and each task would sort more rows.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_hour = per_timestamp.repartition(num_partitions, struct(key), hour)
    timestamp = col(probe_time).alias(event_time)
    first_event = project_event(col("first"), timestamp)
    last_event = project_event(col("last"), timestamp)
    nearest = add_running_aggregates(
        by_hour,
        [key],
        [probe_time],
        hour,
        only=col("asked"),
        earlier=max_before(last_event),
        after=min_after(first_event),
    )
    before = coalesce(last_event, "earlier").alias("before")
    return join_lookup_table(
        probes, nearest.select(key, probe_time, before, "after"), [key, probe_time]
    )


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` of an integer column without collecting it in one task.

    Block boundaries are derived from the data, so tightly clustered values are split too.
    Nulls are ignored, and a group that has only nulls produces no row.
    """
    value_counts = (
        rows.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count = col("count")
    cumulative_counts = add_running_aggregates(
        materialize(with_even_blocks(value_counts, keys, [value_col])),
        keys,
        [value_col],
        col("block"),
        below=sum_before(count),
        above=sum_after(count),
    )
    # Keep the one or two values that have at most half of the group on either side.
    middle_values = cumulative_counts.where(F.abs(col("below") - col("above")) <= count)
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
