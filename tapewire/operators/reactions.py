"""Range join between mentions and prices, computed without materializing the matching pairs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from tapewire.functions.numbers import floor_div
from tapewire.functions.times import to_micros, slot
from tapewire.operators import sequences
from tapewire.operators.grouping import join_lookup_table, union_all
from tapewire.schemas import MESSAGE_ORDER

_BLOCK_DURATION = timedelta(seconds=1)


def price_reactions(
    mentions: DataFrame, prices: DataFrame, horizon: timedelta
) -> DataFrame:
    """Add the count, first and last of the symbol's prices within ``horizon`` after each mention.

    Time is bucketed into slots of length ``horizon``, so the matching prices lie in the rest of the
    mention's slot and the start of the next. Shifting the next slot onto the current one turns both
    parts into running aggregates. This limits skew: even for a hot symbol, a task sees only one
    second's distinct timestamps, or one row per second of a slot.
    """
    ticks = prices.select(
        "symbol",
        "msg_time",
        struct(*MESSAGE_ORDER, "price").alias("tick"),
        explode(array(lit(0), lit(1))).alias("slots_ahead"),
    )
    mention_times = mentions.select(
        "symbol", "msg_time", col("msg_time").alias("asked_at")
    )
    slots_ahead = coalesce("slots_ahead", lit(0))
    # The range is end-inclusive, so the next slot is shifted one microsecond earlier.
    offset_in_slot = (
        pmod(unix_micros("msg_time"), lit(to_micros(horizon))) - slots_ahead
    )
    timestamp_totals = (
        union_all([ticks, mention_times])
        .groupBy(
            "symbol",
            (slot("msg_time", horizon) - slots_ahead).alias("slot"),
            offset_in_slot.alias("phase"),
        )
        .agg(
            F.max("asked_at").alias("msg_time"),
            *_build_total_columns("own", 0),
            *_build_total_columns("next", 1),
        )
    )
    running_totals = sequences.add_running_aggregates(
        timestamp_totals,
        ["symbol", "slot"],
        ["phase"],
        floor_div(col("phase"), to_micros(_BLOCK_DURATION)),
        rest_count=sequences.sum_after(col("own_count")),
        rest_first=sequences.min_after(col("own_first")),
        rest_last=sequences.max_after(col("own_last")),
        start_count=sequences.sum_before(col("next_count")),
        start_first=sequences.min_before(col("next_first")),
        start_last=sequences.max_before(col("next_last")),
    )
    reactions = running_totals.where(col("msg_time").isNotNull()).select(
        "symbol",
        "msg_time",
        (col("rest_count") + col("start_count")).alias("match_count"),
        least("rest_first", "start_first")["price"].alias("first_price"),
        greatest("rest_last", "start_last")["price"].alias("last_price"),
    )
    return join_lookup_table(mentions, reactions, ["symbol", "msg_time"])


def _build_total_columns(prefix: str, slots_ahead: int) -> list[Column]:
    tick = when(col("slots_ahead") == slots_ahead, col("tick"))
    aggregates = {"count": count(tick), "first": F.min(tick), "last": F.max(tick)}
    return [
        aggregate.alias(f"{prefix}_{name}") for name, aggregate in aggregates.items()
    ]
