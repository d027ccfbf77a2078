"""Streaming tables on the price topic. Results include late data and are independent of batching.

Each table exposes ``start(messages, stream)`` to start its streaming query and ``read()`` to
return the current result.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tapewire.folders import Folder, cached
from tapewire.functions.numbers import floor_div
from tapewire.functions.text import digest
from tapewire.functions.times import HOUR, MINUTE, epoch_day, slot, floor_to_interval
from tapewire.operators import quotes
from tapewire.operators.grouping import get_latest_per_key, join_lookup_table, union_all
from tapewire.operators.messages import filter_valid_prices, parse_payload
from tapewire.operators.responses import rejected, count_accepted_and_rejected
from tapewire.operators.sequences import (
    max_before,
    with_even_blocks,
    add_running_aggregates,
)
from tapewire.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from tapewire.sinks.tables import (
    LOAD_ID,
    AppendTable,
    KeyedTable,
    SummaryTable,
    VersionedTable,
)
from tapewire.streaming.history import DailyFactStore, get_distinct_days
from tapewire.streaming.ingest import summary_writer
from tapewire.streaming.ledger import WriteResult
from tapewire.streaming.runner import StreamRunner

TICK_SCHEMA = (
    "msg_time TIMESTAMP, msg_partition BIGINT, msg_offset BIGINT, price DOUBLE"
)
_TICK_STRUCT = f"STRUCT<{TICK_SCHEMA}>"


def tick() -> Column:
    """Wrap a message's price in a struct that sorts in message order."""
    return struct(*MESSAGE_ORDER, "price")


class LatestPrices:
    """Latest price and message count per symbol. Streaming state holds one row per symbol."""

    def __init__(self, folder: Folder):
        schema = "symbol STRING, price DOUBLE, msg_time TIMESTAMP, message_count BIGINT"
        self._board = KeyedTable(folder, schema, keys=["symbol"])

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        latest_prices = (
            filter_valid_prices(messages)
            .groupBy("symbol")
            .agg(F.max(tick()).alias("last"), count("*").alias("message_count"))
            .select("symbol", "last.price", "last.msg_time", "message_count")
        )
        return stream.start(latest_prices, self._board.upsert, output_mode="update")

    def read(self) -> DataFrame:
        return self._board.read()


class LatestQuotes:
    """Latest OHLCV bar per symbol, read directly from the provider's responses."""

    _ORDER = ("trade_date", "fetched_at", "response_id")

    def __init__(self, folder: Folder, rejects: AppendTable):
        schema = (
            "symbol STRING, trade_date STRING, open_price DOUBLE, high_price DOUBLE, "
            "low_price DOUBLE, close_price DOUBLE, volume BIGINT, response_id BIGINT, "
            "fetched_at TIMESTAMP"
        )
        self._quotes = KeyedTable(
            folder, schema, keys=["symbol"], newest_by=self._ORDER
        )
        self._rejects = rejects

    def start(self, responses: DataFrame, stream: StreamRunner) -> StreamingQuery:
        return stream.start(quotes.judge_responses(responses), self._update)

    def read(self) -> DataFrame:
        return self._quotes.read().drop("fetched_at")

    def _update(self, validation_results: DataFrame, load_id: str) -> WriteResult:
        with cached(validation_results):
            self._rejects.append(rejected(validation_results), load_id)
            latest_quotes = get_latest_per_key(
                quotes.select_accepted_quotes(validation_results),
                ["symbol"],
                self._ORDER,
            )
            self._quotes.upsert(latest_quotes, load_id)
            return WriteResult(*count_accepted_and_rejected(validation_results))


class DistinctQuotes:
    """Price messages deduplicated by day and byte-identical payload.

    Nearly every message is distinct, so rows are stored in a table rather than in streaming state.
    """

    def __init__(self, folder: Folder):
        schema = f"day INT, value_digest BINARY, symbol STRING, first {_TICK_STRUCT}, copy_count BIGINT"
        self._copies = SummaryTable(
            folder,
            schema,
            keys=["day", "value_digest", "symbol"],
            merge={"first": F.min, "copy_count": F.sum},
        )

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        hashed_ticks = filter_valid_prices(messages).select(
            epoch_day("msg_time").alias("day"),
            digest("msg_value").alias("value_digest"),
            "symbol",
            tick().alias("first"),
            lit(1).alias("copy_count"),
        )
        return stream.start(hashed_ticks, summary_writer(self._copies, "copy_count"))

    def read(self) -> DataFrame:
        rows = self._copies.read().select("first.*", "symbol", "copy_count")
        return rows.select(
            *MESSAGE_POSITION, "msg_time", "symbol", "price", "copy_count"
        )


class HourlyBars:
    """Hourly OHLC bars per symbol. Bars are never finalized, so late data still updates them."""

    def __init__(self, folder: Folder):
        schema = (
            f"symbol STRING, hour_start TIMESTAMP, first {_TICK_STRUCT}, last {_TICK_STRUCT}, "
            "high_price DOUBLE, low_price DOUBLE, message_count BIGINT"
        )
        merge_functions = {
            "first": F.min,
            "last": F.max,
            "high_price": F.max,
            "low_price": F.min,
            "message_count": F.sum,
        }
        self._bars = SummaryTable(
            folder, schema, ["symbol", "hour_start"], merge_functions
        )

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        single_tick_bars = filter_valid_prices(messages).select(
            "symbol",
            floor_to_interval("msg_time", HOUR).alias("hour_start"),
            tick().alias("first"),
            tick().alias("last"),
            col("price").alias("high_price"),
            col("price").alias("low_price"),
            lit(1).alias("message_count"),
        )
        return stream.start(
            single_tick_bars, summary_writer(self._bars, "message_count")
        )

    def read(self) -> DataFrame:
        return self._bars.read().select(
            "symbol",
            "hour_start",
            col("first.price").alias("first_price"),
            "high_price",
            "low_price",
            col("last.price").alias("last_price"),
            "message_count",
        )


class PriceJumpAlerts:
    """Alerts for ticks whose price change from the symbol's previous tick reaches a threshold.

    A new tick affects at most two alerts: its own and the next tick's. Its adjacent ticks are
    either in the same minute or an endpoint (first or last tick) of another period. Each batch
    therefore reads the affected minutes plus the endpoints of the other minutes in those hours,
    the other hours in those days, the other days in those 32-day spans, and so on, which bounds
    the read per symbol. A batch that affects more than ``most_minutes`` minutes falls back to
    reading whole days, with the same result.
    """

    most_minutes = 1000
    # Maps each period length to the parent span within which those periods are read, in days.
    _SPANS = {1: 32, 32: 1024, 1024: 2**30}
    # The same mapping in minutes, for intraday periods.
    _SHORT_SPANS = {1: 60, 60: 1440}
    _MINUTES_PER_FOLDER = 32 * 1440

    def __init__(
        self, folder: Folder, rise_threshold: float = 1.05, fall_threshold: float = 0.95
    ):
        self._rise = rise_threshold
        self._fall = fall_threshold
        self._ticks = DailyFactStore(
            folder / "ticks",
            f"symbol STRING, {TICK_SCHEMA}, minute BIGINT",
            sort_by=["minute"],
        )
        self._short_ends = SummaryTable(
            folder / "short_period_ends",
            "month INT, minutes INT, span BIGINT, symbol STRING, period BIGINT, "
            f"first {_TICK_STRUCT}, last {_TICK_STRUCT}",
            keys=["month", "minutes", "span", "symbol", "period"],
            merge={"first": F.min, "last": F.max},
            split_by=["month", "minutes"],
            sort_by=["span"],
        )
        self._ends = SummaryTable(
            folder / "period_ends",
            f"days INT, span INT, symbol STRING, period INT, first {_TICK_STRUCT}, last {_TICK_STRUCT}",
            keys=["days", "span", "symbol", "period"],
            merge={"first": F.min, "last": F.max},
            split_by=["days", "span"],
        )
        schema = (
            "msg_partition BIGINT, msg_offset BIGINT, symbol STRING, msg_time TIMESTAMP, "
            "price DOUBLE, previous_price DOUBLE, price_ratio DOUBLE"
        )
        self._alerts = KeyedTable(folder / "alerts", schema, keys=MESSAGE_POSITION)

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        ticks = filter_valid_prices(messages).where(col("price") > 0)
        facts = ticks.select("symbol", *MESSAGE_ORDER, "price").withColumns(
            {"day": epoch_day("msg_time"), "minute": slot("msg_time", MINUTE)}
        )
        return stream.start(facts, self._update)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _update(self, batch: DataFrame, load_id: str) -> None:
        new_ticks = self._ticks.record(batch, load_id)
        self._ends.append(
            _ticks_to_period_endpoints(new_ticks, "day", self._SPANS), load_id
        )
        ticks_with_month = new_ticks.withColumn(
            "month", floor_div(col("minute"), self._MINUTES_PER_FOLDER)
        )
        self._short_ends.append(
            _ticks_to_period_endpoints(ticks_with_month, "minute", self._SHORT_SPANS),
            load_id,
        )
        ticks = new_ticks.select(
            "symbol", *MESSAGE_ORDER, "price", lit(True).alias("is_new")
        )
        if not self._ticks.holds_only(load_id):
            existing_ticks = self._possible_neighbours(new_ticks, load_id)
            ticks = ticks.unionByName(existing_ticks.withColumn("is_new", lit(False)))
        with cached(
            with_even_blocks(ticks, ["symbol"], MESSAGE_ORDER)
        ) as ticks_with_block:
            self._alerts.upsert(
                self._verdicts(ticks_with_block), load_id, delete_if=~col("is_alert")
            )

    def _verdicts(self, ticks_with_block: DataFrame) -> DataFrame:
        """Return new ticks that trigger an alert and existing ticks that have a new predecessor."""
        previous_tick = max_before(struct(*MESSAGE_ORDER, "price", "is_new"))
        ratio = col("price_ratio")
        return (
            add_running_aggregates(
                ticks_with_block,
                ["symbol"],
                MESSAGE_ORDER,
                col("block"),
                previous=previous_tick,
            )
            .withColumn("previous_price", col("previous.price"))
            .withColumn("price_ratio", col("price") / col("previous_price"))
            .withColumn("is_alert", (ratio >= self._rise) | (ratio <= self._fall))
            .where(
                when(col("is_new"), col("is_alert")).otherwise(col("previous.is_new"))
            )
        )

    def _possible_neighbours(self, new_ticks: DataFrame, load_id: str) -> DataFrame:
        """Return a superset of the ticks from earlier batches that are adjacent to a new tick."""
        days = get_distinct_days(new_ticks)
        affected_minutes = new_ticks.select("minute").distinct()
        minutes = [row.minute for row in affected_minutes.take(self.most_minutes + 1)]
        nearby_ticks = self._ticks.read(days).where(col(LOAD_ID) != load_id)
        endpoints = [
            self._ends.read().where(_shares_parent_period(days, "day", self._SPANS))
        ]
        if len(minutes) > self.most_minutes:
            is_nearby = epoch_day("msg_time").isin(days)
        else:
            is_nearby = slot("msg_time", MINUTE).isin(minutes)
            # Ticks stored with a null minute have no intraday endpoints either, so include them.
            nearby_ticks = nearby_ticks.where(
                col("minute").isin(minutes) | col("minute").isNull()
            )
            month_filter = col("month").isin(
                {minute // self._MINUTES_PER_FOLDER for minute in minutes}
            )
            span_filter = _shares_parent_period(minutes, "minute", self._SHORT_SPANS)
            endpoints.append(self._short_ends.read().where(month_filter & span_filter))
        endpoint_ticks = (
            union_all(endpoints)
            .select("symbol", inline(array("first", "last")))
            .where(~is_nearby)
        )
        candidates = union_all([nearby_ticks, endpoint_ticks]).select(
            "symbol", *MESSAGE_ORDER, "price"
        )
        symbols = new_ticks.select("symbol").distinct()
        return join_lookup_table(
            candidates, symbols, ["symbol"], "left_semi"
        ).distinct()


def _ticks_to_period_endpoints(
    ticks: DataFrame, unit: str, spans: dict[int, int]
) -> DataFrame:
    """Emit each tick as ``first`` and ``last`` once per period length, measured in column ``unit``."""
    periods = (
        struct(
            lit(length).alias(f"{unit}s"),
            floor_div(col(unit), span).alias("span"),
            floor_div(col(unit), length).alias("period"),
        )
        for length, span in spans.items()
    )
    endpoints = ticks.withColumns({"first": tick(), "last": tick()})
    return endpoints.select("*", inline(array(*periods)))


def _shares_parent_period(
    time_indices: list[int], unit: str, spans: dict[int, int]
) -> Column:
    """Build a filter for periods in the same parent span as any of the given days or minutes."""
    predicates = (
        (col(f"{unit}s") == length)
        & col("span").isin({index // span for index in time_indices})
        for length, span in spans.items()
    )
    return reduce(or_, predicates)


class HeavyHitterSymbols:
    """Symbols with a large share of all messages, estimated with a fixed number of counters.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012). Counts are never overestimated,
    and are underestimated by at most the total divided by the number of counters.
    """

    def __init__(
        self, folder: Folder, min_share: float = 0.01, num_counters: int = 1000
    ):
        if min_share * num_counters <= 1:
            raise ValueError(
                f"{num_counters} counters cannot tell a share of {min_share} from nothing."
            )
        self._share = min_share
        self._counters = num_counters
        # The row with a null symbol holds the total message count.
        self.summary = VersionedTable(folder, "symbol STRING, count BIGINT")

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        symbols = parse_payload(messages, "symbol STRING").select("payload.symbol")
        return stream.start(symbols.where(col("symbol").isNotNull()), self._update)

    def read(self) -> DataFrame:
        total = F.max(when(col("symbol").isNull(), col("count"))).alias("total_count")
        count_threshold = col("total_count") * (self._share - 1 / self._counters)
        return (
            self.summary.read()
            .agg(total, collect_list(struct("symbol", "count")).alias("counters"))
            .select(inline("counters"), "total_count")
            .where(col("symbol").isNotNull() & (col("count") >= count_threshold))
            .withColumnRenamed("count", "count_estimate")
        )

    def _update(self, symbols: DataFrame, load_id: str) -> None:
        counts = union_all([symbols.rollup("symbol").count(), self.summary.read()])
        # Include the total row, the retained counters and the largest evicted counter.
        num_candidates = self._counters + 2
        top_counts = (
            counts.groupBy("symbol")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), asc_nulls_first("symbol"))
            .limit(num_candidates)
        )
        decrement = (
            when(count("*") == num_candidates, F.min("count")).otherwise(0).alias("cut")
        )
        adjusted_count = col("count") - when(col("symbol").isNull(), 0).otherwise(
            col("cut")
        )
        updated_summary = (
            top_counts.agg(
                decrement, collect_list(struct("symbol", "count")).alias("counters")
            )
            .select("cut", inline("counters"))
            .select("symbol", adjusted_count.alias("count"))
            .where(col("count") > 0)
        )
        self.summary.replace(updated_summary, load_id)
