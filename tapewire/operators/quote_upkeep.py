"""Quote archive maintenance: validation, revision history, gap detection and close upserts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tapewire.folders import materialize
from tapewire.functions.numbers import finite, is_valid_price
from tapewire.functions.times import is_weekday, parse_date, utc_day
from tapewire.operators.bars import BAR_KEY, FETCH_ORDER, symbol_date_window
from tapewire.operators.grouping import get_latest_per_key, join_lookup_table, union_all
from tapewire.operators.messages import decode_published_fields
from tapewire.operators.sequences import (
    max_before,
    min_after,
    sum_before,
    with_even_blocks,
    add_running_aggregates,
)
from tapewire.schemas import BAR_COLUMNS, MESSAGE_ORDER, PRICE_COLUMNS


def add_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule that the record fails, or null if it is valid."""
    prices = array(*PRICE_COLUMNS)
    is_incomplete = expr(
        " OR ".join(f"{name} IS NULL" for name in ("trade_date", *BAR_COLUMNS))
    )
    # NaN sorts above every number, so validating the min and max covers all four prices.
    min_price = array_min(prices)
    max_price = array_max(prices)
    reason = (
        when(is_incomplete, "missing_field")
        .when(~(is_valid_price(min_price) & is_valid_price(max_price)), "bad_price")
        .when(
            (col("high_price") < max_price) | (col("low_price") > min_price),
            "bad_range",
        )
        .when(col("volume") < 0, "bad_volume")
        .when(
            ~is_weekday("trade_date") | (col("trade_date") > utc_day("fetched_at")),
            "bad_date",
        )
    )
    return records.withColumn("reason", reason)


def build_revision_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar's close and volume, with validity intervals."""
    fetches = (
        records.where(
            col("trade_date").isNotNull() & finite(col("close_price")).isNotNull()
        )
        .select(*BAR_KEY, *FETCH_ORDER, "close_price", "volume")
        .distinct()
    )
    bucketed = materialize(with_even_blocks(fetches, BAR_KEY, FETCH_ORDER))
    block = col("block")
    fetch_struct = struct(*FETCH_ORDER, "close_price", "volume")
    changes = (
        add_running_aggregates(
            bucketed, BAR_KEY, FETCH_ORDER, block, previous=max_before(fetch_struct)
        )
        .where(
            "NOT (close_price <=> previous.close_price AND volume <=> previous.volume)"
        )
        .drop("previous")
    )
    return add_running_aggregates(
        materialize(changes),
        BAR_KEY,
        FETCH_ORDER,
        block,
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("fetched_at")),
    ).select(
        *BAR_KEY,
        (col("earlier") + 1).cast("int").alias("version_number"),
        "close_price",
        "volume",
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def build_market_calendar(records: DataFrame) -> DataFrame:
    """Return each weekday with trading activity, with its index and previous and next trading days."""
    trading_days = (
        records.where(is_weekday("trade_date")).select("trade_date").distinct()
    )
    # There is one row per date, so this array is bounded by the calendar, not the archive size.
    sorted_days = trading_days.agg(sort_array(collect_list("trade_date")).alias("days"))
    day_index = col("day_index")
    return sorted_days.select(
        "days", posexplode("days").alias("day_index", "trade_date")
    ).select(
        "trade_date",
        "day_index",
        get("days", day_index - 1).alias("day_before"),
        get("days", day_index + 1).alias("day_after"),
    )


def missing_days(records: DataFrame) -> DataFrame:
    """Find gaps of consecutive trading days between each symbol's first and last bar."""
    calendar = materialize(build_market_calendar(records))
    symbol_days = records.where(is_weekday("trade_date")).select(*BAR_KEY).distinct()
    gap_length = col("day_index") - lag("day_index").over(symbol_date_window()) - 1
    return (
        join_lookup_table(symbol_days, calendar, ["trade_date"], "inner")
        .select(
            "symbol",
            lag("day_after").over(symbol_date_window()).alias("first_missing"),
            col("day_before").alias("last_missing"),
            gap_length.alias("missing_days"),
        )
        .where(col("missing_days") > 0)
    )


def get_latest_published_closes(price_messages: DataFrame) -> DataFrame:
    """Return the latest positive close on the price topic for each symbol and day."""
    quotes = (
        decode_published_fields(
            price_messages, "symbol STRING, date STRING, close DOUBLE"
        )
        .withColumn("trade_date", parse_date(col("trade_date")))
        .where("symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0")
        .select(*BAR_KEY, *MESSAGE_ORDER, "close_price")
    )
    return get_latest_per_key(quotes, BAR_KEY, MESSAGE_ORDER)


def find_closes_to_upsert(
    stored_closes: DataFrame, price_messages: DataFrame
) -> DataFrame:
    """Return the published closes that are missing from, or newer than, the stored closes.

    ``outcome`` marks each row as an insert or an update.
    """
    outcome = when(col("as_of").isNull(), "inserted").when(
        col("msg_time") > col("as_of"), "updated"
    )
    return (
        get_latest_published_closes(price_messages)
        .join(stored_closes.select(*BAR_KEY, "as_of"), list(BAR_KEY), "left")
        .select(
            *BAR_KEY,
            "close_price",
            col("msg_time").alias("as_of"),
            outcome.alias("outcome"),
        )
        .where(col("outcome").isNotNull())
    )


def find_close_mismatches(
    closes_by_source: Mapping[str, DataFrame], tolerance: float = 0.01
) -> DataFrame:
    """Return the bars whose relative spread in close price across sources exceeds ``tolerance``.

    Each source must have one row per symbol and day. Its name becomes a column in the result.
    """
    source_closes = [
        bars.where(is_valid_price(col("close_price"))).select(
            *BAR_KEY, col("close_price").alias(source)
        )
        for source, bars in closes_by_source.items()
    ]
    return (
        union_all(source_closes)
        .groupBy(*BAR_KEY)
        .agg(*(F.max(source).alias(source) for source in closes_by_source))
        .withColumn(
            "spread", greatest(*closes_by_source) / least(*closes_by_source) - 1
        )
        .where(col("spread") > tolerance)
    )
