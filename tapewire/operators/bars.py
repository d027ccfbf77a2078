"""Deduplicate fetched quotes into daily bars and compute statistics on them.

After deduplication a symbol has at most one row per day, so windows partitioned by symbol stay
bounded regardless of how often the symbol was fetched.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    weekday,
    when,
)

from tapewire.functions.numbers import finite, floor_div, is_valid_price
from tapewire.operators.grouping import get_latest_per_key, get_top_n_per_group
from tapewire.schemas import BAR_COLUMNS, PRICE_COLUMNS

BAR_KEY = ("symbol", "trade_date")
FETCH_ORDER = ("fetched_at", "record_id")

_EMA_BLOCK_SIZE = 64


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_finite_prices(quotes: DataFrame) -> DataFrame:
    price_cols = [name for name in PRICE_COLUMNS if name in quotes.columns]
    return quotes.withColumns({name: finite(col(name)) for name in price_cols})


def latest_quotes(records: DataFrame) -> DataFrame:
    """Return the last fetch of each symbol's latest trade date, even if its prices are invalid."""
    dated_df = records.where(col("trade_date").isNotNull())
    latest_df = get_latest_per_key(dated_df, ["symbol"], ["trade_date", *FETCH_ORDER])
    return with_finite_prices(latest_df).select(*BAR_KEY, *BAR_COLUMNS, *FETCH_ORDER)


def daily_bars(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the last fetch with a valid close per symbol and day, including ``extra_cols``."""
    valid_df = records.where(
        col("trade_date").isNotNull() & is_valid_price(col("close_price"))
    )
    projected_df = valid_df.select(*BAR_KEY, *FETCH_ORDER, "close_price", *extra_cols)
    return get_latest_per_key(projected_df, BAR_KEY, FETCH_ORDER)


def add_daily_returns(bars: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``price_ratio`` and ``daily_return``, regardless of date gaps."""
    price_ratio = col("close_price") / lag("close_price").over(symbol_date_window())
    return bars.withColumns(
        {
            "previous_date": lag("trade_date").over(symbol_date_window()),
            "price_ratio": price_ratio,
        }
    ).withColumn("daily_return", col("price_ratio") - 1)


def add_next_bar(bars: DataFrame) -> DataFrame:
    """Add ``next_date`` and ``next_close``, which are null for a symbol's last bar."""
    return bars.withColumns(
        {
            "next_date": lead("trade_date").over(symbol_date_window()),
            "next_close": lead("close_price").over(symbol_date_window()),
        }
    )


def compute_trend_stats(bars: DataFrame) -> DataFrame:
    """Compute the EMA, plus moving averages and volatility (null until their windows are full)."""

    def rolling_agg(agg_expr: Column, window_size: int, min_bars: int) -> Column:
        window = symbol_date_window().rowsBetween(1 - window_size, Window.currentRow)
        return when(col("bar_number") >= min_bars, agg_expr.over(window))

    numbered_df = add_daily_returns(bars).withColumn(
        "bar_number", row_number().over(symbol_date_window())
    )
    rolling_df = numbered_df.withColumns(
        {
            "mean_5": rolling_agg(avg("close_price"), 5, min_bars=5),
            "mean_20": rolling_agg(avg("close_price"), 20, min_bars=20),
            "volatility_20": rolling_agg(stddev_samp("daily_return"), 20, min_bars=21),
        }
    )
    return _add_ema(rolling_df, "ema_20", span=20).select(
        *BAR_KEY, "mean_5", "mean_20", "ema_20", "volatility_20"
    )


def _add_ema(bars: DataFrame, output_col: str, span: int) -> DataFrame:
    """Add the exponential moving average over each symbol's full history, using running sums.

    The EMA recurrence expands to a sum of closes weighted by powers of the decay. Dividing each
    term by its power turns that into a running sum. The sum restarts every ``_EMA_BLOCK_SIZE``
    bars to avoid overflow and underflow, and completed blocks are reduced to a carry-over value.
    """
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    index = col("bar_number") - 1
    offset = index % _EMA_BLOCK_SIZE
    term = (
        col("close_price")
        * when(index == 0, 1.0).otherwise(alpha)
        / F.pow(decay, offset)
    )
    block_window = Window.partitionBy(
        "symbol", floor_div(index, _EMA_BLOCK_SIZE)
    ).orderBy("trade_date")
    running_sum = F.sum(term).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    block_totals = collect_list(when(offset == _EMA_BLOCK_SIZE - 1, col("_own")))
    carry_over = aggregate(
        "_ends", lit(0.0), lambda acc, x: acc * decay**_EMA_BLOCK_SIZE + x
    )
    return (
        bars.withColumn("_own", running_sum * F.pow(decay, offset))
        .withColumn(
            "_ends",
            block_totals.over(
                symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(output_col, col("_own") + carry_over * F.pow(decay, offset + 1))
        .drop("_own", "_ends")
    )


def aggregate_weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into Monday-to-Sunday bars. Requires all OHLCV columns."""
    week_start = date_sub("trade_date", weekday("trade_date")).alias("week_start")
    return (
        with_finite_prices(bars)
        .groupBy("symbol", week_start)
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").cast("int").alias("bar_count"),
        )
    )


def rank_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers, relative to each symbol's previous bar."""
    price_ratio = col("price_ratio")
    movers_df = add_daily_returns(bars).where(price_ratio != 1)
    with_direction_df = movers_df.withColumn(
        "direction", when(price_ratio > 1, "up").otherwise("down")
    )
    order_cols = [when(price_ratio > 1, -price_ratio).otherwise(price_ratio), "symbol"]
    return get_top_n_per_group(
        with_direction_df, ["trade_date", "direction"], order_cols, top_n
    ).select("trade_date", "direction", "place", "symbol", "close_price", "price_ratio")


def detect_volume_spikes(
    bars: DataFrame, factor: int = 3, lookback: int = 20
) -> DataFrame:
    """Return bars whose volume is at least ``factor`` times the trailing average.

    The average covers the previous ``lookback`` bars with positive volume.
    """
    lookback_window = symbol_date_window().rowsBetween(-lookback, -1)
    # Decimals keep the comparison exact where doubles would round and bigints overflow.
    volume = col("volume").cast("decimal(20, 0)")
    avg_volume = col("earlier_total").cast("double") / lookback
    return (
        bars.where(col("volume") > 0)
        .withColumn("earlier_total", F.sum(volume).over(lookback_window))
        .withColumn("bar_number", row_number().over(symbol_date_window()))
        .where(col("bar_number") > lookback)
        .where(volume * lookback >= col("earlier_total") * factor)
        .select(
            *BAR_KEY,
            "volume",
            avg_volume.alias("usual_volume"),
            (col("volume") / avg_volume).alias("volume_ratio"),
        )
    )
