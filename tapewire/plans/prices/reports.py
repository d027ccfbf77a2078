"""Market reports built on daily bars: the latest fetch with a valid close per symbol and day."""

from pyspark.sql import DataFrame, SparkSession

from tapewire.deployment import read_table
from tapewire.operators import adjustments, bars, peers, performance


def latest_quote_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived quote for each symbol.

    This is the last fetch of the most recent trade date. The record is returned as is, even if it
    is invalid, with no fallback to an older valid record.
    """
    return bars.latest_quotes(read_table(spark, data_dir, "quote_records"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily close's return relative to the symbol's previous close.

    The previous close may be any number of days earlier. Splits and bad prices are not corrected;
    use ``split_adjusted_closes`` for that.
    """
    returns_df = bars.add_daily_returns(_read_daily_bars(spark, data_dir))
    return returns_df.select(
        *bars.BAR_KEY, "close_price", "previous_date", "daily_return"
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes for stock splits and classify every anomalous price move.

    Splits come from ``split_announcements`` when prices confirm them, and are otherwise inferred
    from persistent jumps at a common split ratio. No bars are dropped; see the ``finding`` column.
    """
    splits_df = adjustments.get_announced_splits(
        read_table(spark, data_dir, "split_announcements")
    )
    return adjustments.adjust_for_splits(_read_daily_bars(spark, data_dir), splits_df)


def symbol_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, historical value at risk and maximum drawdown.

    ``beta`` is the regression slope of its returns on the mean return of all symbols.
    ``bad_day_return`` is the 5th percentile daily return, and ``trough_share`` is the lowest ratio
    of price to running peak. Returns that can only be explained by splits or bad prices are
    excluded, as are symbols with fewer than 20 remaining returns.
    """
    return performance.compute_risk_profiles(_read_daily_bars(spark, data_dir))


def symbol_return_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, find the five peers whose daily returns are most correlated with its own.

    Correlation is computed over the days on which both have a return. The overlap must be at least
    ten days and at least half of the symbol's own days, so the relation is not always symmetric.
    """
    return peers.find_top_correlated_peers(_read_daily_bars(spark, data_dir))


def price_trend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 20-bar moving averages, 20-bar EMA and volatility of daily closes.

    Windows are measured in bars, not calendar days, and a statistic is null until its window is
    full. Volatility is the sample standard deviation of the returns.
    """
    return bars.compute_trend_stats(_read_daily_bars(spark, data_dir))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open, high, low, close and volume by symbol and week.

    Weeks start on Monday. Repeated fetches are first deduplicated to one bar per day, so volume is
    not double-counted.
    """
    extra_columns = ("open_price", "high_price", "low_price", "volume")
    return bars.aggregate_weekly_bars(_read_daily_bars(spark, data_dir, *extra_columns))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day.

    Symbols are ranked by the ratio of their close to their previous close. Ties are broken by
    symbol in ascending order.
    """
    return bars.rank_top_movers(_read_daily_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a symbol's volume is at least three times its prior 20-bar average.

    Days without a positive volume are excluded from both the average and the result.
    """
    return bars.detect_volume_spikes(_read_daily_bars(spark, data_dir, "volume"))


def _read_daily_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return bars.daily_bars(read_table(spark, data_dir, "quote_records"), *columns)
