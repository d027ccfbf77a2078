"""Return and risk metrics for holding a symbol or trading on its headline sentiment.

All operators work on daily bars, so every window's size is bounded by the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    greatest,
    lag,
    lit,
    pmod,
    posexplode,
    product,
    regr_slope,
    signum,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from tapewire.folders import materialize
from tapewire.functions.times import HOUR, to_micros, slot, utc_day
from tapewire.operators.bars import (
    BAR_KEY,
    symbol_date_window,
    add_next_bar,
    add_daily_returns,
)
from tapewire.operators.coverage import mentions_symbol, explode_symbol_mentions
from tapewire.operators.grouping import union_all, add_group_totals
from tapewire.sentiment.classifiers import (
    NEGATIVE,
    POSITIVE,
    Classifier,
    is_positive,
    label_distinct,
)

# A close-to-close ratio outside this range is treated as a split or a bad price, not a return.
NORMAL_PRICE_RATIO_RANGE = (0.7, 1.4)
# The UTC hour at which the market closes.
CLOSING_HOUR = 21
# Minimum number of returns for a risk profile. Its reciprocal is the value-at-risk quantile.
MIN_RETURN_COUNT = 20


def positions(news_records: DataFrame, classifier: Classifier) -> DataFrame:
    """Return a long (1) or short (-1) position per symbol and day by majority title sentiment.

    Only titles first fetched on that day before the market close are counted.
    """
    titles = (
        news_records.where(mentions_symbol("title"))
        .groupBy("title")
        .agg(F.min("fetched_at").alias("known_at"))
        .where(pmod(slot("known_at", HOUR), 24) < CLOSING_HOUR)
    )
    net_sentiment = F.sum(when(is_positive(), 1).otherwise(-1))
    return (
        explode_symbol_mentions(label_distinct(classifier, titles, "title"), "title")
        .groupBy("symbol", utc_day("known_at").alias("trade_date"))
        .agg(signum(net_sentiment).alias("position"))
        .where(col("position") != 0)
    )


def run_backtest(daily_positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the mean daily return and equity curve from holding positions until the next close."""
    ratio = col("next_close") / col("close_price")
    position = col("position")
    daily_returns = (
        add_next_bar(bars)
        .where(ratio.between(*NORMAL_PRICE_RATIO_RANGE))
        .join(daily_positions, list(BAR_KEY))
        .groupBy("trade_date")
        .agg(
            count_if(position > 0).alias("long_count"),
            count_if(position < 0).alias("short_count"),
            avg(position * (ratio - 1)).alias("day_return"),
        )
    )
    return daily_returns.withColumn(
        "equity", product(1 + col("day_return")).over(Window.orderBy("trade_date"))
    )


def run_event_study(
    news_records: DataFrame,
    bars: DataFrame,
    classifier: Classifier,
    max_offset: int = 5,
) -> DataFrame:
    """Compute mean excess returns over the market for ``max_offset`` bars before and after events.

    Each title is assigned to the first bar that closes after it was first fetched. An event is a
    bar whose titles have a majority sentiment.
    """
    close_to_midnight_micros = to_micros((24 - CLOSING_HOUR) * HOUR)
    shifted_fetch_time = timestamp_micros(
        unix_micros(F.min("fetched_at")) + close_to_midnight_micros
    )
    titles = news_records.where(mentions_symbol("title")).groupBy("title")
    titles = titles.agg(utc_day(shifted_fetch_time).alias("trade_date"))
    daily_sentiment = (
        explode_symbol_mentions(label_distinct(classifier, titles, "title"), "title")
        .groupBy(*BAR_KEY)
        .agg(F.sum(when(is_positive(), 1).otherwise(-1)).alias("tone"))
    )
    # Difference the running total between bars so that titles roll forward across gaps of any length.
    timeline = union_all([bars.select(*BAR_KEY, "close_price"), daily_sentiment])
    cumulative = timeline.withColumn(
        "tone", coalesce(F.sum("tone").over(symbol_date_window()), lit(0))
    )
    net_sentiment = col("tone") - lag("tone", 1, 0).over(symbol_date_window())
    ratio = col("price_ratio")
    returns = add_daily_returns(cumulative.dropna(subset="close_price")).withColumn(
        "balance", net_sentiment
    )
    offsets = range(-max_offset, max_offset + 1)
    events = array(
        *(lag("balance", offset).over(symbol_date_window()) for offset in offsets)
    )
    returns = returns.select("trade_date", ratio, events.alias("events"))
    returns = materialize(returns.where(ratio.between(*NORMAL_PRICE_RATIO_RANGE)))

    sentiment = when(col("col") > 0, POSITIVE).otherwise(NEGATIVE).alias("sentiment")
    mean_excess_returns = (
        add_group_totals(returns, ["trade_date"], avg(ratio).alias("market_ratio"))
        .select((ratio - col("market_ratio")).alias("excess"), posexplode("events"))
        .where(col("col") != 0)
        .groupBy(sentiment, (col("pos") - max_offset).alias("bar_offset"))
        .agg(count("*").alias("event_count"), avg("excess").alias("mean_excess"))
    )
    offset_window = Window.partitionBy("sentiment").orderBy("bar_offset")
    return mean_excess_returns.withColumn(
        "cumulative_excess", F.sum("mean_excess").over(offset_window)
    )


def compute_risk_profiles(bars: DataFrame) -> DataFrame:
    """Compute each symbol's market beta, historical value at risk and lowest trough-to-peak ratio."""
    ratio = col("price_ratio")
    market_ratio = col("market_ratio")
    returns = (
        add_daily_returns(bars)
        .where(ratio.between(*NORMAL_PRICE_RATIO_RANGE))
        .select(*BAR_KEY, "price_ratio")
    )
    returns = add_group_totals(
        returns, ["trade_date"], avg(ratio).alias("market_ratio")
    )
    running_peak = greatest(F.max("wealth").over(symbol_date_window()), lit(1.0))
    beta = when(
        F.max(market_ratio) > F.min(market_ratio), regr_slope(ratio, market_ratio)
    )
    return (
        returns.withColumn("wealth", product(ratio).over(symbol_date_window()))
        .withColumn("share_of_peak", col("wealth") / running_peak)
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            beta.alias("beta"),
            (_lower_tail_quantile(ratio) - 1).alias("bad_day_return"),
            F.min("share_of_peak").alias("trough_share"),
        )
        .where(col("return_count") >= MIN_RETURN_COUNT)
    )


def _lower_tail_quantile(ratio: Column) -> Column:
    rank = ceil(count("*") / MIN_RETURN_COUNT).cast("int")
    return element_at(sort_array(collect_list(ratio)), rank)
