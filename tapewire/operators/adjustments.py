"""Detect jumps in closing prices caused by bad prints and stock splits rather than the market.

A bad print reverts the next day, whereas a split persists. Both are detected on daily bars, so
each symbol's window partition is bounded by the number of trading days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    get,
    last,
    lit,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tapewire.functions.numbers import is_valid_price
from tapewire.operators.bars import BAR_KEY, symbol_date_window, add_daily_returns
from tapewire.operators.grouping import get_latest_per_key
from tapewire.operators.sequences import build_exclusive_window

PRICE_OUTLIER_FACTOR = 10

# Relative tolerance for matching a daily price move to an announced split.
ANNOUNCED_SPLIT_TOLERANCE = 0.2
# Common split ratios, forward or reverse, with the relative tolerance for treating a move as an
# unannounced split. Price drops of a third are common, so 3-for-2 has a tight tolerance.
COMMON_SPLIT_TOLERANCES = {
    1.5: 0.03,
    2: 0.1,
    3: 0.1,
    4: 0.08,
    5: 0.08,
    10: 0.1,
    20: 0.1,
}


def flag_price_outliers(
    bars: DataFrame, factor: float = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Add ``usual_close``, the centred five-bar rolling median, and the ``is_misprint`` flag.

    A close is flagged if it is at least ``factor`` times above or below the median and the window
    contains at least two other bars.
    """
    closes = sort_array(
        collect_list("close_price").over(symbol_date_window().rowsBetween(-2, 2))
    )
    close = col("close_price")
    median = col("usual_close")
    num_bars = size("nearby")
    is_outlier = (close >= median * factor) | (close * factor <= median)
    return (
        bars.withColumn("nearby", closes)
        .withColumn("usual_close", get("nearby", ((num_bars - 1) / 2).cast("int")))
        .withColumn("is_misprint", (num_bars >= 3) & is_outlier)
        .drop("nearby")
    )


def get_announced_splits(announcements: DataFrame) -> DataFrame:
    """Return the latest valid split per symbol and date, excluding cancellations (ratio 1)."""
    valid = announcements.where(
        col("split_date").isNotNull() & is_valid_price(col("split_ratio"))
    )
    latest = get_latest_per_key(
        valid, ["symbol", "split_date"], ["announced_at", "announcement_id"]
    )
    return latest.where(col("split_ratio") != 1).select(
        "symbol", "split_date", "split_ratio"
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust each close to the latest share basis and classify its move in ``finding``.

    An ``announced_split`` is an entry in ``splits`` that the prices confirm. Of the other jumps,
    an outlier against the surrounding bars is a ``misprint`` and has no adjusted close. A jump that
    matches a common ratio is a ``presumed_split``; a real 50% crash is indistinguishable from one.
    Any other move by a factor of two or more is ``doubtful`` and is not adjusted for.
    ``split_ratio`` is new shares per old share.
    """
    splits_by_symbol = splits.groupBy("symbol").agg(
        collect_list(struct("split_date", "split_ratio")).alias("notices")
    )
    start = col("previous_date")
    end = col("trade_date")
    since_last_bar = F.filter(
        "notices", lambda s: (s.split_date > start) & (s.split_date <= end)
    )
    expected_ratio = aggregate(
        since_last_bar, lit(1.0), lambda acc, s: acc * s.split_ratio
    )
    error = F.abs(col("price_ratio") * col("due") - 1)
    is_confirmed = (error <= ANNOUNCED_SPLIT_TOLERANCE) & (
        error < F.abs(col("price_ratio") - 1)
    )
    adjusted = (
        add_daily_returns(bars.select(*BAR_KEY, "close_price"))
        .join(splits_by_symbol, "symbol", "left")
        .withColumn("due", expected_ratio)
        .withColumn("announced", when(is_confirmed, col("due")))
        .select(*BAR_KEY, "announced", col("close_price").alias("printed"))
        .withColumn("close_price", _split_adjusted_close("printed", "announced"))
    )

    valid_close = when(~col("is_misprint"), col("close_price"))
    preceding = build_exclusive_window(["symbol"], ["trade_date"], ahead=False)
    move = col("move")
    finding = (
        when(col("is_misprint"), "misprint")
        .when(col("announced").isNotNull(), "announced_split")
        .when(col("presumed").isNotNull(), "presumed_split")
        .when((move >= 2) | (move <= 0.5), "doubtful")
    )
    return (
        flag_price_outliers(adjusted)
        .withColumn("sound", valid_close)
        .withColumn(
            "move", col("sound") / last("sound", ignorenulls=True).over(preceding)
        )
        .withColumn(
            "presumed", when(col("announced").isNull(), _match_common_split_ratio(move))
        )
        .select(
            *BAR_KEY,
            col("printed").alias("close_price"),
            coalesce("announced", "presumed").alias("split_ratio"),
            _split_adjusted_close("sound", "presumed").alias("adjusted_close"),
            finding.alias("finding"),
        )
    )


def _match_common_split_ratio(price_ratio: Column) -> Column:
    return coalesce(
        *(
            when(F.abs(price_ratio * ratio - 1) <= tolerance, ratio)
            for forward_ratio, tolerance in COMMON_SPLIT_TOLERANCES.items()
            for ratio in (float(forward_ratio), 1 / forward_ratio)
        )
    )


def _split_adjusted_close(close_col: str, ratio_col: str) -> Column:
    following = build_exclusive_window(["symbol"], ["trade_date"], ahead=True)
    return try_divide(close_col, coalesce(product(ratio_col).over(following), lit(1.0)))
