"""Aggregate news coverage by outlet and symbol, and relate it to prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    get,
    grouping_id,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tapewire.functions.numbers import is_valid_price
from tapewire.functions.text import mentioned_symbols
from tapewire.functions.times import utc_day
from tapewire.operators.bars import BAR_KEY, FETCH_ORDER, add_next_bar
from tapewire.operators.grouping import union_all
from tapewire.operators.sequences import join_nearest_events
from tapewire.sentiment.classifiers import Classifier, is_positive, label_distinct


def explode_symbol_mentions(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per distinct ``symbol`` mentioned in ``text_col``."""
    return df.withColumn("symbol", explode(mentioned_symbols(text_col)))


def mentions_symbol(text_col: str) -> Column:
    """Return a cheap pre-filter to drop most texts without symbols before shuffling or labelling."""
    return col(text_col).rlike(r"\$[A-Z]")


def aggregate_outlet_sentiment(
    news_records: DataFrame, classifier: Classifier
) -> DataFrame:
    """Count articles by sentiment per outlet and day, with totals by outlet, by day and overall."""
    articles_df = (
        news_records.where(col("title").isNotNull())
        .groupBy("source_name", "title")
        .agg(utc_day(F.min("fetched_at")).alias("news_date"))
    )
    # Pre-aggregate because the cube expands each input row into four.
    counts_df = (
        label_distinct(classifier, articles_df, "title")
        .groupBy("source_name", "news_date")
        .agg(count("*").alias("articles"), count_if(is_positive()).alias("positives"))
    )
    grains = array(*(lit(name) for name in ("source_day", "source", "day", "all")))
    return (
        counts_df.cube("source_name", "news_date")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("articles").alias("article_count"),
            F.sum("positives").alias("positive_count"),
            F.sum(col("articles") - col("positives")).alias("negative_count"),
        )
        .select(
            "grain",
            "source_name",
            "news_date",
            "article_count",
            "positive_count",
            "negative_count",
        )
    )


def find_syndicated_titles(news_records: DataFrame) -> DataFrame:
    """Return titles published by multiple outlets, with the outlet that published first."""
    return (
        news_records.where("title IS NOT NULL AND source_name IS NOT NULL")
        .where(col("published_at").isNotNull())
        .groupBy("title")
        .agg(
            count_distinct("source_name").alias("source_count"),
            count_distinct("url").alias("url_count"),
            F.min(struct("published_at", "source_name"))["source_name"].alias(
                "first_source"
            ),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .where(col("source_count") >= 2)
    )


def join_quotes_around_headlines(
    news_records: DataFrame, quote_records: DataFrame
) -> DataFrame:
    """As-of join each symbol mention to the last quote before publication and the first after."""
    dated_df = news_records.where(col("published_at").isNotNull())
    mentions_df = (
        explode_symbol_mentions(dated_df, "title")
        .select("record_id", "symbol", "published_at")
        .distinct()
    )
    valid_quotes_df = quote_records.where(is_valid_price(col("close_price")))
    events_df = valid_quotes_df.select("symbol", *FETCH_ORDER, "close_price")
    return join_nearest_events(
        mentions_df,
        events_df,
        "symbol",
        "published_at",
        FETCH_ORDER,
        omit=["record_id"],
    ).select(
        "record_id",
        "symbol",
        col("before.close_price").alias("price_before"),
        col("before.fetched_at").alias("before_time"),
        col("after.close_price").alias("price_after"),
        col("after.fetched_at").alias("after_time"),
    )


def get_daily_titles(news_records: DataFrame) -> DataFrame:
    """Return the distinct titles that mention a symbol for each publication date."""
    return (
        news_records.where(col("published_at").isNotNull() & mentions_symbol("title"))
        .select("title", utc_day("published_at").alias("trade_date"))
        .distinct()
    )


def compute_sentiment_return_correlation(
    news_records: DataFrame, bars: DataFrame, classifier: Classifier, min_days: int = 3
) -> DataFrame:
    """Compute each symbol's Pearson correlation of daily net sentiment with the next bar's return."""
    sentiment_df = (
        explode_symbol_mentions(
            label_distinct(classifier, get_daily_titles(news_records), "title"), "title"
        )
        .groupBy(*BAR_KEY)
        .agg(F.sum(when(is_positive(), 1).otherwise(-1)).alias("tone"))
    )
    returns_df = (
        add_next_bar(bars)
        .where(col("next_close").isNotNull())
        .select(
            *BAR_KEY, (col("next_close") / col("close_price") - 1).alias("next_return")
        )
    )
    # Rounding can give a constant series a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min("tone") < F.max("tone")) & (
        F.min("next_return") < F.max("next_return")
    )
    stddev_product = stddev_pop("tone") * stddev_pop("next_return")
    correlation = when(
        both_vary, try_divide(covar_pop("tone", "next_return"), stddev_product)
    )
    return (
        returns_df.join(sentiment_df, list(BAR_KEY))
        .groupBy("symbol")
        .agg(count("*").alias("day_count"), correlation.alias("correlation"))
        .where(col("day_count") >= min_days)
    )


def aggregate_symbol_mentions(
    news_records: DataFrame,
    listings: DataFrame,
    bars: DataFrame,
    classifier: Classifier,
) -> DataFrame:
    """Count the news and forum titles that mention each symbol, by the day they were first seen."""
    combined_df = union_all(
        [
            df.where(mentions_symbol("title")).select(
                "title", "fetched_at", lit(is_news).alias("is_news")
            )
            for df, is_news in ((news_records, True), (listings, False))
        ]
    )
    titles_df = combined_df.groupBy("is_news", "title").agg(
        utc_day(F.min("fetched_at")).alias("buzz_date")
    )
    is_news = col("is_news")
    mention_counts_df = (
        explode_symbol_mentions(label_distinct(classifier, titles_df, "title"), "title")
        .groupBy("symbol", "buzz_date")
        .agg(
            count_if(is_news).alias("news_titles"),
            count_if(is_news & is_positive()).alias("news_positive"),
            count_if(~is_news).alias("post_titles"),
            count_if(~is_news & is_positive()).alias("post_positive"),
        )
    )
    close_prices_df = bars.select(
        "symbol", col("trade_date").alias("buzz_date"), "close_price"
    )
    return mention_counts_df.join(close_prices_df, ["symbol", "buzz_date"], "left")
