"""Streaming jobs that each update and return one live table. Reruns resume from the checkpoint."""

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewire.deployment import Deployment
from tapewire.folders import Folder
from tapewire.schemas import NEWS_TOPIC, POST_TOPIC, PRICE_TOPIC, TOPICS
from tapewire.streaming import news, prices
from tapewire.streaming.forum import DailyClosingTopPosts
from tapewire.streaming.runner import StreamRunner, await_termination
from tapewire.streaming.silences import TopicGaps


class LiveTable(Protocol):
    def start(self, stream_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start a streaming query that updates the table from ``stream_df``."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""


def latest_price_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest price for each symbol. Late messages never overwrite newer prices.

    Messages are ordered by timestamp, then partition, then offset.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(
        deployment, "latest_prices", prices.LatestPrices, PRICE_TOPIC
    )


def price_dedup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate quotes within each day and count how many times each was sent.

    Byte-identical messages on the same UTC day are duplicates from retries and repeated fetches.
    The duplicate with the earliest timestamp is kept, even if it arrives last.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(
        deployment, "distinct_quotes", prices.DistinctQuotes, PRICE_TOPIC
    )


def hourly_price_bars_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate price messages into hourly open, high, low and close (OHLC) bars per symbol.

    Bars use each message's price and timestamp, not the daily high and low in its payload.
    A late message updates the bar for its hour.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(deployment, "hourly_bars", prices.HourlyBars, PRICE_TOPIC)


def price_jump_alert_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on messages whose price differs by at least 5% from the symbol's previous price.

    Non-positive prices are ignored. Messages are ordered by event time, so a late message can
    create, update or retract an alert.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(
        deployment, "jump_alerts", prices.PriceJumpAlerts, PRICE_TOPIC
    )


def busiest_symbols_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the symbols that account for at least 1% of price messages, using bounded memory.

    These hot keys cause data skew in every job on the topic. Counts are never overestimated, and
    are underestimated by at most 0.1% of the total message count.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(
        deployment, "busiest_symbols", prices.HeavyHitterSymbols, PRICE_TOPIC
    )


def sentiment_sliding_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each outlet's share of positive headlines in 24-hour windows sliding every 6 hours.

    Every message, including duplicates, falls into four windows. Messages with no outlet are
    grouped separately.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    table_factory = partial(news.SlidingSentiment, classifier=deployment.classifier())
    return _run_live_table(deployment, "sliding_sentiment", table_factory, NEWS_TOPIC)


def news_price_reaction_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the price of each mentioned symbol in the hour after each headline.

    Each row holds the count, first and last of the prices sent after the headline and within one
    hour of it. Rows are updated when late data arrives on either side of the join.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(
        deployment, "price_reactions", news.PriceReactions, NEWS_TOPIC, PRICE_TOPIC
    )


def news_bursts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each symbol's headlines into bursts, split by gaps of more than six hours.

    Compare ``headline_count`` with ``message_count`` to distinguish a developing story from a
    repeated one. A late headline can merge two bursts.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(deployment, "news_bursts", news.NewsBursts, NEWS_TOPIC)


def trending_symbols_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank each day's top ten symbols by the distinct headlines and posts that mention them.

    Counting distinct texts ensures that a post that stays hot all day is counted only once. Ties
    are broken by symbol in ascending order.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _run_live_table(
        deployment, "trending_symbols", news.TrendingSymbols, NEWS_TOPIC, POST_TOPIC
    )


def topic_silence_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect gaps of more than two hours in which a topic received no messages.

    Feeds are pull-based, so a gap is the only sign that a collector has stopped. Overnight and
    weekend gaps are also reported.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    name = "topic_silences"
    table = TopicGaps(deployment.table_folder(name))
    runner = deployment.stream(name)
    await_termination(
        table.start(deployment.subscribe(runner, *TOPICS, to_parse=False), runner)
    )
    return table.read()


def latest_quote_response_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest bar from the landed responses, quarantining invalid ones.

    Bars are ordered by trade date first, so a late fetch of an older date never overwrites a newer
    one.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    name = "latest_quotes"
    table = prices.LatestQuotes(deployment.table_folder(name), deployment.rejects(name))
    runner = deployment.stream(name)
    await_termination(
        table.start(deployment.replies("quote_responses", runner), runner)
    )
    return table.read()


def hot_posts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top posts of each configured community as of each day's last poll.

    If the last poll returns too few posts, the list is not padded with posts from earlier polls.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    name = "closing_tops"
    settings = deployment.settings
    table = DailyClosingTopPosts(
        deployment.table_folder(name), settings.communities, settings.post_count
    )
    runner = deployment.stream(name)
    await_termination(table.start(deployment.arriving("post_listings", runner), runner))
    return table.read()


def _run_live_table(
    deployment: Deployment,
    name: str,
    table_factory: Callable[[Folder], LiveTable],
    *topics: str
) -> DataFrame:
    table = table_factory(deployment.table_folder(name))
    runner = deployment.stream(name)
    await_termination(table.start(deployment.subscribe(runner, *topics), runner))
    return table.read()
