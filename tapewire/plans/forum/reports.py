"""Reports on hot forum posts: ranking, time listed and sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tapewire.deployment import Deployment
from tapewire.folders import materialize
from tapewire.operators import forum


def post_hot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post with its time on the hot list, best rank and latest score.

    Posts are keyed by community and URL. The latest title and score come from the same poll.
    """
    return forum.build_post_histories(
        Deployment(spark, data_dir).landed("post_listings")
    )


def hot_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that entered or left each community's top five between consecutive polls.

    Moves within the top five are ignored. All posts in a community's first poll count as entering.
    """
    deployment = Deployment(spark, data_dir)
    return forum.detect_top_post_changes(
        deployment.landed("post_listings"), deployment.settings.post_count
    )


def cross_posted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that were hot in both default communities, and where each was hot first."""
    return forum.find_cross_posts(Deployment(spark, data_dir).landed("post_listings"))


def community_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment per community, by post count and weighted by score.

    Each post is counted once, on the day it was first listed, with its latest title and score.
    Negative scores get zero weight.
    """
    deployment = Deployment(spark, data_dir)
    return forum.aggregate_community_sentiment(
        deployment.landed("post_listings"), deployment.classifier()
    )


def news_forum_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each outlet's articles reach the hot lists, and with what lag.

    Lag is measured from an article's first fetch to its first listing, and is negative if the
    article appeared on the forum first.
    """
    deployment = Deployment(spark, data_dir)
    pickups = forum.compute_pickup_lags(
        deployment.landed("news_records"), deployment.landed("post_listings")
    )
    return forum.aggregate_pickups_by_outlet(materialize(pickups))
