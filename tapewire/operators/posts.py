"""Select the posts to publish from subreddit hot listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, array_position, col, lit, row_number

from tapewire.functions.numbers import finite
from tapewire.operators.grouping import get_top_n_per_group

# The monitored communities, and the number of hot posts published from each per poll.
COMMUNITIES = ("stocks", "wallstreetbets")
POST_COUNT = 5

LIST_KEY = ("listing_id", "subreddit")
POST_KEY = (*LIST_KEY, "hot_rank")


def filter_communities(
    listings: DataFrame, communities: Sequence[str] = COMMUNITIES
) -> DataFrame:
    return listings.where(col("subreddit").isin(*communities))


def normalize_posts(listings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the post key, the published fields and any extra columns."""
    created_utc = finite(col("created_utc")).alias("created_utc")
    return listings.select(*POST_KEY, "title", "score", "url", created_utc, *extra_cols)


def get_top_ranked_posts(
    listings: DataFrame, post_count: int = POST_COUNT
) -> DataFrame:
    """Return the top posts of each listing by the provider's rank, regardless of vote score."""
    return get_top_n_per_group(listings.distinct(), LIST_KEY, ["hot_rank"], post_count)


def select_posts_to_publish(
    listings: DataFrame,
    communities: Sequence[str] = COMMUNITIES,
    post_count: int = POST_COUNT,
) -> DataFrame:
    return get_top_ranked_posts(
        normalize_posts(filter_communities(listings, communities)), post_count
    ).drop("place")


def assign_publish_order(
    listings: DataFrame,
    communities: Sequence[str] = COMMUNITIES,
    post_count: int = POST_COUNT,
) -> DataFrame:
    """Return the posts to publish, numbered within each poll by community and then by rank."""
    community_order = array_position(array(*map(lit, communities)), col("subreddit"))
    poll_window = Window.partitionBy("listing_id").orderBy(community_order, "hot_rank")
    top_posts = select_posts_to_publish(listings, communities, post_count)
    return top_posts.withColumn("post_number", row_number().over(poll_window))
