"""Compute post and community statistics from repeated polls of the forum's hot listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    transform,
    try_divide,
    when,
)

from tapewire.functions.times import HOUR, micros_between, slot, utc_day
from tapewire.operators.grouping import get_latest_per_key, join_lookup_table
from tapewire.operators.posts import (
    COMMUNITIES,
    LIST_KEY,
    POST_COUNT,
    get_top_ranked_posts,
    filter_communities,
)
from tapewire.operators.sequences import (
    compute_exact_medians,
    max_before,
    add_running_aggregates,
)
from tapewire.sentiment.classifiers import Classifier, is_positive


def build_post_histories(listings: DataFrame) -> DataFrame:
    """Summarize the listing period, best rank, peak score and latest values per community and URL."""
    recency_key = struct(
        "fetched_at", "listing_id", (-col("hot_rank")).alias("prominence")
    )
    return (
        listings.where(col("url").isNotNull())
        .groupBy("subreddit", "url")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count_distinct("listing_id").alias("listing_count"),
            F.min("hot_rank").alias("best_rank"),
            F.max("score").alias("peak_score"),
            max_by("title", recency_key).alias("last_title"),
            max_by("score", recency_key).alias("last_score"),
        )
    )


def detect_top_post_changes(
    listings: DataFrame, post_count: int = POST_COUNT
) -> DataFrame:
    """Return the URLs that entered or left a community's top posts between consecutive polls."""
    top_urls_df = (
        get_top_ranked_posts(listings.select(*LIST_KEY, "hot_rank", "url"), post_count)
        .groupBy(*LIST_KEY)
        .agg(collect_set("url").alias("top"))
    )
    poll_times_df = listings.groupBy(*LIST_KEY).agg(
        F.min("fetched_at").alias("polled_at")
    )
    order_cols = ["polled_at", "listing_id"]
    with_previous_df = add_running_aggregates(
        top_urls_df.join(poll_times_df, list(LIST_KEY)),
        ["subreddit"],
        order_cols,
        slot("polled_at", HOUR),
        previous=max_before(struct(*order_cols, "top")),
    )
    current_top = col("top")
    previous_top = coalesce("previous.top", array().cast("array<string>"))

    def label_movements(urls: Column, movement: str) -> Column:
        label = lit(movement).alias("movement")
        return transform(urls, lambda url: struct(url.alias("url"), label))

    movements = concat(
        label_movements(array_except(current_top, previous_top), "entered"),
        label_movements(array_except(previous_top, current_top), "left"),
    )
    return with_previous_df.select(
        "subreddit",
        "listing_id",
        inline(movements),
        col("previous.listing_id").alias("previous_listing_id"),
    )


def find_cross_posts(
    listings: DataFrame, communities: Sequence[str] = COMMUNITIES
) -> DataFrame:
    """Return URLs listed in both communities, with the first-seen time and peak score in each."""
    community_a, community_b = communities

    def col_for_community(community: str, col_name: str) -> Column:
        return when(col("subreddit") == community, col(col_name))

    first_seen_cols = {name: f"{name}_first_seen" for name in communities}
    peak_score_cols = {name: f"{name}_peak_score" for name in communities}
    first_community = (
        when(
            col(first_seen_cols[community_a]) < col(first_seen_cols[community_b]),
            community_a,
        )
        .when(
            col(first_seen_cols[community_a]) > col(first_seen_cols[community_b]),
            community_b,
        )
        .otherwise("both")
    )
    return (
        filter_communities(listings, communities)
        .where(col("url").isNotNull())
        .groupBy("url")
        .agg(
            *(
                F.min(col_for_community(name, "fetched_at")).alias(
                    first_seen_cols[name]
                )
                for name in communities
            ),
            *(
                F.max(col_for_community(name, "score")).alias(peak_score_cols[name])
                for name in communities
            ),
        )
        .where(
            col(first_seen_cols[community_a]).isNotNull()
            & col(first_seen_cols[community_b]).isNotNull()
        )
        .select(
            "url",
            first_community.alias("first_in"),
            *first_seen_cols.values(),
            *peak_score_cols.values(),
        )
    )


def aggregate_community_sentiment(
    listings: DataFrame, classifier: Classifier
) -> DataFrame:
    """Compute the count and vote-weighted share of positive posts per community and day."""
    valid_df = listings.where("title IS NOT NULL AND url IS NOT NULL").drop(
        "created_utc"
    )
    posts_df = get_latest_per_key(
        valid_df.withColumnRenamed("score", "votes"),
        ["subreddit", "url"],
        ["fetched_at", "listing_id", "hot_rank"],
        utc_day(F.min("fetched_at")).alias("post_date"),
    )
    weight = greatest("votes", lit(0)).cast("double")
    positive_weight = F.sum(when(is_positive(), weight).otherwise(0))
    return (
        classifier.label(posts_df, "title")
        .groupBy("subreddit", "post_date")
        .agg(
            count("*").alias("post_count"),
            count_if(is_positive()).alias("positive_count"),
            try_divide(positive_weight, F.sum(weight)).alias("weighted_positive_share"),
        )
    )


def compute_pickup_lags(news_records: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each article's outlet and the lag from its first fetch to its first forum listing.

    The lag is in microseconds, and is null if the article was never listed.
    """
    has_url = col("url").isNotNull()
    articles_df = (
        news_records.where(has_url)
        .groupBy("url")
        .agg(F.min(struct("fetched_at", "record_id", "source_name")).alias("first"))
    )
    first_listed_df = (
        listings.where(has_url)
        .groupBy("url")
        .agg(F.min("fetched_at").alias("listed_at"))
    )
    lag = micros_between("first.fetched_at", "listed_at").alias("lag")
    return articles_df.join(first_listed_df, "url", "left").select(
        "first.source_name", lag
    )


def aggregate_pickups_by_outlet(pickups: DataFrame) -> DataFrame:
    """Count each outlet's articles listed on the forum and compute their exact median lag."""
    medians_df = compute_exact_medians(pickups, ["source_name"], "lag")
    counts_df = pickups.groupBy("source_name").agg(
        count("*").alias("article_count"), count("lag").alias("picked_up")
    )
    median_seconds_df = medians_df.select(
        "source_name", (col("median") / 1e6).alias("median_lag_seconds")
    )
    return join_lookup_table(counts_df, median_seconds_df, ["source_name"])
