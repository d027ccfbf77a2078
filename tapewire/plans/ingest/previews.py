"""Read-only previews of each ingestion step, for debugging where rows are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tapewire.deployment import Deployment
from tapewire.functions import strict_json
from tapewire.operators import articles, bars, messages, monitoring, posts, quotes
from tapewire.operators.grouping import union_all
from tapewire.operators.responses import rejected
from tapewire.schemas import QUOTE_MESSAGE_SCHEMA
from tapewire.settings import Settings


def quote_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed quote responses to valid requests, with the default symbol filled in."""
    return quotes.filter_valid_requests(
        Deployment(spark, data_dir).landed("quote_responses")
    )


def news_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed news responses."""
    return Deployment(spark, data_dir).landed("news_responses")


def post_listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed post listings with duplicate rows removed."""
    return _read_listings(spark, data_dir).distinct()


def response_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each quote and news response contains its feed's data key."""
    deployment = Deployment(spark, data_dir)
    responses = deployment.replies("quote_responses"), deployment.replies(
        "news_responses"
    )
    has_data = col("envelope_fault").isNull().alias("has_data")
    return monitoring.summarize_envelopes(*responses).select(
        "feed", "response_id", has_data
    )


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of quote and news responses that would be rejected."""
    validated = union_all(
        [
            _validate_quote_responses(spark, data_dir),
            _validate_news_responses(spark, data_dir),
        ]
    )
    return rejected(validated).select(
        "feed", "response_id", "reason", "bad_article", "details"
    )


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote response's latest trade date and the JSON type of that date's bar."""
    with_latest_bar = quotes.add_latest_bar(
        Deployment(spark, data_dir).replies("quote_responses")
    )
    return with_latest_bar.select(
        "response_id",
        "trade_date",
        size("series").alias("bar_count"),
        strict_json.json_type(col("bar")).alias("bar_type"),
    ).where(col("bar_count") > 0)


def quote_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed quote from each valid quote response."""
    return quotes.select_accepted_quotes(_validate_quote_responses(spark, data_dir))


def first_n_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first N elements of each article list, before validation."""
    deployment = Deployment(spark, data_dir)
    first_articles = articles.explode_articles(
        deployment.replies("news_responses"), deployment.settings.article_count
    )
    return first_articles.select("response_id", "article_number", "title", "url")


def news_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first N articles of each valid news response."""
    return articles.explode_accepted_articles(_validate_news_responses(spark, data_dir))


def community_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed posts in the configured communities, regardless of rank."""
    return posts.filter_communities(
        _read_listings(spark, data_dir), Settings.of(spark).communities
    )


def post_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each listed post to the fields that would be published."""
    return posts.normalize_posts(_read_listings(spark, data_dir))


def top_n_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's top N posts and their positions, without filtering by community."""
    return posts.get_top_ranked_posts(
        post_normalize(spark, data_dir), Settings.of(spark).post_count
    )


def community_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's top posts in publish order: by configured community, then by rank."""
    settings = Settings.of(spark)
    return posts.assign_publish_order(
        _read_listings(spark, data_dir), settings.communities, settings.post_count
    )


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived quote as the price message that would be published."""
    records = bars.with_finite_prices(
        Deployment(spark, data_dir).landed("quote_records")
    )
    encoded = messages.encode(records, QUOTE_MESSAGE_SCHEMA, origin=["record_id"])
    payload = col("msg_value").cast("string").alias("payload")
    return encoded.select(messages.get_origin_header("record_id"), payload)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Deployment(spark, data_dir).landed("post_listings")


def _validate_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.judge_responses(
        Deployment(spark, data_dir).replies("quote_responses")
    )


def _validate_news_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    deployment = Deployment(spark, data_dir)
    return articles.judge_responses(
        deployment.replies("news_responses"), deployment.settings.article_count
    )
