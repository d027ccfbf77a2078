"""Archive and audit jobs over the full landed responses, including unpublished items."""

from pyspark.sql import DataFrame, SparkSession

from tapewire.deployment import Deployment
from tapewire.operators import articles, messages, monitoring, quotes
from tapewire.schemas import PRICE_TOPIC


def quote_history_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily bar table from all valid bars in all quote responses.

    Each response covers many days, although only its latest bar is published. Invalid bars are
    skipped individually, and a later fetch supersedes an earlier snapshot of the same day.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return deployment.save(
        "daily_bars", quotes.build_daily_history(deployment.replies("quote_responses"))
    )


def article_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of all articles in any news response, deduplicated by URL.

    Includes articles beyond the first N that are published. Title and outlet come from the latest
    occurrence. Each row also records when, how often and at what best position the URL appeared.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return deployment.save(
        "articles", articles.archive(deployment.replies("news_responses"))
    )


def unpublished_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid quote responses whose symbol and trade date are missing from the price topic.

    These messages were lost and need to be republished. Prices are not compared.
    """
    deployment = Deployment(spark, data_dir)
    accepted = quotes.select_accepted_quotes(
        quotes.judge_responses(deployment.replies("quote_responses"))
    )
    published = messages.decode_published_fields(
        deployment.replay(PRICE_TOPIC), "symbol STRING, date STRING"
    )
    missing = quotes.find_unpublished_quotes(accepted, published)
    return missing.select("response_id", "symbol", "trade_date", "fetched_at")


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, error and malformed responses per provider and day.

    A rise in ``missing_key`` usually indicates a rate limit or an expired API key, and a rise in
    ``malformed`` a broken connection. ``item_count`` is the number of bars or articles received.
    """
    deployment = Deployment(spark, data_dir)
    return monitoring.compute_feed_health(
        deployment.replies("quote_responses"), deployment.replies("news_responses")
    )
