"""Schema profiling and completeness checks for the topics."""

from pyspark.sql import DataFrame, SparkSession

from tapewire.deployment import Deployment
from tapewire.operators import monitoring
from tapewire.schemas import NEWS_TOPIC, PRICE_TOPIC, TOPICS


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's field names and JSON types, with counts and first-seen timestamps.

    No schema is assumed, so schema drift, such as a producer renaming a field or sending numbers
    as strings, appears as a new row with the time it began.
    """
    return monitoring.profile_fields(Deployment(spark, data_dir).replay(*TOPICS))


def schema_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per day that yield nulls when only ``price`` and ``headline`` are read.

    ``by_fallback`` counts the messages that are only readable because the decoders also accept
    ``close`` and ``title``. That fallback can be removed once the count stays at zero.
    """
    deployment = Deployment(spark, data_dir)
    price_coverage_df = monitoring.compute_field_coverage(
        deployment.replay(PRICE_TOPIC), "price", "close", "DOUBLE"
    )
    news_coverage_df = monitoring.compute_field_coverage(
        deployment.replay(NEWS_TOPIC), "headline", "title", "STRING"
    )
    return price_coverage_df.unionByName(news_coverage_df)


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and event-time lateness for each partition.

    Lateness is how far a message's timestamp lags the maximum at any lower offset; more than an
    hour counts as late. Consumers can use it to choose a watermark delay.
    """
    return monitoring.compute_partition_health(
        Deployment(spark, data_dir).replay(*TOPICS, to_parse=False)
    )


def distinct_headlines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct headlines per day, per month and overall.

    This cardinality determines the store size and the classifier workload. The standard error is
    under 1%, and ``message_count`` is exact.
    """
    return monitoring.estimate_distinct_headlines(
        Deployment(spark, data_dir).replay(NEWS_TOPIC)
    )
