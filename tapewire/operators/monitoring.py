"""Health and data quality metrics for the provider feeds and message topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    percentile_approx,
    size,
    trunc,
    when,
    xxhash64,
)

from tapewire.functions import strict_json
from tapewire.functions.numbers import floor_div
from tapewire.functions.times import HOUR, to_micros, micros_between, utc_day
from tapewire.operators import responses
from tapewire.operators.articles import ARTICLES_KEY
from tapewire.operators.grouping import union_all
from tapewire.operators.messages import (
    filter_valid_headlines,
    explode_top_level_fields,
    parse_payload,
)
from tapewire.operators.quotes import SERIES_KEY
from tapewire.operators.sequences import max_before, add_running_aggregates
from tapewire.schemas import MESSAGE_POSITION

_OFFSETS_PER_BLOCK = 2**18
# 2**14 HyperLogLog registers give a standard error of 0.8 percent in 8 kB.
_SKETCH_BITS = 14


def summarize_envelopes(
    quote_responses: DataFrame, news_responses: DataFrame
) -> DataFrame:
    """Return the feed, ``envelope_fault`` and number of bars or articles for each response."""

    def summarize_feed(
        feed_responses: DataFrame, feed: str, key: str, content_schema: str
    ) -> DataFrame:
        # The items are only counted, so the narrowest element type is sufficient.
        item_count = size(strict_json.reshape(col("content"), content_schema))
        return responses.parse_envelope(feed_responses, key).select(
            lit(feed).alias("feed"),
            "response_id",
            "fetched_at",
            "envelope_fault",
            greatest(item_count, lit(0)).alias("item_count"),
        )

    return union_all(
        [
            summarize_feed(
                quote_responses, "quotes", SERIES_KEY, "map<string, boolean>"
            ),
            summarize_feed(news_responses, "news", ARTICLES_KEY, "array<boolean>"),
        ]
    )


def compute_feed_health(
    quote_responses: DataFrame, news_responses: DataFrame
) -> DataFrame:
    envelope_fault = col("envelope_fault")
    return (
        summarize_envelopes(quote_responses, news_responses)
        .groupBy("feed", utc_day("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("response_count"),
            count_if(envelope_fault == responses.MALFORMED).alias("malformed"),
            count_if(envelope_fault == responses.MISSING_KEY).alias("missing_key"),
            count_if(envelope_fault.isNull()).alias("answered"),
            F.sum("item_count").alias("item_count"),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types seen in each topic, without requiring a schema."""
    return (
        explode_top_level_fields(messages)
        .groupBy(
            "topic",
            "field_name",
            strict_json.json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
    )


def compute_field_coverage(
    messages: DataFrame, declared_field: str, fallback_field: str, data_type: str
) -> DataFrame:
    """Count messages per topic and day with the declared field, only its fallback, or neither."""
    payload = col("payload")
    coverage_status = (
        when(payload.isNull(), "unreadable")
        .when(payload[declared_field].isNotNull(), "as_declared")
        .when(payload[fallback_field].isNotNull(), "by_fallback")
        .otherwise("without_value")
    )
    statuses = ("unreadable", "as_declared", "by_fallback", "without_value")
    return (
        parse_payload(
            messages, f"{declared_field} {data_type}, {fallback_field} {data_type}"
        )
        .withColumn("fit", coverage_status)
        .groupBy("topic", utc_day("msg_time").alias("msg_date"))
        .agg(
            count("*").alias("message_count"),
            *(count_if(col("fit") == status).alias(status) for status in statuses),
        )
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Report missing offsets and the lateness of out-of-order messages for each topic partition."""
    partition_cols = ["topic", "msg_partition"]
    with_running_max = add_running_aggregates(
        messages.select("topic", *MESSAGE_POSITION, "msg_time"),
        partition_cols,
        ["msg_offset"],
        floor_div(col("msg_offset"), _OFFSETS_PER_BLOCK),
        newest_before=max_before(col("msg_time")),
    )
    lateness = greatest(micros_between("msg_time", "newest_before"), lit(0))
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = count("*")
    return with_running_max.groupBy(*partition_cols).agg(
        message_count.alias("message_count"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - message_count + 1).alias("missing_offsets"),
        count_if(lateness > to_micros(HOUR)).alias("late_messages"),
        floor_div(F.max(lateness), 1000).alias("max_lateness_ms"),
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    return archive.groupBy("topic", "msg_date").agg(
        count("*").alias("message_count"),
        count_if(col("msg_value").isNull()).alias("null_values"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )


def estimate_distinct_headlines(news_messages: DataFrame) -> DataFrame:
    """Estimate distinct headlines by day, by month and overall, shuffling only HLL sketches."""
    # Hash the headlines first because the sketch ignores empty strings.
    daily_sketches = (
        filter_valid_headlines(news_messages)
        .groupBy(utc_day("msg_time").alias("day"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("headline"), _SKETCH_BITS).alias("sketch"),
        )
    )
    grain = when(grouping("day") == 0, "day").when(grouping("month") == 0, "month")
    return (
        daily_sketches.withColumn("month", trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            grain.otherwise("all").alias("grain"),
            F.sum("messages").alias("message_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("headline_estimate"),
        )
        .select(
            "grain",
            coalesce("day", "month").alias("period_start"),
            "message_count",
            "headline_estimate",
        )
    )


def estimate_fetch_delay_quantiles(news_records: DataFrame) -> DataFrame:
    """Estimate quantiles of the publication-to-fetch delay, in seconds, for each news source."""
    delay_seconds = floor_div(micros_between("published_at", "fetched_at"), 1_000_000)
    quantiles = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}
    # This accuracy bounds each estimate's rank error to 0.1 percent of the group size.
    estimates = percentile_approx("delay", list(quantiles.values()), accuracy=1000)
    return (
        news_records.where(col("published_at").isNotNull())
        .select("record_id", "source_name", delay_seconds.alias("delay"))
        .distinct()
        .groupBy("source_name")
        .agg(count("*").alias("record_count"), estimates.alias("estimates"))
        .select(
            "source_name",
            "record_count",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
