"""Jobs that replay topics from their earliest offsets, raw or decoded."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from tapewire.deployment import Deployment
from tapewire.functions import strict_json
from tapewire.operators import messages, monitoring, schemaless
from tapewire.schemas import (
    BAR_COLUMNS,
    MESSAGE_POSITION,
    NEWS_TOPIC,
    POST_TOPIC,
    PRICE_TOPIC,
    TOPICS,
)
from tapewire.settings import Settings
from tapewire.sinks.archive import TopicArchive
from tapewire.streaming import ingest
from tapewire.streaming.runner import await_termination


def topic_replay(
    spark: SparkSession, data_dir: str, topic: str = POST_TOPIC
) -> DataFrame:
    """Return all messages in a topic with the value decoded as UTF-8, or null if invalid."""
    text = strict_json.try_decode_utf8(col("msg_value")).alias("text")
    messages_df = Deployment(spark, data_dir).replay(topic, to_parse=False)
    return messages_df.select(*MESSAGE_POSITION, "msg_time", text)


def topic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the messages of the topics in the ``topics`` setting, with their size and text."""
    deployment = Deployment(spark, data_dir)
    size = octet_length("msg_value").alias("value_bytes")
    text = strict_json.try_decode_utf8(col("msg_value")).alias("message")
    merged_df = deployment.replay(*deployment.settings.topics, to_parse=False)
    return merged_df.select("topic", *MESSAGE_POSITION, "msg_time", size, text)


def price_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the symbol and price of each price message."""
    decoded_df = messages.decode_prices(Deployment(spark, data_dir).replay(PRICE_TOPIC))
    return decoded_df.select(*MESSAGE_POSITION, "symbol", "price")


def news_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the headline and source name of each news message."""
    decoded_df = messages.decode_headlines(
        Deployment(spark, data_dir).replay(NEWS_TOPIC)
    )
    return decoded_df.select(*MESSAGE_POSITION, "headline", "source_name")


def dynamic_decode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten messages from all topics into leaf values and paths, at any depth, without a schema.

    A leaf is a string, number, boolean, null, or an empty object or array. Invalid JSON produces
    no rows. The narrowest schema covering each topic's objects is saved to ``topic_schemas``,
    which shows fields added by producers and fields with conflicting types.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    messages_df = deployment.replay(*TOPICS)
    deployment.save("topic_schemas", schemaless.infer_merged_schemas(messages_df))
    return schemaless.leaves(messages_df).select(
        "topic", *MESSAGE_POSITION, *schemaless.LEAF_COLUMNS
    )


def headline_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each headline on the news topic.

    Messages are ordered by timestamp, partition and offset, not by arrival. Use this to trace a
    row of the sentiment store, which keeps only the label, back to its source message.
    """
    return messages.get_latest_per_headline(
        Deployment(spark, data_dir).replay(NEWS_TOPIC)
    )


def quote_messages_decode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream OHLCV bars from the price topic into a typed table and quarantine malformed messages.

    Unlike the price table, which has only symbol and price, this includes the date and full bar.
    A field with the wrong JSON type becomes null without affecting the other fields.
    """
    columns = ("symbol", "trade_date", *BAR_COLUMNS)
    deployment = Deployment(spark, data_dir, work_dir)
    return _maintain_typed_table(
        deployment, PRICE_TOPIC, "typed_quotes", messages.decode_quotes, columns
    )


def news_messages_decode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream articles from the news topic into a typed table and quarantine malformed messages.

    The headline comes from ``headline``, falling back to ``title``. The publication time is null
    unless it is a full ISO 8601 timestamp with a time zone.
    """
    columns = ("headline", "source_name", "published_at", "url")
    deployment = Deployment(spark, data_dir, work_dir)
    return _maintain_typed_table(
        deployment, NEWS_TOPIC, "typed_articles", messages.decode_articles, columns
    )


def post_messages_decode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream posts from the Reddit topic into a typed table and quarantine malformed messages.

    The creation time is truncated to seconds and is null outside the years 1970 to 9999.
    """
    columns = ("subreddit", "title", "score", "url", "created_at")
    deployment = Deployment(spark, data_dir, work_dir)
    return _maintain_typed_table(
        deployment, POST_TOPIC, "typed_posts", messages.decode_posts, columns
    )


def topic_audit_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log every message on all three topics with its JSON type, tolerating corrupt messages.

    Valid JSON is stored verbatim. Anything else is logged as ``corrupt`` with its partition and
    offset, so the raw bytes can be looked up.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    stream = deployment.stream("audit_log")
    entries_df = messages.build_audit_entries(deployment.subscribe(stream, *TOPICS))
    audit_table = deployment.streamed_table("audit_log", entries_df.schema)
    await_termination(stream.start(entries_df, ingest.table_writer(audit_table)))
    return audit_table.read()


def topic_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive raw messages, partitioned by topic and date, and return a summary of the archive.

    The archive outlives topic retention. Messages are partitioned by the UTC date of their own
    timestamp, even if they arrive late. Runs are incremental and skip already archived messages.
    """
    deployment = Deployment(
        spark, data_dir, work_dir, replace(Settings.of(spark), start=None)
    )
    archive = TopicArchive(deployment.work / "archive")
    stream = deployment.stream("archive")
    await_termination(
        stream.start(
            deployment.subscribe(stream, *TOPICS, to_parse=False), archive.store
        )
    )
    return monitoring.summarize_archive(archive.read())


def topic_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the topics in the ``topics`` setting, reading expired messages from the archive.

    Uses the archive that ``topic_archive`` writes to ``work_dir``. Returns one row per message
    with its source (``archive``, ``topic`` or ``both``), its text if it is valid UTF-8, and the
    SHA-256 of its raw value.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    live_df = deployment.replay(*deployment.settings.topics, to_parse=False)
    history_df = TopicArchive(deployment.work / "archive").together_with(
        live_df, deployment.settings.topics
    )
    value = col("msg_value")
    return history_df.withColumns(
        {
            "message": strict_json.try_decode_utf8(value),
            "value_sha256": sha2(value, 256),
        }
    ).drop("msg_value")


def _maintain_typed_table(
    deployment: Deployment,
    topic: str,
    table_name: str,
    decode: Callable[[DataFrame], DataFrame],
    columns: tuple[str, ...],
) -> DataFrame:
    stream = deployment.stream(table_name)
    decoded_df = decode(deployment.subscribe(stream, topic))
    table = deployment.streamed_table(
        table_name, decoded_df.select(*MESSAGE_POSITION, *columns).schema
    )
    quarantine_table = deployment.streamed_table(
        f"{table_name}_quarantine", ingest.QUARANTINE_SCHEMA
    )
    await_termination(
        stream.start(decoded_df, ingest.typed_writer(table, quarantine_table))
    )
    return table.read()
