"""Publish landed responses and listings to topics, and load the topics into stores.

The landed tables are read as streams, so a rerun in the same ``work_dir`` publishes only
the files that have landed since the previous run.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, map_keys, sort_array
from pyspark.sql.streaming import StreamingQuery

from tapewire.deployment import Deployment
from tapewire.functions import strict_json
from tapewire.operators import articles, messages, quotes
from tapewire.operators.grouping import union_all
from tapewire.operators.responses import rejected
from tapewire.schemas import (
    BAR_COLUMNS,
    NEWS_MESSAGE_SCHEMA,
    NEWS_TOPIC,
    POST_MESSAGE_SCHEMA,
    POST_STORE,
    POST_TOPIC,
    PRICE_TABLE,
    PRICE_TOPIC,
    QUOTE_MESSAGE_SCHEMA,
    SENTIMENT_STORE,
    TOPICS,
)
from tapewire.sentiment.classifiers import ClassifierLike
from tapewire.sinks.tables import new_load_id
from tapewire.sources import provider
from tapewire.streaming import ingest
from tapewire.streaming.polls import PostPublisher
from tapewire.streaming.runner import (
    BatchWriter,
    StreamRunner,
    run_concurrently,
    await_termination,
)

log = logging.getLogger(__name__)

_ARTICLE_COLUMNS = ("title", "source_name", "published_at", "url")


def quote_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the latest bar of each valid quote response, and return the topic's messages.

    A response is valid if its latest bar has four prices and an integer volume, as JSON strings or
    numbers. The message carries the requested symbol, not the one in the response. Invalid
    responses are written to the ``quote_rejects`` table with a rejection reason.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    await_termination(_publish_quotes(deployment))
    published = messages.decode_published_fields(
        deployment.output_topic(PRICE_TOPIC).read(), QUOTE_MESSAGE_SCHEMA
    )
    return published.select(
        messages.get_origin_header("response_id"), "symbol", "trade_date", *BAR_COLUMNS
    )


def news_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the first N articles of each valid news response, and return the topic's messages.

    A response is valid if each of those articles has title, date, URL and outlet name fields, even
    if null. One incomplete article sends the whole response to the ``news_rejects`` table, so
    consumers never see a partial list.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    await_termination(_publish_news(deployment))
    published = messages.decode_published_fields(
        deployment.output_topic(NEWS_TOPIC).read(), NEWS_MESSAGE_SCHEMA
    )
    origin_cols = messages.get_origin_header("response_id"), messages.get_origin_header(
        "article_number", "int"
    )
    return published.select(*origin_cols, *_ARTICLE_COLUMNS)


def post_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each poll's top posts in the configured communities, and return the topic's messages.

    Posts follow the forum's own ranking, regardless of scores or rank gaps. A post that stays hot
    is republished on every poll. Each listing is published once, when it closes, so it never
    exceeds the post limit even if its rows span several files. Listings close at the end of the
    run or, if the job runs continuously, ``poll_wait_seconds`` after their first row.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    _run(deployment, [start_post_publisher])
    published = messages.decode_published_fields(
        deployment.output_topic(POST_TOPIC).read(), POST_MESSAGE_SCHEMA
    )
    listing_id = messages.get_origin_header("listing_id")
    hot_rank = messages.get_origin_header("hot_rank")
    return published.select(
        listing_id, "subreddit", hot_rank, "title", "score", "url", "created_utc"
    )


def topic_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all three feeds concurrently, and count messages by topic and field names."""
    deployment = Deployment(spark, data_dir, work_dir)
    _run(deployment, [_publish_quotes, _publish_news, start_post_publisher])
    published = messages.decode_as_variant(
        union_all([deployment.output_topic(name).read() for name in TOPICS])
    )
    field_names = sort_array(map_keys(strict_json.members(col("document"))))
    return published.groupBy(
        "topic", array_join(field_names, ",").alias("field_names")
    ).agg(count("*").alias("message_count"), count("msg_key").alias("keyed_messages"))


def quotes_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream quotes from landed responses through the price topic into the price table.

    This runs both the producer and the consumer, so a field name mismatch between them shows up
    immediately as null prices.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    _run(deployment, [_publish_quotes], [_start_price_sink])
    return deployment.price_table().read()


def news_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream headlines from landed responses through the news topic into the sentiment store.

    The store starts empty and ends with one label per distinct published title.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    _run(deployment, [_publish_news], [_start_sentiment_sink])
    return deployment.sentiment_store().read()


def posts_end_to_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
) -> DataFrame:
    """Stream hot posts from landed listings through the forum topic into the post store.

    The store has one row per community and exact title, with its sentiment, the number of polls
    that published it and its highest score. If ``every`` is set, both streams run continuously,
    and each poll is published when its timeout expires, without waiting for another poll.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    _run(
        deployment,
        [start_post_publisher],
        [partial(start_post_labels, classifier=classifier)],
    )
    return deployment.post_store().read()


def feeds_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all three feeds into their topics and stores, and count the rows at each stage.

    The counts show where rows are dropped. ``landed`` and ``rejected`` count inputs, ``published``
    counts messages, and ``stored`` counts table rows. Empty stages are omitted.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    publishers = [_publish_quotes, _publish_news, start_post_publisher]
    _run(deployment, publishers, [_start_price_sink, _start_sentiment_sink])
    stages = {
        ("quotes", "landed"): deployment.landed("quote_responses"),
        ("quotes", "rejected"): deployment.rejects("quote").read(),
        ("quotes", "published"): deployment.output_topic(PRICE_TOPIC).read(),
        ("quotes", "stored"): deployment.price_table().read(),
        ("news", "landed"): deployment.landed("news_responses"),
        ("news", "rejected"): deployment.rejects("news").read(),
        ("news", "published"): deployment.output_topic(NEWS_TOPIC).read(),
        ("news", "stored"): deployment.sentiment_store().read(),
        ("posts", "landed"): deployment.landed("post_listings"),
        ("posts", "published"): deployment.output_topic(POST_TOPIC).read(),
    }
    tagged_dfs = [
        df.select(lit(feed).alias("feed"), lit(stage).alias("stage"))
        for (feed, stage), df in stages.items()
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("feed", "stage")
        .agg(count("*").alias("row_count"))
    )


def quote_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record the rejection reason for each invalid quote response, without publishing anything.

    The reasons are ``malformed`` (not a JSON object), ``missing_key`` (no series), ``empty_series``
    (no bars) and ``bad_field`` (empty symbol or invalid latest bar). A response without a series is
    kept in ``details``, since it usually contains the provider's error message.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return _record_rejects(deployment, "quote", quotes.judge_responses).drop(
        "feed", "bad_article"
    )


def news_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record the rejection reason for each invalid news response, without publishing anything.

    The reasons are ``malformed`` (not a JSON object), ``missing_key`` (no article list) and
    ``bad_field`` (invalid list, with ``bad_article`` identifying the first incomplete element).
    """
    deployment = Deployment(spark, data_dir, work_dir)
    validate = partial(
        articles.judge_responses, article_count=deployment.settings.article_count
    )
    return _record_rejects(deployment, "news", validate).drop("feed")


def news_records_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the news topic from the archive, and return each message with its decoded fields.

    Use this to seed a new topic or repair one that lost data. Duplicate archive records are
    published once, and a rerun publishes only the records missing from the topic.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    topic = deployment.output_topic(NEWS_TOPIC)
    existing_ids = topic.read().select(messages.get_origin_header("record_id"))
    missing = deployment.landed("news_records").join(
        existing_ids.dropna(), "record_id", "left_anti"
    )
    topic.publish(messages.encode_news_records(missing))
    payload = col("msg_value").cast("string").alias("payload")
    published = messages.decode_published_fields(topic.read(), NEWS_MESSAGE_SCHEMA)
    backfilled = published.select(
        messages.get_origin_header("record_id"), payload, *_ARTICLE_COLUMNS
    )
    return backfilled.where(col("record_id").isNotNull())


def provider_fetch_and_land(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fetch: provider.FetchFn | None = None,
) -> DataFrame:
    """Call the quote provider for every known symbol, and return the landed call records.

    All symbols share the ``calls_per_minute`` rate limit. A failed or throttled call is retried
    after at least a minute, up to ``call_attempts`` attempts if that is set. Without ``fetch``,
    the calls recorded in ``provider_replies`` are replayed on a simulated clock. Symbols with no
    successful response are written to the ``unanswered_symbols`` table.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    load_id = new_load_id()
    landing_table = deployment.table("quote_responses", provider.LANDED_CALLS_SCHEMA)
    symbols = provider.get_known_symbols(deployment.landed("quote_records"))
    rate_limit = provider.RateLimit(
        deployment.settings.calls_per_minute, attempts=deployment.settings.call_attempts
    )
    if fetch:
        provider.land_daily_series(symbols, fetch, rate_limit, landing_table, load_id)
    else:
        recordings = deployment.landed("provider_replies")
        provider.land_recorded_series(
            symbols, recordings, rate_limit, landing_table, load_id
        )

    calls = landing_table.read_load(load_id)
    if unanswered_count := deployment.save(
        "unanswered_symbols", provider.find_unanswered_symbols(calls)
    ).count():
        log.warning(
            "%d symbols got no answer; see the table unanswered_symbols.",
            unanswered_count,
        )
    return calls.select(
        "symbol", "attempt", "call_second", "status", "reply_id", "body", "error_text"
    )


def _publish_quotes(site: Deployment) -> StreamingQuery:
    write_batch = ingest.quote_publisher(
        site.output_topic(PRICE_TOPIC), site.rejects("quote")
    )
    runner = site.stream("publish_quotes")
    return runner.start(site.replies("quote_responses", runner), write_batch)


def _publish_news(site: Deployment) -> StreamingQuery:
    topic = site.output_topic(NEWS_TOPIC)
    rejects = site.rejects("news")
    write_batch = ingest.news_publisher(topic, rejects, site.settings.article_count)
    runner = site.stream("publish_news")
    return runner.start(site.replies("news_responses", runner), write_batch)


def _build_post_publisher(site: Deployment) -> PostPublisher:
    topic = site.output_topic(POST_TOPIC)
    folder = site.table_folder("leading_posts")
    return PostPublisher(
        topic, folder, site.settings.communities, site.settings.post_count
    )


def get_post_publisher_stream(site: Deployment) -> StreamRunner:
    """Return the post publisher's stream runner for the current trigger mode.

    Spark needs separate checkpoints for queries with and without timers. Both queries share the
    record of what has been published.
    """
    return site.stream(
        "publish_posts_when_due" if site.settings.every else "publish_posts"
    )


def start_post_publisher(site: Deployment) -> StreamingQuery:
    runner = get_post_publisher_stream(site)
    listings = site.arriving("post_listings", runner)
    return _build_post_publisher(site).start(
        listings, runner, site.settings.poll_wait_seconds
    )


def start_post_labels(
    site: Deployment, classifier: ClassifierLike | None = None
) -> StreamingQuery:
    write_batch = ingest.post_writer(site.post_store(), site.classifier(classifier))
    return _start_topic_sink(site, POST_TOPIC, POST_STORE, write_batch)


def _start_price_sink(site: Deployment) -> StreamingQuery:
    return _start_topic_sink(
        site, PRICE_TOPIC, PRICE_TABLE, ingest.price_writer(site.price_table())
    )


def _start_sentiment_sink(site: Deployment) -> StreamingQuery:
    write_batch = ingest.sentiment_writer(site.sentiment_store(), site.classifier())
    return _start_topic_sink(site, NEWS_TOPIC, SENTIMENT_STORE, write_batch)


def _start_topic_sink(
    site: Deployment, topic: str, name: str, write_batch: BatchWriter
) -> StreamingQuery:
    runner = site.message_stream(name)
    return runner.start(
        site.output_topic(topic).stream(progress=runner.progress), write_batch
    )


def _run(
    site: Deployment, *stages: list[Callable[[Deployment], StreamingQuery]]
) -> None:
    """Run all streams concurrently if ``every`` is set; otherwise run the stages sequentially."""
    if site.settings.every:
        stages = ([start_query for stage in stages for start_query in stage],)
    for stage in stages:
        run_concurrently(*(partial(start_query, site) for start_query in stage))
        if start_post_publisher in stage and not site.settings.every:
            _build_post_publisher(site).close_all()


def _record_rejects(
    site: Deployment, feed: str, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    runner = site.stream(f"{feed}_review")
    rejects = site.rejects(f"{feed}_review")
    validated = validate(site.replies(f"{feed}_responses", runner))
    await_termination(runner.start(rejected(validated), rejects.append))
    return rejects.read()
