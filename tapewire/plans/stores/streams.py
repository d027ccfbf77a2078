"""Stream the price and news topics into their stores. Reruns process only new messages."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tapewire.deployment import PRICE_SCHEMA, Deployment
from tapewire.operators.grouping import union_all
from tapewire.schemas import NEWS_TOPIC, PRICE_TABLE, PRICE_TOPIC, SENTIMENT_STORE
from tapewire.sentiment.classifiers import ClassifierLike
from tapewire.sentiment.store import SentimentStore
from tapewire.settings import Settings
from tapewire.sinks.database import DatabaseTable
from tapewire.sinks.documents import DocumentStore
from tapewire.sinks.retention import RetainedPrices
from tapewire.sinks.tables import AppendTable
from tapewire.sources.topics import StartPosition
from tapewire.streaming import ingest
from tapewire.streaming.runner import run_concurrently, await_termination

TRACED_PRICE_SCHEMA = (
    f"msg_partition BIGINT, msg_offset BIGINT, msg_time TIMESTAMP, {PRICE_SCHEMA}"
)
SUBSCRIBED_AT = datetime(2024, 5, 1, 21, 30, tzinfo=timezone.utc)
PRICE_RETENTION_START = datetime(2024, 6, 1, tzinfo=timezone.utc)
EMBEDDED_PRICES = "embedded_prices"
SENTIMENT_DOCUMENTS = "sentiment_documents"


def start_price_stream(
    site: Deployment,
    table: AppendTable | DatabaseTable | RetainedPrices,
    name: str = PRICE_TABLE,
    upkeep: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start streaming the price topic into ``table``. Each table needs a unique stream ``name``."""
    runner = site.message_stream(name)
    messages_df = site.subscribe(runner, PRICE_TOPIC)
    return runner.start(messages_df, ingest.price_writer(table), upkeep=upkeep)


def start_sentiment_stream(
    site: Deployment,
    store: SentimentStore,
    classifier: ClassifierLike | None = None,
    name: str = SENTIMENT_STORE,
) -> StreamingQuery:
    runner = site.message_stream(name)
    write_batch = ingest.sentiment_writer(store, site.classifier(classifier))
    return runner.start(site.subscribe(runner, NEWS_TOPIC), write_batch)


def start_document_stream(
    site: Deployment, store: DocumentStore, classifier: ClassifierLike | None = None
) -> StreamingQuery:
    runner = site.message_stream(SENTIMENT_DOCUMENTS)
    write_batch = ingest.document_writer(store, site.classifier(classifier))
    return runner.start(site.subscribe(runner, NEWS_TOPIC), write_batch)


def price_stream_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the symbol and price of every price message to the price table.

    The price comes from the ``price`` field, falling back to ``close``. Malformed messages produce
    a row of nulls and duplicates are kept, so row counts can be reconciled with the topic. Small
    batches are compacted as they accumulate, which keeps the file count low on long runs.
    """
    site = Deployment(spark, data_dir, work_dir)
    table = site.price_table()
    await_termination(start_price_stream(site, table))
    return table.read()


def price_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append every price message with its partition, offset and timestamp for ordering."""
    return _store_traced_prices(Deployment(spark, data_dir, work_dir), "traced_prices")


def price_stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: StartPosition | None = None,
) -> DataFrame:
    """Store price messages starting from the offsets that were latest at ``start``.

    The start resolves to an offset in each partition and is not a timestamp filter: messages past
    that offset are consumed even if their timestamps are older. ``start`` defaults to the ``start``
    setting, then to ``SUBSCRIBED_AT``.
    """
    settings = Settings.of(spark)
    start = next(
        candidate
        for candidate in (start, settings.start, SUBSCRIBED_AT)
        if candidate is not None
    )
    site = Deployment(spark, data_dir, work_dir, replace(settings, start=start))
    return _store_traced_prices(site, "prices_since_start")


def jdbc_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the price topic into a relational table, writing each batch exactly once."""
    site = Deployment(spark, data_dir, work_dir)
    table, name = get_database_price_table(site)
    await_termination(start_price_stream(site, table, name))
    return table.read()


def retained_prices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store new price messages, then roll up expired rows into one summary per symbol and UTC day.

    This keeps a continuously fed price table small. The retention cutoff is ``keep_price_days``
    full days ago if set, otherwise ``keep_prices_from``, otherwise ``PRICE_RETENTION_START``.
    A continuous job rolls up after every batch. Returns the summaries as tier ``daily`` and the
    remaining rows as tier ``raw``; their message counts sum to the total number of messages.
    """
    site = Deployment(spark, data_dir, work_dir)
    name = "retained_prices"
    table = RetainedPrices(site.table_folder(name))

    def roll_up_if_continuous() -> None:
        if site.settings.every:
            table.fold(_get_price_retention_cutoff(site.settings), compact=False)

    await_termination(start_price_stream(site, table, name, roll_up_if_continuous))
    table.fold(_get_price_retention_cutoff(site.settings))
    site.reclaimer.sweep(wait=not site.settings.every)
    return table.read()


def sentiment_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
) -> DataFrame:
    """Label every streamed headline and upsert it into a copy of the landed store.

    The upsert key is the exact headline, so the same headline from several outlets yields one row.
    Stored headlines that do not appear in the stream keep their labels.
    """
    site = Deployment(spark, data_dir, work_dir)
    store = site.seeded_sentiment_store()
    await_termination(start_sentiment_stream(site, store, classifier))
    return store.read()


def sentiment_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
) -> DataFrame:
    """Build a sentiment store from the news topic alone, with each headline's latest timestamp."""
    site = Deployment(spark, data_dir, work_dir)
    store = site.sentiment_store()
    await_termination(start_sentiment_stream(site, store, classifier))
    return store.table.read()


def sentiment_document_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Upsert one document per streamed headline into a document store and return its contents.

    Document IDs are derived from the headline, so retrying a batch after a crash is idempotent.
    With the ``keep_failed_batches`` setting, messages whose documents the store rejects are
    dead-lettered for the ``replay`` command, and the stream continues.
    """
    site = Deployment(spark, data_dir, work_dir)
    store = site.document_store(store)
    await_termination(start_document_stream(site, store, classifier))
    return store.read()


def market_streams_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Run the price and sentiment streams concurrently and return row counts for both stores.

    Labels are written to the document store if one is given. Each stream has its own checkpoint.
    If either fails, the other is stopped and the error is raised, so neither keeps running alone.
    """
    site = Deployment(spark, data_dir, work_dir)
    start_label_stream = start_document_stream if store else start_sentiment_stream
    table, store = site.price_table(), store or site.seeded_sentiment_store()
    run_concurrently(
        lambda: start_price_stream(site, table),
        lambda: start_label_stream(site, store, classifier),
    )

    def count_by_column(df: DataFrame, name: str, column: str) -> DataFrame:
        group_columns = lit(name).alias("store_name"), col(column).alias("item")
        return df.groupBy(*group_columns).agg(count("*").alias("row_count"))

    price_counts_df = count_by_column(table.read(), PRICE_TABLE, "symbol")
    return price_counts_df.unionByName(
        count_by_column(store.read(), SENTIMENT_STORE, "sentiment")
    )


def database_and_documents_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Stream prices into the database and labels into a document store, and return their union.

    External stores fail independently, so a failed write stops neither stream: it is logged with
    its batch, and its messages are dead-lettered for the ``replay`` command. Each row has values in
    the columns of the store identified by ``store_name``, and nulls in the other store's columns.
    """
    settings = replace(Settings.of(spark), keep_failed_batches=True)
    site = Deployment(spark, data_dir, work_dir, settings)
    (table, name), store = get_database_price_table(site), site.document_store(store)
    run_concurrently(
        lambda: start_price_stream(site, table, name),
        lambda: start_document_stream(site, store, classifier),
    )
    dfs_by_store = {PRICE_TABLE: table.read(), SENTIMENT_STORE: store.read()}
    return union_all(
        [
            df.select(lit(name).alias("store_name"), "*")
            for name, df in dfs_by_store.items()
        ]
    )


def get_database_price_table(site: Deployment) -> tuple[DatabaseTable, str]:
    """Return the relational price table and the name of the stream that writes to it."""
    # With a configured database this is the main price table, so it shares that checkpoint.
    name = PRICE_TABLE if site.settings.database_url else EMBEDDED_PRICES
    return DatabaseTable(site.database(), PRICE_TABLE, PRICE_SCHEMA), name


def _get_price_retention_cutoff(settings: Settings) -> datetime:
    if settings.keep_price_days is None:
        return settings.keep_prices_from or PRICE_RETENTION_START
    midnight = datetime.combine(datetime.now(timezone.utc), time.min, timezone.utc)
    return midnight - timedelta(days=settings.keep_price_days)


def _store_traced_prices(site: Deployment, name: str) -> DataFrame:
    table = site.price_table(TRACED_PRICE_SCHEMA, name)
    await_termination(start_price_stream(site, table, name))
    return table.read()
