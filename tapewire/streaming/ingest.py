"""Batch writers that publish landed responses to topics and write topic messages to sinks.

Each function returns a ``BatchWriter``. Pass it to a stream to run on every micro-batch, or call
it directly with a DataFrame and a load ID.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tapewire.folders import cached
from tapewire.operators import articles, messages, quotes
from tapewire.operators.grouping import join_lookup_table, sum_by_condition
from tapewire.operators.responses import rejected, count_accepted_and_rejected
from tapewire.schemas import NEWS_MESSAGE_SCHEMA, QUOTE_MESSAGE_SCHEMA
from tapewire.sentiment.classifiers import Classifier, label_distinct
from tapewire.sentiment.store import PostStore, SentimentStore
from tapewire.sinks.database import DatabaseTable
from tapewire.sinks.documents import DocumentStore, try_export_sentiments
from tapewire.sinks.tables import AppendTable, SummaryTable
from tapewire.sources.topics import Topic
from tapewire.streaming.ledger import WriteResult
from tapewire.streaming.runner import BatchWriter, PartialWriteError

QUARANTINE_SCHEMA = (
    "topic STRING, msg_partition BIGINT, msg_offset BIGINT, msg_value BINARY"
)


def quote_publisher(topic: Topic, rejects: AppendTable) -> BatchWriter:
    """Return a writer that publishes the latest bar from each quote response.

    Rejected responses are recorded with a reason and counted as skipped.
    """

    def write(responses: DataFrame, load_id: str) -> WriteResult:
        with cached(quotes.judge_responses(responses)) as validation_results:
            rejects.append(rejected(validation_results), load_id)
            accepted = quotes.select_accepted_quotes(validation_results)
            topic.publish(
                messages.encode(accepted, QUOTE_MESSAGE_SCHEMA, ["response_id"]),
                load_id,
            )
            return WriteResult(*count_accepted_and_rejected(validation_results))

    return write


def news_publisher(
    topic: Topic, rejects: AppendTable, article_count: int = articles.MAX_ARTICLES
) -> BatchWriter:
    """Return a writer that publishes the first ``article_count`` articles of each news response.

    Rejected responses are recorded with a reason. Counts refer to responses, not articles:
    accepted responses count as stored and rejected ones as skipped.
    """

    def write(responses: DataFrame, load_id: str) -> WriteResult:
        with cached(
            articles.judge_responses(responses, article_count)
        ) as validation_results:
            rejects.append(rejected(validation_results), load_id)
            accepted = articles.explode_accepted_articles(validation_results)
            lineage_columns = ["response_id", "article_number"]
            topic.publish(
                messages.encode(accepted, NEWS_MESSAGE_SCHEMA, lineage_columns), load_id
            )
            return WriteResult(*count_accepted_and_rejected(validation_results))

    return write


def price_writer(table: AppendTable | DatabaseTable) -> BatchWriter:
    """Return a writer that appends one row per price message, projected to the table's schema."""
    append = table_writer(table)
    return lambda batch, load_id: append(messages.decode_prices(batch), load_id)


def table_writer(table: AppendTable | DatabaseTable) -> BatchWriter:
    """Return a writer that appends all rows and reports the table's row count for that load."""

    def write(batch: DataFrame, load_id: str) -> WriteResult:
        table.append(batch, load_id)
        stored_count = table.rows_in(load_id)
        # The count is unknown for a load committed before a crash. Loads are atomic, so fall back
        # to the input count.
        return WriteResult(batch.count() if stored_count is None else stored_count)

    return write


def summary_writer(table: SummaryTable, count_column: str) -> BatchWriter:
    """Return a writer that updates running totals and reports the load's ``count_column`` sum."""

    def write(batch: DataFrame, load_id: str) -> WriteResult:
        table.append(batch, load_id)
        return WriteResult(
            table.current().read_load(load_id).agg(F.sum(count_column)).first()[0] or 0
        )

    return write


def sentiment_writer(store: SentimentStore, classifier: Classifier) -> BatchWriter:
    """Return a writer that labels news headlines and upserts them."""

    def write(batch: DataFrame, load_id: str) -> WriteResult:
        headlines = messages.decode_headlines(batch)
        return WriteResult(
            *store.label_and_upsert(headlines, "msg_time", classifier, load_id)
        )

    return write


def post_writer(store: PostStore, classifier: Classifier) -> BatchWriter:
    """Return a writer that labels forum post titles and increments their counts."""

    def write(batch: DataFrame, load_id: str) -> WriteResult:
        return WriteResult(
            *store.label_and_add(messages.decode_posts(batch), classifier, load_id)
        )

    return write


def document_writer(store: DocumentStore, classifier: Classifier) -> BatchWriter:
    """Return a writer that labels news headlines and upserts them into an external document store.

    If the store rejects some documents, the rest are still written, and the writer raises
    ``PartialWriteError`` with only the messages for the rejected documents.
    """

    def write(batch: DataFrame, load_id: str) -> WriteResult:
        totals = Observation()
        with cached(
            messages.decode_headlines(batch).groupBy("headline").count()
        ) as headlines:
            labels = label_distinct(classifier, headlines.dropna(), "headline")
            failed_docs = try_export_sentiments(labels, store.writer(), totals=totals)
            valid_count, skipped_count = sum_by_condition(
                headlines, "count", col("headline").isNotNull()
            )
        failed_doc_count, failed_message_count, error = (
            totals.get[name] for name in ("documents", "messages", "error")
        )
        result = WriteResult(valid_count - failed_message_count, skipped_count)
        if failed_doc_count:
            failed_messages = join_lookup_table(
                messages.filter_valid_headlines(batch),
                failed_docs,
                ["headline"],
                "left_semi",
            )
            raise PartialWriteError(
                f"{failed_doc_count} documents were refused: {error}",
                failed_messages.select(*batch.columns),
                result,
            )
        return result

    return write


def typed_writer(table: AppendTable, quarantine: AppendTable) -> BatchWriter:
    """Return a writer that appends decoded messages to ``table`` and quarantines malformed ones."""
    write_table = table_writer(table)
    write_quarantine = table_writer(quarantine)

    def write(decoded: DataFrame, load_id: str) -> WriteResult:
        is_readable = col("readable")
        pruned = decoded.withColumn("msg_value", when(~is_readable, col("msg_value")))
        with cached(pruned):
            quarantined_count = write_quarantine(
                pruned.where(~is_readable), load_id
            ).stored
            return WriteResult(
                write_table(pruned.where(is_readable), load_id).stored,
                quarantined_count,
            )

    return write
