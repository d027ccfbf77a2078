"""Resolve a job's inputs, topics, tables and streaming checkpoint locations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewire.folders import Folder, FolderCleaner, create_scratch_folder
from tapewire.operators.grouping import union_all
from tapewire.operators.responses import REJECTS_SCHEMA
from tapewire.schemas import (
    LANDED_TABLE_SCHEMAS,
    MESSAGE_POSITION,
    TOPIC_MESSAGE_SCHEMA,
    POST_STORE,
    PRICE_TABLE,
    RAW_FEEDS,
    SENTIMENT_STORE,
)
from tapewire.sentiment.classifiers import (
    ClassifierLike,
    Classifier,
    LexiconClassifier,
    as_classifier,
)
from tapewire.sentiment.pretrained import load_pretrained_classifier
from tapewire.sentiment.store import PostStore, SentimentStore
from tapewire.settings import Settings
from tapewire.sinks.compaction import CompactingTable
from tapewire.sinks.database import Database, DatabaseTable
from tapewire.sinks.documents import DocumentStore, FolderDocumentStore
from tapewire.sinks.tables import AppendTable, VersionedTable
from tapewire.sources.consumed import ConsumedFiles
from tapewire.sources.landed import FETCHED_DATE, DateRange, LandingZone, get_table_path
from tapewire.sources.topics import (
    EARLIEST,
    FolderTopic,
    KafkaTopic,
    Topic,
    get_captured_topic,
)
from tapewire.streaming.runner import StreamRunner

PRICE_SCHEMA = "symbol STRING, price DOUBLE"
# Default time a long-running stream retains superseded files so in-flight readers can finish.
RUNNING_GRACE_SECONDS = 600


class Deployment:
    """A job's sources and sinks. Inputs come from read-only ``data_dir``; outputs go to ``work_dir``.

    Reusing a ``work_dir`` resumes the job from its last run. Without one, the job starts fresh in a
    new folder in the shared scratch space. Each instance represents one run and only cleans up
    files that it both wrote and superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir
        self.settings = settings or Settings.of(spark)

    @cached_property
    def reclaimer(self) -> FolderCleaner:
        grace_seconds = self.settings.reclaim_after_seconds
        is_long_running = bool(self.settings.every)
        return FolderCleaner(
            RUNNING_GRACE_SECONDS * is_long_running
            if grace_seconds is None
            else grace_seconds
        )

    @cached_property
    def work(self) -> Folder:
        return Folder(
            self.spark,
            self.work_dir or create_scratch_folder(self.spark).path,
            self.reclaimer,
        )

    def consumed_files(self) -> ConsumedFiles | None:
        """Return the archive that streams move processed files to, if one is configured."""
        path = self.settings.consumed_dir
        return ConsumedFiles(Folder(self.spark, path)) if path else None

    def landing(self, name: str) -> LandingZone:
        folder = Folder(self.spark, get_table_path(self.data_dir, name))
        return LandingZone(folder, LANDED_TABLE_SCHEMAS[name], self.consumed_files())

    def landed(self, name: str) -> DataFrame:
        """Read a landed table. Raw feeds are filtered to the configured date range."""
        if name in RAW_FEEDS and any(self._days()):
            return self.landing(name).read_days(self._days()).drop(FETCHED_DATE)
        return self.landing(name).read()

    def arriving(self, name: str, stream: StreamRunner) -> DataFrame:
        """Read a landed table as a streaming source."""
        if any(self._days()):
            raise ValueError(
                "A stream takes each file once, so the days it skipped would be lost for good. "
                "Use fetched_from and fetched_until with reports only."
            )
        return self.landing(name).stream(stream.progress, self.settings.files_per_batch)

    def replies(self, name: str, stream: StreamRunner | None = None) -> DataFrame:
        """Read landed provider responses for parsing, as a batch or as input to ``stream``."""
        responses_df = self.arriving(name, stream) if stream else self.landed(name)
        return self._spread(responses_df, "response_id")

    def input_topic(self, name: str) -> Topic:
        """Return a source topic, backed by Kafka or by messages captured in the data folder."""
        if self.settings.kafka_servers:
            return self._kafka_topic(name)
        files_per_batch = self.settings.files_per_batch
        consumed_files = self.consumed_files()
        return get_captured_topic(
            self.spark, self.data_dir, name, files_per_batch, consumed_files
        )

    def output_topic(self, name: str) -> Topic:
        """Return a topic this job publishes to, backed by Kafka or by the work folder."""
        if self.settings.kafka_servers:
            return self._kafka_topic(name)
        folder = self.work / "topics" / name
        folder.create()
        return FolderTopic(
            name, folder, self.settings.files_per_batch, self.consumed_files()
        )

    def replay(self, *topics: str, to_parse: bool = True) -> DataFrame:
        """Read all messages from the input topics as a batch."""
        return self._merged(topics, lambda topic: topic.read(), to_parse)

    def subscribe(
        self, stream: StreamRunner, *topics: str, to_parse: bool = True
    ) -> DataFrame:
        """Read the input topics as a single stream from the configured starting position."""
        start = EARLIEST if self.settings.start is None else self.settings.start
        return self._merged(
            topics, lambda topic: topic.stream(start, stream.progress), to_parse
        )

    def stream(self, name: str) -> StreamRunner:
        return StreamRunner(self.work / "progress" / name, self.settings.every)

    def message_stream(self, name: str) -> StreamRunner:
        """Return a runner for raw messages that dead-letters failed batches if configured to."""
        keep_failed = self.settings.keep_failed_batches
        dead_letters = (
            AppendTable(self.work / "dead_letters" / name, TOPIC_MESSAGE_SCHEMA)
            if keep_failed
            else None
        )
        return StreamRunner(
            self.work / "progress" / name, self.settings.every, dead_letters
        )

    def table_folder(self, name: str) -> Folder:
        return self.work / "tables" / name

    def table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        return AppendTable(self.table_folder(name), schema, partition_by)

    def streamed_table(self, name: str, schema: StructType | str) -> CompactingTable:
        """Return a table that compacts its small per-batch appends to keep the file count low."""
        return CompactingTable(self.table_folder(name), schema)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = VersionedTable(self.table_folder(name), df.schema, partition_by)
        table.replace(df)
        return table.read()

    def rejects(self, feed: str) -> CompactingTable:
        return self.streamed_table(f"{feed}_rejects", REJECTS_SCHEMA)

    def price_table(
        self, schema: str = PRICE_SCHEMA, name: str = PRICE_TABLE
    ) -> CompactingTable | DatabaseTable:
        """Return a price table backed by the configured database, falling back to Parquet."""
        if self.settings.database_url:
            return DatabaseTable(self.database(), name, schema)
        return self.streamed_table(name, schema)

    def database(self) -> Database:
        """Return the configured database, falling back to an embedded one."""
        settings = self.settings
        if not settings.database_url:
            return Database.embedded(self.work / "database")
        return Database(
            self.spark,
            settings.database_url,
            settings.database_user,
            settings.database_password,
            settings.database_connections,
            settings.database_class,
        )

    def sentiment_store(self, name: str = SENTIMENT_STORE) -> SentimentStore:
        return SentimentStore(self.table_folder(name))

    def seeded_sentiment_store(self) -> SentimentStore:
        """Return the sentiment store, seeded from the landed ``stored_sentiments`` table."""
        store = self.sentiment_store()
        store.seed(self.landed("stored_sentiments"))
        return store

    def post_store(self) -> PostStore:
        return PostStore(self.table_folder(POST_STORE))

    def document_store(self, override: DocumentStore | None = None) -> DocumentStore:
        """Return ``override`` if provided, otherwise a folder-backed document store."""
        return override or FolderDocumentStore(
            self.work / "documents" / SENTIMENT_STORE
        )

    def classifier(self, override: ClassifierLike | None = None) -> Classifier:
        """Use ``override``, else the configured pretrained model, else the landed lexicon."""
        if override is not None:
            return as_classifier(override)
        if self.settings.model_dir:
            return load_pretrained_classifier(
                Folder(self.spark, self.settings.model_dir)
            )
        return LexiconClassifier(self.landed("sentiment_terms"))

    def _days(self) -> DateRange:
        return DateRange(self.settings.fetched_from, self.settings.fetched_until)

    def _merged(
        self,
        topic_names: Sequence[str],
        read_topic: Callable[[Topic], DataFrame],
        to_parse: bool,
    ) -> DataFrame:
        messages_df = union_all(
            [read_topic(self.input_topic(name)) for name in topic_names]
        )
        return self._spread(messages_df, *MESSAGE_POSITION) if to_parse else messages_df

    def _spread(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Repartition by a unique key if ``parse_tasks`` is set.

        Each row group is read by a single task, so inputs with few files otherwise leave cores idle.
        """
        num_partitions = self.settings.parse_tasks
        return df.repartition(num_partitions, *key_cols) if num_partitions else df

    def _kafka_topic(self, name: str) -> KafkaTopic:
        settings = self.settings
        return KafkaTopic(
            name, self.spark, settings.kafka_servers, settings.messages_per_batch
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table using the session's settings, for jobs that need no other resources."""
    return Deployment(spark, data_dir).landed(name)
