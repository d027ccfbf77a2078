"""Test the JDBC table sink (using an embedded database) and the document store."""

import hashlib
from contextlib import contextmanager
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from tapewire.deployment import Deployment
from tapewire.folders import materialize
from tapewire.plans.stores import streams
from tapewire.schemas import TOPIC_MESSAGE_SCHEMA, NEWS_TOPIC
from tapewire.settings import Settings
from tapewire.sinks.database import Database, DatabaseTable
from tapewire.sinks.documents import (
    DocumentRejectedError,
    FolderDocumentStore,
    export_sentiments,
    try_export_sentiments,
)
from tapewire.streaming.ingest import document_writer
from tapewire.streaming.runner import PartialWriteError
from tests.builders import create_data_dir, make_df, message
from tests.compare import assert_rows_equal

PRICE_SCHEMA = "symbol STRING, price DOUBLE"
LABEL_SCHEMA = "headline STRING, sentiment STRING"
EDGE_CASE_PRICES = [
    ("a ", 187.42),
    ("a ", 187.42),
    ("", -1e300),
    ("é'😀", 0.0),
    (None, None),
]


@pytest.fixture
def database(folder) -> Database:
    return Database.embedded(folder)


def test_append_round_trips_rows_and_is_idempotent_per_load(spark, database):
    for load_id in ("load_1", "load_1", "load-1"):
        table = DatabaseTable(database, "prices", PRICE_SCHEMA)
        table.append(make_df(spark, PRICE_SCHEMA, EDGE_CASE_PRICES), load_id)
    assert_rows_equal(table.read(), EDGE_CASE_PRICES * 2)


def test_failed_write_raises_and_leaves_no_rows(spark, database):
    table = DatabaseTable(database, "prices", PRICE_SCHEMA)
    with database.transaction() as statement:
        statement.executeUpdate('ALTER TABLE prices ADD CHECK ("price" >= 0)')
    with pytest.raises(Exception, match="check constraint"):
        table.append(make_df(spark, PRICE_SCHEMA, EDGE_CASE_PRICES), "load")
    assert table.read().isEmpty()
    assert not table.has("load")


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    table = DatabaseTable(database, "prices", PRICE_SCHEMA)
    original_write = Database.write
    pending_retries = [True]

    def write_with_one_retry(self, df, name, mode):
        original_write(self, df, name, mode)
        if mode == "append" and pending_retries and pending_retries.pop():
            original_write(self, df.limit(2), name, mode)

    monkeypatch.setattr(Database, "write", write_with_one_retry)
    table.append(make_df(spark, PRICE_SCHEMA, EDGE_CASE_PRICES))
    assert not pending_retries
    assert_rows_equal(table.read(), EDGE_CASE_PRICES)


def test_price_stream_writes_to_configured_database(
    spark, tmp_path, database, configured
):
    # These are dummy credentials for this test.
    db_config = {
        "database_url": database.url,
        "database_user": "feeds",
        "database_password": "made-up",
    }
    configured({f"spark.tapewire.{name}": value for name, value in db_config.items()})
    quote = message(1, {"symbol": "A", "close": 2})
    data_dir = create_data_dir(tmp_path / "data", price_messages=[quote])
    streams.price_stream_store(spark, data_dir)
    authenticated_db = replace(database, user="feeds", password="made-up")
    assert_rows_equal(
        authenticated_db.read("stock_prices").select("symbol", "price"), [("A", 2.0)]
    )
    assert "made-up" not in repr(authenticated_db)


def test_loads_configured_jdbc_driver(spark, tmp_path, database):
    def create_price_table(driver_class: str):
        settings = Settings(database_url=database.url, database_class=driver_class)
        return Deployment(spark, str(tmp_path), settings=settings).price_table()

    assert (
        create_price_table("org.apache.derby.iapi.jdbc.AutoloadedDriver")
        .read()
        .isEmpty()
    )
    with pytest.raises(Py4JJavaError, match="no.such.Class"):
        create_price_table("no.such.Class")


def test_export_upserts_documents_by_id(spark, folder):
    store = FolderDocumentStore(folder)
    headlines = ["a/b", "", "é" * 3000]
    for label, batch in (("NEGATIVE", headlines), ("POSITIVE", headlines[:1])):
        labels_df = make_df(
            spark, LABEL_SCHEMA, [(headline, label) for headline in batch]
        )
        assert export_sentiments(
            labels_df, store.writer(), documents_per_call=2
        ) == len(batch)
    ids = [hashlib.sha256(headline.encode()).hexdigest() for headline in headlines]
    assert_rows_equal(
        store.read(), list(zip(ids, headlines, ["POSITIVE", "NEGATIVE", "NEGATIVE"]))
    )


def test_export_propagates_writer_errors(spark):
    @contextmanager
    def open_failing_writer():
        def put(documents):
            raise ConnectionError(f"refused {sorted(next(iter(documents.values())))}")

        yield put

    headlines_df = spark.range(3).select(col("id").cast("string").alias("headline"))
    with pytest.raises(PySparkException, match=r"refused \['headline', 'sentiment'\]"):
        export_sentiments(
            headlines_df.withColumn("sentiment", lit("POSITIVE")), open_failing_writer
        )


def test_identical_rows_are_read_into_balanced_partitions(spark, database):
    table = DatabaseTable(database, "prices", PRICE_SCHEMA)
    table.append(spark.range(4000).withColumns({"symbol": lit("A"), "price": lit(1.0)}))
    partition_sizes = [
        size for _, size in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 600


def test_large_load_commits_in_batches_and_resumes_after_failure(spark, database):
    table = DatabaseTable(database, "prices", PRICE_SCHEMA)
    table.rows_per_commit = 25
    prices_df = spark.range(100).select(
        lit("A").alias("symbol"), col("id").alias("price")
    )
    with database.transaction() as statement:
        statement.executeUpdate(
            'ALTER TABLE prices ADD CONSTRAINT few CHECK ("row_bucket" < 40000)'
        )
    with pytest.raises(Exception, match="check constraint"):
        table.append(prices_df, "load")
    assert 0 < table.read().count() < 100
    with database.transaction() as statement:
        statement.executeUpdate("ALTER TABLE prices DROP CONSTRAINT few")
    table.append(prices_df, "load")
    assert_rows_equal(table.read(), [("A", float(price)) for price in range(100)])


class LengthLimitedStore(FolderDocumentStore):
    def writer(self):
        open_writer = super().writer()

        @contextmanager
        def open_validating_writer():
            with open_writer() as put:

                def validate_and_put(documents):
                    if any(
                        len(document["headline"]) > 3 for document in documents.values()
                    ):
                        raise DocumentRejectedError("too long")
                    put(documents)

                yield validate_and_put

        return open_validating_writer


def test_only_messages_for_rejected_documents_are_dead_lettered_and_replayed(
    spark, tmp_path, folder
):
    titles = ["a", "b", "refused", "c", "refused"]
    messages = [
        message(n, {"title": title}, topic=NEWS_TOPIC) for n, title in enumerate(titles)
    ]
    dirs = create_data_dir(tmp_path / "data", news_messages=messages), folder.path
    deployment = Deployment(spark, *dirs, Settings(keep_failed_batches=True))
    store = deployment.document_store()
    stub_model = lambda texts: ["MINE"] * len(texts)
    result_df = streams.database_and_documents_run(
        spark, *dirs, stub_model, LengthLimitedStore(store.folder)
    )
    assert_rows_equal(
        result_df.select("headline", "sentiment"),
        [("a", "MINE"), ("b", "MINE"), ("c", "MINE")],
    )
    stream = deployment.message_stream(streams.SENTIMENT_DOCUMENTS)
    assert_rows_equal(stream.dead_letters.read().select("msg_offset"), [(2,), (4,)])
    assert_rows_equal(stream.outcomes().select("status"), [("failed",)])
    stream.replay_dead_letters(
        document_writer(store, deployment.classifier(stub_model))
    )
    counts_df = streams.market_streams_run(spark, *dirs, stub_model, store)
    assert_rows_equal(counts_df, [("stock_news_sentiment", "MINE", 4)])


@pytest.fixture
def write_short_headlines(spark, tmp_path, folder):
    classifier = Deployment(spark, create_data_dir(tmp_path / "data")).classifier()
    write_batch = document_writer(LengthLimitedStore(folder), classifier)

    def write_payloads(*payloads):
        messages = [message(1, payload, topic=NEWS_TOPIC) for payload in payloads]
        return write_batch(make_df(spark, TOPIC_MESSAGE_SCHEMA, messages), "load")

    return write_payloads


def test_rejected_documents_are_counted_without_rescanning(
    write_short_headlines, monkeypatch
):
    def materialize_and_fail_on_read(df):
        return materialize(df).where(assert_true(col("headline").isNull()).isNull())

    monkeypatch.setattr(
        "tapewire.sinks.documents.materialize", materialize_and_fail_on_read
    )
    titles = ["a", "a", "", "refused", "refused", "refused too", None]
    with pytest.raises(
        PartialWriteError, match="2 documents were refused: .*too long"
    ) as exc_info:
        write_short_headlines(*({"title": title} for title in titles))
    assert exc_info.value.written == (3, 1)


def test_batches_without_headlines_write_no_documents(write_short_headlines, folder):
    assert write_short_headlines() == (0, 0)
    # The last payload is synthetic and deliberately invalid UTF-8.
    assert write_short_headlines(None, None, {"title": 7}, b"\xff") == (0, 4)
    assert FolderDocumentStore(folder).read().isEmpty()


def test_batch_size_shrinks_on_frequent_rejections_then_recovers(spark, tmp_path):
    headlines = [str(i) for i in range(1280)]
    log_path = tmp_path / "call sizes"
    rejected_headlines = set(headlines[:640:3])

    @contextmanager
    def open_writer():
        with log_path.open("a") as log_file:

            def put(documents):
                print(len(documents), file=log_file)
                if any(
                    document["headline"] in rejected_headlines
                    for document in documents.values()
                ):
                    raise DocumentRejectedError("made up for this test")

            yield put

    labels_df = make_df(
        spark, LABEL_SCHEMA, [(headline, "POSITIVE") for headline in headlines]
    ).coalesce(1)
    rejected_df = try_export_sentiments(labels_df, open_writer, documents_per_call=32)
    error = "DocumentRefused('made up for this test')"
    assert_rows_equal(
        rejected_df, [(headline, error) for headline in rejected_headlines]
    )
    batch_sizes = [int(size) for size in log_path.read_text().split()]
    assert len(headlines) <= sum(batch_sizes) < 1.5 * len(headlines)
    assert max(batch_sizes) == batch_sizes[-1] == 32
