import json
import math
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, lit

from tapewire.plans.ingest import previews, publish
from tapewire.schemas import TOPIC_MESSAGE_SCHEMA, NEWS_TOPIC, POST_TOPIC, PRICE_TOPIC
from tapewire.sinks.archive import TopicArchive
from tapewire.sinks.tables import AppendTable
from tapewire.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    to_kafka,
)
from tapewire.streaming.runner import StreamRunner, await_termination
from tests.builders import (
    START,
    at,
    bar,
    create_data_dir,
    make_df,
    land,
    message,
    to_naive_datetime,
    make_quote_body,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.faults import delete_last_commit

OUTGOING_SCHEMA = "msg_value BINARY, msg_headers MAP<STRING, STRING>"
EDGE_CASE_TEXTS = ['say "hi"\\', "line\nbreak \x00", "😀 é é", "", None, "x" * 50_000]


def read_published_messages(topic: str, work_dir, spark) -> list[dict]:
    published_df = spark.read.parquet(f"{work_dir}/topics/{topic}")
    rows = published_df.select("msg_key", "msg_value").collect()
    assert all(key is None for key, _ in rows)
    return [json.loads(value) for _, value in rows]


def test_archived_records_round_trip_through_topic_with_text_unchanged(spark, tmp_path):
    published_at = at(hours=26.5, microseconds=999_999)
    records = [
        (n, text, text, published_at, text, START)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [records[0], (99, None, None, None, None, START)]
    result = publish.news_records_publish(
        spark, create_data_dir(tmp_path, news_records=records)
    )

    expected = {
        n: [text, text, "2024-03-10T02:30:00Z", text]
        for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    expected[99] = [None] * 4
    rows = result.collect()
    assert sorted(row.record_id for row in rows) == sorted(expected)
    for record_id, payload, *fields in rows:
        assert fields == expected[record_id]
        assert json.loads(payload) == dict(
            zip(["title", "source", "published_at", "url"], fields)
        )


def test_encoded_quotes_preserve_exact_archived_values(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    archived = spark.read.parquet(f"{data_dir}/quote_records.parquet").collect()
    encoded = previews.message_encode(spark, data_dir).collect()
    assert len(encoded) == len(archived)
    payloads = {record_id: json.loads(payload) for record_id, payload in encoded}
    for record in archived:
        prices = {
            name: record[f"{name}_price"] for name in ("open", "high", "low", "close")
        }
        assert payloads[record.record_id] == {
            "symbol": record.symbol,
            "date": record.trade_date and str(record.trade_date),
            **{
                n: p if p is not None and math.isfinite(p) else None
                for n, p in prices.items()
            },
            "volume": record.volume,
        }


def test_payloads_contain_exactly_the_expected_fields_with_explicit_nulls(
    spark, tmp_path
):
    listing = (1, "stocks", 1, None, None, None, float("inf"), START)
    data_dir = create_data_dir(tmp_path / "data", post_listings=[listing])
    publish.post_ingest(spark, data_dir, str(tmp_path / "work"))
    null_fields = dict.fromkeys(["title", "score", "url", "created_utc"])
    assert read_published_messages(POST_TOPIC, tmp_path / "work", spark) == [
        {"subreddit": "stocks", **null_fields}
    ]


def test_incremental_ingest_publishes_only_new_responses(spark, tmp_path):
    def make_response(response_id: int, close: str) -> tuple:
        return response_id, "A", START, make_quote_body({"2024-03-08": bar(close)})

    data_path = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    data_dir = create_data_dir(
        data_path, quote_responses=[make_response(1, "1.5"), make_response(2, "n/a")]
    )
    publish.quotes_end_to_end(spark, data_dir, work_dir)
    land(data_path, "quote_responses", [make_response(3, "187.42")])
    assert_rows_equal(
        publish.quotes_end_to_end(spark, data_dir, work_dir),
        [("A", 1.5), ("A", 187.42)],
    )
    rejects_df = spark.read.parquet(f"{work_dir}/tables/quote_rejects").select(
        "response_id", "reason"
    )
    assert_rows_equal(rejects_df, [(2, "bad_field")])


def test_rows_arriving_after_listing_is_published_go_to_late_table(spark, tmp_path):
    data_path = tmp_path / "data"
    work_dir = tmp_path / "work"
    data_dir = create_data_dir(data_path)

    def land_and_ingest(*listing_ranks: tuple[int, int]) -> list[tuple]:
        rows = [
            (listing_id, "stocks", rank, "t", 0, "u", 0.0, START)
            for listing_id, rank in listing_ranks
        ]
        land(data_path, "post_listings", rows)
        published_df = publish.post_ingest(spark, data_dir, str(work_dir))
        return to_sorted_rows(published_df.select("listing_id", "hot_rank"))

    on_time = [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 9)]
    assert land_and_ingest(*on_time, (1, 7)) == on_time
    delete_last_commit(work_dir)
    assert land_and_ingest((1, 8), (1, 3), (2, 9)) == on_time
    assert land_and_ingest() == on_time
    assert land_and_ingest((1, 1), (2, 8), (3, 7)) == [*on_time, (3, 7)]
    late_df = spark.read.parquet(f"{work_dir}/tables/leading_posts/late").select(
        "listing_id", "hot_rank"
    )
    assert_rows_equal(late_df, [(1, 1), (1, 8), (2, 8)])


def test_offsets_are_unique_per_partition_and_increase_across_loads(spark, folder):
    topic = FolderTopic(NEWS_TOPIC, folder)
    for load_id in ("a", "b", "b"):
        topic.publish(
            make_df(spark, OUTGOING_SCHEMA, [(load_id.encode(),)] * 20).repartition(3),
            load_id,
        )
    rows = to_sorted_rows(
        topic.read().select("msg_value", "msg_partition", "msg_offset")
    )
    assert len(rows) == len({row[1:] for row in rows}) == 40
    offsets = {
        load_id: [row[2] for row in rows if row[0] == load_id]
        for load_id in (b"a", b"b")
    }
    assert max(offsets[b"a"]) < min(offsets[b"b"])


def test_failed_publish_raises_and_commits_no_messages(spark, folder):
    topic = FolderTopic(NEWS_TOPIC, folder)
    failing_df = spark.range(0, 100, 1, 4).where(assert_true(col("id") != 99).isNull())
    outgoing_df = failing_df.select(
        lit(b"x").alias("msg_value"), lit(None).alias("msg_headers")
    )
    with pytest.raises(PySparkException):
        topic.publish(outgoing_df)
    assert topic.read().isEmpty()


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (EARLIEST, [1, 2, 3, 4, 5, 6]),
        (LATEST, [5, 6]),
        ({0: 3, 1: 9}, [3, 5, 6]),
        (at(hours=2), [2, 3, 5, 6]),
    ],
)
def test_subscription_respects_starting_offsets_across_restarts(
    spark, folder, start, expected
):
    topic = FolderTopic(PRICE_TOPIC, folder / "topic")
    sink = AppendTable(folder / "taken", "msg_offset BIGINT")
    runner = StreamRunner(folder / "progress")
    initial_messages = [
        message(1, b"", at(hours=1)),
        message(2, b"", at(hours=2)),
        message(3, b"", at(hours=0)),
        message(4, b"", at(hours=1), partition=1),
    ]
    downtime_messages = [
        message(5, b"", at(hours=0)),
        message(6, b"", at(hours=0), partition=2),
    ]
    for messages in (initial_messages, downtime_messages):
        topic.mirror(make_df(spark, TOPIC_MESSAGE_SCHEMA, messages))
        await_termination(
            runner.start(topic.stream(start, runner.progress), sink.append)
        )
    assert_rows_equal(sink.read(), [(offset,) for offset in expected])


def test_kafka_options(spark):
    topic = KafkaTopic(PRICE_TOPIC, spark, "broker:9092", messages_per_batch=500)
    assert topic.options(LATEST) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": PRICE_TOPIC,
        "includeHeaders": "true",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
        "startingOffsets": "latest",
    }
    assert json.loads(topic.options({0: 17})["startingOffsets"]) == {
        PRICE_TOPIC: {"0": 17}
    }
    assert (
        topic.options(START + timedelta(milliseconds=5))["startingTimestamp"]
        == "1709942400005"
    )


def test_kafka_column_mapping_round_trips(spark):
    outgoing_df = to_kafka(
        make_df(spark, OUTGOING_SCHEMA, [(b"{}", {"response_id": "7"})]), PRICE_TOPIC
    )
    assert outgoing_df.dtypes[1:] == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    broker_columns = {
        "key": lit(None).cast("binary"),
        "partition": lit(2),
        "offset": lit(2**40),
        "timestamp": lit(START),
        "timestampType": lit(0),
        "headers": concat("headers", "headers"),
    }
    consumed_df = from_kafka(outgoing_df.withColumns(broker_columns))
    assert consumed_df.dtypes == make_df(spark, TOPIC_MESSAGE_SCHEMA, []).dtypes
    headers = [("response_id", "7")]
    assert_rows_equal(
        consumed_df,
        [(PRICE_TOPIC, 2, 2**40, to_naive_datetime(START), 0, None, b"{}", headers)],
    )


def test_rearchiving_replaces_affected_date_partitions_and_keeps_others(spark, folder):
    # The first value is deliberately not UTF-8.
    expired = message(1, b"\xff", at(hours=-1))
    retained = message(2, None, at(hours=1))
    other_topic = message(1, b"", topic=NEWS_TOPIC)
    late = message(3, b"late", at(hours=0))
    archive = TopicArchive(folder)
    for messages in (
        [expired, retained, other_topic],
        [retained, late],
        [retained, late],
    ):
        archive.store(make_df(spark, TOPIC_MESSAGE_SCHEMA, messages))
    expected = to_sorted_rows(
        make_df(spark, TOPIC_MESSAGE_SCHEMA, [expired, retained, other_topic, late])
    )
    assert_rows_equal(archive.read().drop("msg_date"), expected)


def test_archive_partition_discovery_starts_no_spark_job_by_default(
    spark, folder, configured
):
    threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    archive = TopicArchive(folder)
    spark_context = spark.sparkContext
    archive.store(
        make_df(
            spark,
            TOPIC_MESSAGE_SCHEMA,
            [message(n, b"x", at(days=n)) for n in range(40)],
        )
    )

    def count_discovery_jobs(job_group: str) -> int:
        spark_context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            archive_df = archive.read()
        finally:
            spark_context.setLocalProperty("spark.jobGroup.id", None)
        assert archive_df.count() == 40
        spark_context._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark_context.statusTracker().getJobIdsForGroup(job_group))

    assert count_discovery_jobs("archive by default") == 0
    assert spark.conf.get(threshold_key, None) is None
    configured({threshold_key: "8"})
    assert count_discovery_jobs("archive with a threshold") == 1
    assert spark.conf.get(threshold_key) == "8"


def test_archiving_lists_only_date_partitions_in_batch(spark, folder):
    old = message(1, b"", at(days=-1))
    retained = message(2, b"x")
    new = message(3, b"y")
    archive = TopicArchive(folder)
    archive.store(make_df(spark, TOPIC_MESSAGE_SCHEMA, [old, retained]), "first")
    # Partition discovery fails if Spark lists this conflicting partition directory.
    (old_partition,) = folder.matching("*/*/*/msg_date=2024-03-08")
    (folder / old_partition / "stray=1").write_file(
        "part.parquet", b"made up for this test"
    )
    archive.store(make_df(spark, TOPIC_MESSAGE_SCHEMA, [retained, new]))
    assert_rows_equal(archive.read([START.date()]).select("msg_offset"), [(2,), (3,)])


def test_archiving_handles_duplicates_nulls_and_empty_batches(spark, folder):
    pre_epoch = message(1, None, at(days=-20_000))
    null_timestamp = message(2, b"", None)
    null_topic = message(3, b"x", topic=None)
    special_char_topic = message(3, b"x", topic="a/b*{c}")
    batch = [pre_epoch, null_timestamp, null_topic, special_char_topic]
    archive = TopicArchive(folder)
    for messages in ([], batch * 2, [], batch):
        archive.store(make_df(spark, TOPIC_MESSAGE_SCHEMA, messages))
    # Messages with a null topic or timestamp are not deduplicated across batches.
    expected = to_sorted_rows(
        make_df(spark, TOPIC_MESSAGE_SCHEMA, [*batch, null_timestamp, null_topic])
    )
    assert_rows_equal(archive.read().drop("msg_date"), expected)
