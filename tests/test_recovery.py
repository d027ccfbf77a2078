"""Tests for stream restarts, failed batch recovery and termination."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapewire.deployment import Deployment
from tapewire.plans.ingest import publish
from tapewire.plans.stores import streams
from tapewire.plans.topics import replays
from tapewire.schemas import NEWS_TOPIC, PRICE_TABLE, PRICE_TOPIC, SENTIMENT_STORE
from tapewire.settings import Settings
from tapewire.streaming import ingest
from tapewire.streaming.runner import run_concurrently, await_termination
from tests.builders import (
    make_article,
    at,
    bar,
    create_data_dir,
    land,
    message,
    to_naive_datetime,
    news_body,
    make_quote_body,
)
from tests.compare import assert_rows_equal, wait_until
from tests.faults import failing, delete_last_commit


def price(offset: int) -> tuple:
    return message(offset, {"symbol": "A", "price": offset})


def news(offset: int, title: str, hours: int) -> tuple:
    return message(offset, {"title": title}, at(hours=hours), topic=NEWS_TOPIC)


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    settings = Settings(keep_failed_batches=True)
    return Deployment(
        spark, create_data_dir(tmp_path / "data"), str(tmp_path / "work"), settings
    )


def run(site: Deployment, stream_name: str, topic: str, write_batch) -> None:
    stream = site.message_stream(stream_name)
    await_termination(stream.start(site.subscribe(stream, topic), write_batch))


def test_messages_are_stored_exactly_once_across_restarts_and_crashes(spark, site):
    for offset in (1, 2):
        land(Path(site.data_dir), "price_messages", [price(offset)])
        streams.price_stream_store(spark, site.data_dir, site.work_dir)
        delete_last_commit(Path(site.work_dir))
    stored_df = streams.price_stream_store(spark, site.data_dir, site.work_dir)
    assert_rows_equal(stored_df, [("A", 1.0), ("A", 2.0)])
    attempts = site.stream(PRICE_TABLE).outcomes().select("batch_id", "status")
    assert_rows_equal(attempts, [(0, "saved"), (1, "saved")] * 2)


def test_failed_batch_terminates_stream_and_is_retried_on_restart(spark, site):
    land(Path(site.data_dir), "price_messages", [price(1)])
    stream = site.stream(PRICE_TABLE)
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_termination(stream.start(site.subscribe(stream, PRICE_TOPIC), failing))
    assert_rows_equal(
        streams.price_stream_store(spark, site.data_dir, site.work_dir), [("A", 1.0)]
    )
    assert_rows_equal(
        stream.outcomes().select("batch_id", "status", "error"),
        [(0, "failed", "OSError: disk full"), (0, "saved", None)],
    )


def test_dead_letter_batch_is_stored_only_by_replay(site):
    table = site.price_table()
    stream = site.message_stream(PRICE_TABLE)
    land(Path(site.data_dir), "price_messages", [price(1), message(2, b"\xff")])
    run(site, PRICE_TABLE, PRICE_TOPIC, failing)
    delete_last_commit(Path(site.work_dir))
    land(Path(site.data_dir), "price_messages", [price(3)])
    run(site, PRICE_TABLE, PRICE_TOPIC, ingest.price_writer(table))
    assert_rows_equal(table.read(), [("A", 3.0)])
    assert_rows_equal(
        stream.dead_letters.read().select("msg_value"), [price(1)[-1:], (b"\xff",)]
    )

    for _ in range(2):
        stream.replay_dead_letters(ingest.price_writer(table))
    assert_rows_equal(table.read(), [("A", 1.0), (None, None), ("A", 3.0)])


def test_replay_does_not_overwrite_newer_label(site):
    store = site.sentiment_store()
    write_batch = ingest.sentiment_writer(store, site.classifier())
    land(
        Path(site.data_dir),
        "news_messages",
        [news(1, "loss", 1), news(2, "only here", 1)],
    )
    run(site, SENTIMENT_STORE, NEWS_TOPIC, failing)
    land(Path(site.data_dir), "news_messages", [news(3, "loss", 2)])
    run(site, SENTIMENT_STORE, NEWS_TOPIC, write_batch)
    site.message_stream(SENTIMENT_STORE).replay_dead_letters(write_batch)
    assert_rows_equal(
        store.table.read(),
        [
            ("loss", "NEGATIVE", to_naive_datetime(at(hours=2))),
            ("only here", "POSITIVE", to_naive_datetime(at(hours=1))),
        ],
    )


def test_stream_failure_stops_concurrent_stream(spark, site):
    land(Path(site.data_dir), "price_messages", [price(1)])
    live_site = Deployment(
        spark, site.data_dir, site.work_dir, Settings(every="1 second")
    )

    def start_failing_stream():
        stream = live_site.stream("broken")
        return stream.start(live_site.subscribe(stream, PRICE_TOPIC), failing)

    with pytest.raises(StreamingQueryException, match="disk full"):
        run_concurrently(
            lambda: streams.start_price_stream(live_site, site.price_table()),
            start_failing_stream,
        )
    assert not spark.streams.active


def test_running_pipeline_processes_responses_that_arrive_after_startup(
    spark, site, configured
):
    configured({"spark.tapewire.every": "0 seconds"})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            publish.feeds_end_to_end, spark, site.data_dir, site.work_dir
        )
        try:
            while len(spark.streams.active) < 5 and not future.done():
                time.sleep(0.1)
            quote = 1, "A", at(), make_quote_body({"2024-03-08": bar("1.5")})
            land(Path(site.data_dir), "quote_responses", [quote])
            land(
                Path(site.data_dir),
                "news_responses",
                [(1, at(), news_body([make_article("loss")]))],
            )
            stores = site.price_table(), site.sentiment_store()
            wait_until(lambda: not any(store.read().isEmpty() for store in stores))
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert_rows_equal(site.price_table().read(), [("A", 1.5)])
    assert_rows_equal(site.sentiment_store().read(), [("loss", "NEGATIVE")])


def test_jobs_sharing_work_dir_use_separate_checkpoints(spark, site):
    dirs = site.data_dir, site.work_dir
    land(Path(site.data_dir), "price_messages", [price(7)])
    quote = 1, "B", at(), make_quote_body({"2024-03-08": bar()})
    land(Path(site.data_dir), "quote_responses", [quote])
    assert_rows_equal(streams.price_stream_store(spark, *dirs), [("A", 7.0)])
    assert_rows_equal(streams.jdbc_append(spark, *dirs), [("A", 7.0)])
    assert_rows_equal(streams.price_stream(spark, *dirs).select("msg_offset"), [(7,)])
    assert_rows_equal(streams.price_stream_from_latest(spark, *dirs, start={0: 8}), [])
    for job in (publish.quotes_end_to_end, streams.price_stream_store):
        assert_rows_equal(job(spark, *dirs), [("A", 7.0), ("B", 10.5)])


def test_malformed_messages_are_quarantined_with_raw_bytes(spark, site):
    # Synthetic values, deliberately corrupted for this test.
    malformed = [message(2, b'{"symbol": "\xff"}'), message(3, None), message(4, b"[]")]
    land(Path(site.data_dir), "price_messages", [price(1), *malformed])
    typed_df = replays.quote_messages_decode(spark, site.data_dir, site.work_dir)
    assert_rows_equal(typed_df.select("msg_offset", "close_price"), [(1, 1.0)])
    quarantine = site.table("typed_quotes_quarantine", ingest.QUARANTINE_SCHEMA)
    assert_rows_equal(quarantine.read(), [(*row[:3], row[-1]) for row in malformed])
