"""Tests for batch ledger row-count reconciliation and avoiding redundant work in streams."""

import json
import os
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, replace
from pathlib import Path

import pytest

from tapewire import cli
from tapewire.deployment import Deployment
from tapewire.plans.ingest import publish
from tapewire.plans.live import tables as live
from tapewire.plans.stores import streams
from tapewire.plans.topics.replays import topic_archive
from tapewire.schemas import NEWS_TOPIC, PRICE_TABLE, PRICE_TOPIC, SENTIMENT_STORE
from tapewire.sentiment.classifiers import PythonClassifier
from tapewire.settings import Settings
from tapewire.sinks.documents import DocumentRejectedError
from tapewire.streaming import ingest
from tapewire.streaming.ledger import BatchLedger
from tapewire.streaming.runner import PartialWriteError, await_termination
from tests.builders import (
    START,
    make_article,
    bar,
    create_data_dir,
    land,
    message,
    news_body,
    make_quote_body,
)
from tests.compare import assert_rows_equal
from tests.faults import failing, delete_last_commit

COUNT_COLUMNS = (
    "rows_read",
    "stored_rows",
    "skipped_rows",
    "dead_letters",
    "unaccounted_rows",
)


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    settings = Settings(keep_failed_batches=True)
    return Deployment(
        spark, create_data_dir(tmp_path / "data"), str(tmp_path / "work"), settings
    )


def with_settings(site: Deployment, **overrides) -> Deployment:
    return Deployment(
        site.spark, site.data_dir, site.work_dir, replace(site.settings, **overrides)
    )


def land_prices(site: Deployment, *offsets: int) -> None:
    land(
        Path(site.data_dir),
        "price_messages",
        [message(n, {"price": n}) for n in offsets],
    )


def land_news(site: Deployment, *titles: str | None) -> None:
    messages = [
        message(n, {"title": title}, topic=NEWS_TOPIC) for n, title in enumerate(titles)
    ]
    land(Path(site.data_dir), "news_messages", messages)


@dataclass(frozen=True)
class CountingStore:
    """Fake document store that records each call as a file and can fail on a given headline."""

    calls: Path
    objection: tuple[str, type[Exception]] | None = None

    def writer(self):
        calls_dir, (failing_headline, error_type) = self.calls, self.objection or (
            None,
            None,
        )
        calls_dir.mkdir(exist_ok=True)

        def write_documents(documents: dict) -> None:
            (calls_dir / uuid.uuid4().hex).touch()
            if any(
                document["headline"] == failing_headline
                for document in documents.values()
            ):
                raise error_type("made up for this test")

        @contextmanager
        def open_writer():
            yield write_documents

        return open_writer

    def count(self) -> int:
        return len(list(self.calls.iterdir()))


def test_row_counts_reconcile_across_restarts_and_crashes(spark, site, capsys):
    table = site.price_table()
    stream = site.message_stream(PRICE_TABLE)
    price_writer = ingest.price_writer(table)
    runs = (
        ((1, 2, 3), price_writer),
        ((), price_writer),
        ((4, 5), failing),
        ((), price_writer),
        ((6,), price_writer),
    )
    for offsets, writer in runs:
        if offsets:
            land_prices(site, *offsets)
        else:
            delete_last_commit(Path(site.work_dir))
        await_termination(stream.start(site.subscribe(stream, PRICE_TOPIC), writer))
    assert_rows_equal(
        stream.batches().select("batch_id", "status", "attempts", *COUNT_COLUMNS),
        [
            (0, "saved", 2, 3, 3, 0, 0, 0),
            (1, "failed", 1, 2, 0, 0, 2, 0),
            (2, "saved", 1, 1, 1, 0, 0, 0),
        ],
    )
    sources = [row.sources[0] for row in stream.batches().orderBy("batch_id").collect()]
    assert [json.loads(source.end_offset)["logOffset"] for source in sources] == [
        0,
        1,
        2,
    ]
    assert [s.start_offset for s in sources] == [
        None,
        *(s.end_offset for s in sources[:-1]),
    ]
    assert len(spark.streams._jsqm.listListeners()) == 0

    cli.main(["batches", PRICE_TABLE, "--work", site.work_dir])
    assert "OSError: disk full" in capsys.readouterr().out


def test_row_counts_reconcile_when_progress_report_is_lost(site, monkeypatch):
    stream = site.message_stream(PRICE_TABLE)
    price_writer = ingest.price_writer(site.price_table())
    monkeypatch.setattr(BatchLedger, "record_read", lambda *_: None)
    for offsets, writer in (((1, 2, 3), price_writer), ((4, 5), failing)):
        land_prices(site, *offsets)
        await_termination(stream.start(site.subscribe(stream, PRICE_TOPIC), writer))
    batches_df = stream.batches().where("started_at <= finished_at")
    offset_exprs = "sources[0].start_offset", "sources[0].end_offset"
    assert_rows_equal(
        batches_df.selectExpr("rows_passed", *COUNT_COLUMNS, *offset_exprs),
        [
            (3, None, 3, 0, 0, 0, None, '{"logOffset":0}'),
            (2, None, 0, 0, 2, 0, '{"logOffset":0}', '{"logOffset":1}'),
        ],
    )


def test_publishers_account_for_every_response_before_and_after_crash(spark, site):
    quote_bodies = [make_quote_body({"2024-03-08": bar()}), make_quote_body({}), None]
    news_bodies = [
        news_body([make_article(), make_article()]),
        news_body([]),
        news_body([make_article(), 7]),
    ]
    data_dir = Path(site.data_dir)
    land(
        data_dir,
        "quote_responses",
        [(n, "A", START, body) for n, body in enumerate(quote_bodies)],
    )
    land(
        data_dir,
        "news_responses",
        [(n, START, body) for n, body in enumerate(news_bodies)],
    )
    publishers = (
        (publish.quote_ingest, "publish_quotes", (3, 1, 2, 0, 0)),
        (publish.news_ingest, "publish_news", (3, 2, 1, 0, 0)),
        (live.latest_quote_response_stream, "latest_quotes", (3, 1, 2, 0, 0)),
    )
    for attempts in (1, 2):
        for job, stream_name, expected_counts in publishers:
            job(spark, site.data_dir, site.work_dir)
            batches_df = site.stream(stream_name).batches()
            assert_rows_equal(
                batches_df.select("attempts", *COUNT_COLUMNS),
                [(attempts, *expected_counts)],
            )
        delete_last_commit(Path(site.work_dir))


def test_running_aggregates_account_for_their_input_messages(spark, site):
    payloads = [{"symbol": "A", "price": 1}] * 2 + [{"symbol": "B", "price": 2}, None]
    land(
        Path(site.data_dir),
        "price_messages",
        [message(*args) for args in enumerate(payloads)],
    )
    jobs = dict(
        hourly_bars=live.hourly_price_bars_stream,
        distinct_quotes=live.price_dedup_stream,
    )
    for attempts in (1, 2):
        for stream_name, job in jobs.items():
            job(spark, site.data_dir, site.work_dir)
            batches_df = (
                site.stream(stream_name)
                .batches()
                .select("attempts", "rows_passed", *COUNT_COLUMNS)
            )
            assert_rows_equal(batches_df, [(attempts, 3, 4, 3, 0, 0, 0)])
        delete_last_commit(Path(site.work_dir))


def test_ledger_distinguishes_rows_before_start_offset_from_null_headlines(site):
    site = with_settings(site, keep_failed_batches=False, start={0: 1})
    land_news(site, "too early", "loss", "loss", None, "surge")
    for _ in range(2):
        await_termination(streams.start_sentiment_stream(site, site.sentiment_store()))
        batches_df = site.stream(SENTIMENT_STORE).batches()
        assert_rows_equal(
            batches_df.select("rows_passed", *COUNT_COLUMNS), [(4, 5, 3, 1, 0, 0)]
        )
        delete_last_commit(Path(site.work_dir))


def test_batch_is_read_once_when_writer_uses_it_twice(spark, site):
    for offsets in ((1, 2), (2, 3, 4)):
        land_prices(site, *offsets)
        topic_archive(spark, site.data_dir, site.work_dir)
    assert_rows_equal(
        site.stream("archive").batches().select("rows_read"), [(2,), (3,)]
    )


def test_rows_dropped_by_writer_are_reported_as_unaccounted(site):
    writer = ingest.price_writer(site.price_table())
    stream = site.stream("lossy")
    land_prices(site, 1, 2, 3)
    messages_df = site.subscribe(stream, PRICE_TOPIC)
    await_termination(
        stream.start(
            messages_df, lambda df, load_id: writer(df.where("msg_offset > 1"), load_id)
        )
    )
    assert_rows_equal(stream.batches().select(*COUNT_COLUMNS), [(3, 2, 0, 0, 1)])


def test_replayed_dead_letters_are_not_written_again(site, tmp_path):
    rejecting_store = CountingStore(
        tmp_path / "calls", ("refused", DocumentRejectedError)
    )
    land_news(site, "fine", "refused", "refused", None)
    await_termination(streams.start_document_stream(site, rejecting_store))
    stream = site.message_stream(streams.SENTIMENT_DOCUMENTS)
    assert_rows_equal(
        stream.batches().select(*COUNT_COLUMNS, "replayed_at"), [(4, 1, 1, 2, 0, None)]
    )

    with pytest.raises(PartialWriteError):
        stream.replay_dead_letters(
            ingest.document_writer(rejecting_store, site.classifier())
        )
    healthy_store = CountingStore(tmp_path / "later calls")
    for _ in range(2):
        stream.replay_dead_letters(
            ingest.document_writer(healthy_store, site.classifier())
        )
        assert healthy_store.count() == 1
    assert stream.batches().first().replayed_at


def test_auth_error_fails_batch_after_one_call(site, tmp_path, configured):
    configured({"spark.sql.shuffle.partitions": "1"})
    failing_store = CountingStore(tmp_path / "calls", ("headline 0", RuntimeError))
    land_news(site, *(f"headline {n}" for n in range(40)))
    await_termination(streams.start_document_stream(site, failing_store))
    batches_df = site.message_stream(streams.SENTIMENT_DOCUMENTS).batches()
    assert_rows_equal(batches_df.select(*COUNT_COLUMNS), [(40, 0, 0, 40, 0)])
    assert failing_store.count() == 1


def test_model_is_loaded_once_per_worker_across_batches(site, tmp_path):
    marker_dir = tmp_path / "notes"
    marker_dir.mkdir()

    def load_model():
        (marker_dir / f"load-{os.getpid()}-{uuid.uuid4().hex}").touch()

        def label_texts(texts: list[str]) -> list[str]:
            (marker_dir / f"call-{os.getpid()}-{uuid.uuid4().hex}").touch()
            return ["MINE"] * len(texts)

        return label_texts

    site = with_settings(site, files_per_batch=1)
    for batch in range(8):
        land_news(site, *(f"headline {batch} {n}" for n in range(30)))
    store = site.sentiment_store()
    await_termination(
        streams.start_sentiment_stream(site, store, PythonClassifier(load_model))
    )
    assert_rows_equal(store.read().groupBy("sentiment").count(), [("MINE", 240)])
    load_pids, call_pids = (
        [f.name.split("-")[1] for f in marker_dir.glob(f"{kind}-*")]
        for kind in ("load", "call")
    )
    assert sorted(load_pids) == sorted(set(call_pids)) and len(call_pids) >= 2 * len(
        load_pids
    )


def test_different_models_do_not_share_a_cache_entry(spark):
    df = spark.range(0, 1, 1, 1).selectExpr("'text' AS headline")
    for name in "abcdea":
        classifier = PythonClassifier(
            lambda: lambda texts: [name] * len(texts), identity=name
        )
        assert classifier.label(df, "headline").collect()[0].sentiment == name
