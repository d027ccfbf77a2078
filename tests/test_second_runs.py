"""Incremental runs process newly landed data, and reruns without new input add nothing."""

import json
import os
import random
import time
from datetime import date
from pathlib import Path

import pytest

from tapewire.cli import main
from tapewire.deployment import Deployment
from tapewire.plans import discover_jobs
from tapewire.schemas import NEWS_TOPIC, POST_TOPIC
from tapewire.sinks.tables import VersionedTable
from tapewire.sources.listing_files import ListingImporter
from tapewire.sources.topics import FolderTopic
from tapewire.streaming.polls import PostPublisher
from tapewire.streaming.runner import await_termination
from tests.builders import START, at, create_data_dir, make_df, land, message
from tests.compare import assert_rows_equal, to_sorted_rows

JOBS = discover_jobs()


@pytest.fixture
def run_after(spark, tmp_path):
    data_dir = create_data_dir(tmp_path / "data")

    def land_and_run(job: str, **tables):
        for table, rows in tables.items():
            land(Path(data_dir), table, rows)
        return JOBS[job](spark, data_dir, str(tmp_path / "work"))

    return land_and_run


def quote(record_id: int, close: float) -> tuple:
    return (
        record_id,
        "A",
        date(2024, 3, 8),
        None,
        None,
        None,
        close,
        None,
        at(hours=record_id),
    )


def make_listing_rows(listing_id: int, *ranks: int) -> list[tuple]:
    return [(listing_id, "stocks", rank, "t", 0, "u", 0.0, START) for rank in ranks]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("daily_bars_merge", "close_price", [2.0]),
        ("news_records_publish", "record_id", [1, 2]),
    ],
)
def test_new_records_are_processed_exactly_once(run_after, job, column, expected):
    for record_id in (1, 2):
        article = (record_id, "t", None, None, None, START)
        run_after(
            job,
            quote_records=[quote(record_id, float(record_id))],
            news_records=[article],
        )
    assert to_sorted_rows(run_after(job).select(column)) == [
        (value,) for value in expected
    ]


def test_late_message_preserves_archive_of_expired_day(run_after, tmp_path):
    run_after(
        "topic_archive", price_messages=[message(offset, b"x") for offset in range(100)]
    )
    for file in (tmp_path / "data" / "price_messages.parquet").iterdir():
        file.unlink()
    counts = run_after(
        "topic_archive", price_messages=[message(99, b"x"), message(100, b"late")]
    )
    assert_rows_equal(counts.select("message_count"), [(101,)])
    counts_by_location = (
        run_after("topic_history", price_messages=[message(101, b"new")])
        .groupBy("held_in")
        .count()
    )
    assert_rows_equal(counts_by_location, [("archive", 99), ("both", 2), ("topic", 1)])


def test_late_prices_are_merged_into_daily_summary(run_after):
    def make_price(offset: int, value: float, **since_start) -> tuple:
        return message(offset, {"symbol": "A", "price": value}, at(**since_start))

    run_after(
        "retained_prices",
        price_messages=[make_price(1, 5, hours=2), make_price(2, 7, days=200)],
    )
    run_after("retained_prices", price_messages=[make_price(3, 9, hours=1)])
    retained_df = run_after("retained_prices").select(
        "tier", "last_price", "high_price", "message_count"
    )
    assert_rows_equal(retained_df, [("daily", 5.0, 9.0, 2), ("raw", 7.0, 7.0, 1)])


def test_poll_split_across_files_publishes_top_five_posts(
    run_after, tmp_path, configured
):
    configured({"spark.tapewire.files_per_batch": "1"})
    for ranks in random.Random(0).sample([(9, 10), (6, 7, 8), (3, 5), (1, 2, 4)], 4):
        land(tmp_path / "data", "post_listings", make_listing_rows(1, *ranks))
    assert_rows_equal(
        run_after("post_ingest").select("hot_rank"), [(1,), (2,), (3,), (4,), (5,)]
    )


def test_posts_selected_before_crash_are_published_on_recovery(
    spark, folder, monkeypatch
):
    topic = FolderTopic(POST_TOPIC, folder / "topic")
    publisher = PostPublisher(topic, folder / "posts")
    publisher.stage(
        make_df(spark, "post_listings", make_listing_rows(1, 1, 2)), "first"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FolderTopic, "publish", lambda *_: 1 / 0)
        publisher.close_all()
    publisher.stage(make_df(spark, "post_listings", make_listing_rows(2, 1)), "second")
    publisher.close_all()
    assert topic.read().count() == 3


def test_month_old_listing_file_is_imported(spark, tmp_path, folder):
    site = Deployment(spark, str(tmp_path), folder.path)
    landing_dir = tmp_path / "work" / "landing"
    landing_dir.mkdir(parents=True)
    importer = ListingImporter(folder / "imported")
    for rank, age_seconds in ((1, 0), (2, 30 * 86_400)):
        row = {
            "listing_id": 1,
            "subreddit": "s",
            "hot_rank": rank,
            "fetched_at": "2024-03-09T00:00:00Z",
        }
        (landing_dir / f"{rank}.json").write_text(json.dumps(row))
        os.utime(landing_dir / f"{rank}.json", (time.time() - age_seconds,) * 2)
        await_termination(importer.start(folder / "landing", site.stream("import")))
    assert_rows_equal(importer.listings.read().select("hot_rank"), [(1,), (2,)])


def test_tail_prints_every_message_of_a_large_batch(spark, tmp_path, capsys):
    data_dir = create_data_dir(
        tmp_path, price_messages=[message(n, {"n": n}) for n in range(250)]
    )
    main(["tail", "--data", data_dir])
    assert capsys.readouterr().out.count('{"n": ') == 250


def test_subscription_starting_offset_is_configurable(run_after, configured):
    configured({"spark.tapewire.start": "earliest"})
    assert (
        run_after(
            "price_stream_from_latest", price_messages=[message(1, b"old")]
        ).count()
        == 1
    )


def test_versions_are_listed_only_once(spark, folder, monkeypatch):
    table, other_writer = (VersionedTable(folder, "id BIGINT") for _ in range(2))
    table.replace(spark.range(1))
    other_writer.replace(spark.range(2))
    monkeypatch.setattr(
        type(folder), "matching", lambda *_: pytest.fail("Listed again.")
    )
    assert (table.version(), table.read().count()) == (2, 2)


def test_burst_extends_beyond_initial_lookback_window(run_after):
    def make_headline(offset: int) -> tuple:
        return message(offset, {"title": "$A"}, at(hours=5 * offset), topic=NEWS_TOPIC)

    run_after(
        "news_bursts_stream",
        news_messages=[make_headline(offset) for offset in range(200)],
    )
    assert_rows_equal(
        run_after("news_bursts_stream", news_messages=[make_headline(200)]).select(
            "message_count"
        ),
        [(201,)],
    )


def test_json_exceeding_parser_limits_is_quarantined(spark, run_after, tmp_path):
    values = ["[" * 1001 + "]" * 1001, "1" * 1100, '{"%s": 1}' % ("n" * 60_000)]
    messages = [
        message(n, f'{{"symbol": "A", "x": {value}}}'.encode())
        for n, value in enumerate(values)
    ]
    assert run_after("quote_messages_decode", price_messages=messages).isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/work/tables/typed_quotes_quarantine").count()
        == 3
    )
