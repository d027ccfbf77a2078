"""Tests that long-running streams close hot listings on timeout and publish them exactly once."""

import os
import time
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from tapewire.deployment import Deployment
from tapewire.operators import messages
from tapewire.plans.ingest import publish
from tapewire.schemas import POST_MESSAGE_SCHEMA, POST_STORE, POST_TOPIC
from tapewire.settings import Settings
from tapewire.sources.topics import FolderTopic
from tapewire.streaming.ledger import await_ledger_records
from tests.builders import START, create_data_dir, land
from tests.compare import assert_rows_equal, wait_until, to_sorted_rows

COLUMNS = "subreddit", "title", "score", "url", "created_utc"


def make_listing_rows(
    listing_id: int, *ranks: int, community: str = "stocks"
) -> list[tuple]:
    return [
        (listing_id, community, rank, f"post {rank}", rank, "u", 0.0, START)
        for rank in ranks
    ]


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    settings = Settings(
        every="100 milliseconds", poll_wait_seconds=1, files_per_batch=1
    )
    return Deployment(
        spark, create_data_dir(tmp_path / "data"), str(tmp_path / "work"), settings
    )


def land_listings(site: Deployment, *rows_per_file: list[tuple]) -> None:
    for rows in rows_per_file:
        land(Path(site.data_dir), "post_listings", rows)
        time.sleep(0.02)


def land_listings_with_mtime(site: Deployment, rows: list[tuple], mtime: float) -> None:
    staging_dir = Path(site.work_dir) / "waiting"
    land(staging_dir, "post_listings", rows)
    for file in staging_dir.glob("*/*"):
        os.utime(file, (mtime, mtime))
        file.rename(site.data_dir / file.relative_to(staging_dir))


def sent(site: Deployment):
    published_df = messages.decode_published_fields(
        site.output_topic(POST_TOPIC).read(), POST_MESSAGE_SCHEMA
    )
    return published_df.select(
        messages.get_origin_header("listing_id"),
        messages.get_origin_header("hot_rank"),
        *COLUMNS,
    )


def get_published_ranks(site: Deployment) -> list[tuple]:
    return sorted(to_sorted_rows(sent(site).select("listing_id", "hot_rank")))


def open_lists(query) -> int | None:
    progress = query.lastProgress
    return progress and sum(state.numRowsTotal for state in progress.stateOperators)


@contextmanager
def running(site: Deployment, start=publish.start_post_publisher, **changes):
    settings = replace(site.settings, **changes)
    query = start(Deployment(site.spark, site.data_dir, site.work_dir, settings))
    try:
        yield query
    finally:
        query.stop()
        await_ledger_records(query)


def test_incomplete_listings_are_published_without_further_input(site):
    edge_case_post = (
        2,
        "wallstreetbets",
        9,
        None,
        2**62 + 1,
        'é"\n',
        float("nan"),
        START,
    )
    with running(site) as query:
        land_listings(
            site,
            [
                *make_listing_rows(1, 1, 2, 4, 5, 6, 7, 2),
                edge_case_post,
                *make_listing_rows(3, 1, community="bonds"),
            ],
        )
        wait_until(lambda: get_published_ranks(site))
        assert get_published_ranks(site) == [
            (1, 1),
            (1, 2),
            (1, 4),
            (1, 5),
            (1, 6),
            (2, 9),
        ]
        wait_until(lambda: open_lists(query) == 0)
    assert to_sorted_rows(sent(site))[-1] == (
        2,
        9,
        "wallstreetbets",
        None,
        2**62 + 1,
        'é"\n',
        None,
    )


def test_lagging_stream_matches_bounded_run_on_interleaved_files(spark, site):
    # All files land within the timeout, but reading them one per batch takes much longer than that.
    other_listings = [
        make_listing_rows(2, 3, 1),
        make_listing_rows(9, 1, community="bonds"),
        make_listing_rows(3, 2),
        make_listing_rows(2, 2, 7),
    ]
    land_listings(
        site,
        make_listing_rows(1, 6, 7, 8, 9, 10),
        *other_listings,
        make_listing_rows(1, 1, 2, 3, 4, 5),
    )
    bounded_df = publish.post_ingest(spark, site.data_dir)
    expected = to_sorted_rows(bounded_df.select("listing_id", "hot_rank", *COLUMNS))
    with running(site):
        wait_until(lambda: len(get_published_ranks(site)) >= len(expected))
    assert_rows_equal(sent(site), expected)


def test_files_with_same_mtime_are_all_read_before_listing_closes(site):
    mtime = int(time.time())
    for rank in (1, 2, 3, 4, 5):
        land_listings_with_mtime(site, make_listing_rows(1, rank, rank + 5), mtime)
    with running(site, poll_wait_seconds=0.001):
        wait_until(lambda: get_published_ranks(site))
    assert get_published_ranks(site) == [(1, rank) for rank in (1, 2, 3, 4, 5)]


def test_empty_files_are_not_treated_as_end_of_backlog(site):
    land_listings(site, make_listing_rows(1, 6, 7), [], [], [], make_listing_rows(1, 1))
    with running(site, poll_wait_seconds=0.001):
        wait_until(lambda: get_published_ranks(site))
    assert get_published_ranks(site) == [(1, 1), (1, 6), (1, 7)]


def test_future_mtime_does_not_close_later_listings_early(site):
    land_listings_with_mtime(site, make_listing_rows(1, 1), time.time() + 86400)
    with running(site, poll_wait_seconds=0.001):
        wait_until(lambda: get_published_ranks(site))
    land_listings(
        site, make_listing_rows(2, 3), make_listing_rows(2, 2), make_listing_rows(2, 1)
    )
    with running(site, poll_wait_seconds=0.001):
        wait_until(lambda: len(get_published_ranks(site)) > 1)
    assert get_published_ranks(site) == [(1, 1), (2, 1), (2, 2), (2, 3)]


def test_ledger_distinguishes_published_posts_from_late_arrivals(site):
    def get_ledger_counts() -> list[tuple]:
        batches_df = (
            publish.get_post_publisher_stream(site).batches().where("attempts > 0")
        )
        return sorted(
            to_sorted_rows(
                batches_df.select("stored_rows", "skipped_rows", "unaccounted_rows")
            )
        )

    with running(site, poll_wait_seconds=0.001):
        land_listings(site, make_listing_rows(1, 2, 3, 4))
        wait_until(get_ledger_counts)
        land_listings(site, make_listing_rows(1, 1, 2) + make_listing_rows(2, 1))
        wait_until(lambda: len(get_ledger_counts()) == 2)
    assert get_ledger_counts() == [(1, 2, 0), (3, 0, 0)]


def test_listing_stays_open_until_timeout_across_restart(site):
    with running(site, poll_wait_seconds=8) as query:
        land_listings(site, make_listing_rows(1, 2, 3, 4, 5, 6))
        wait_until(lambda: open_lists(query))
        land_listings(site, make_listing_rows(1, 1))
    assert get_published_ranks(site) == []
    with running(site):
        wait_until(lambda: get_published_ranks(site))
    assert get_published_ranks(site) == [(1, rank) for rank in (1, 2, 3, 4, 5)]


def test_listings_share_bounded_state_rows_with_independent_timeouts(site):
    def make_listings(listing_ids: range, *ranks: int) -> list[tuple]:
        return [
            row
            for listing_id in listing_ids
            for row in make_listing_rows(listing_id, *ranks)
        ]

    short_timeout_ids = range(1500)
    long_timeout_ids = range(1500, 2000)
    with running(site, poll_wait_seconds=3600) as query:
        land_listings(site, make_listings(long_timeout_ids, 1))
        wait_until(lambda: open_lists(query))
    land_listings(
        site,
        make_listings(short_timeout_ids, 7, 5, 3, 1),
        make_listings(short_timeout_ids, 2, 3, 4, 6)
        + make_listings(long_timeout_ids, 2),
    )
    with running(site) as query:
        wait_until(lambda: get_published_ranks(site))
        state_row_counts = [
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        ]
    assert 0 < max(state_row_counts) <= 512
    assert get_published_ranks(site) == [
        (listing_id, rank)
        for listing_id in short_timeout_ids
        for rank in (1, 2, 3, 4, 5)
    ]


def test_listings_split_across_arrow_batches_are_published_intact(site, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    listing_ids = range(60)
    land_listings(
        site,
        [
            row
            for rank in (7, 2, 6, 4, 2, 1, 5)
            for n in listing_ids
            for row in make_listing_rows(n, rank)
        ],
    )
    with running(site):
        wait_until(lambda: get_published_ranks(site))
    assert get_published_ranks(site) == [
        (listing_id, rank) for listing_id in listing_ids for rank in (1, 2, 4, 5, 6)
    ]


def test_crash_after_publish_does_not_create_duplicates(spark, site, monkeypatch):
    original_publish = FolderTopic.publish

    def publish_and_crash(*args) -> None:
        original_publish(*args)
        raise OSError("power cut")

    land_listings(site, make_listing_rows(1, 2, 3))
    with monkeypatch.context() as patch:
        patch.setattr(FolderTopic, "publish", publish_and_crash)
        with running(site) as query:
            wait_until(query.exception)
    with running(site):
        land_listings(site, make_listing_rows(1, 1, 2) + make_listing_rows(2, 1))
        wait_until(lambda: (2, 1) in get_published_ranks(site))
    # A bounded run rereads the same files from the start but skips listings already published.
    publish.post_ingest(spark, site.data_dir, site.work_dir)
    assert get_published_ranks(site) == [(1, 2), (1, 3), (2, 1)]
    late_df = spark.read.parquet(f"{site.work_dir}/tables/leading_posts/late")
    assert_rows_equal(late_df.select("listing_id", "hot_rank"), [(1, 1)])


def test_concurrent_streams_store_posts_without_recording_idle_batches(site):
    untitled_post = (2, "stocks", 2, None, 50, "u", 0.0, START)
    for listing_id, expected_count in ((1, 1), (2, 2)):
        with running(site) as publish_query, running(
            site, publish.start_post_labels
        ) as label_query:
            land_listings(
                site,
                make_listing_rows(listing_id, 1) + [untitled_post] * (listing_id - 1),
            )
            wait_until(
                lambda: site.post_store()
                .read()
                .where(f"message_count = {expected_count}")
                .count()
            )
            label_query.processAllAvailable()
            last_batch_id = publish_query.lastProgress.batchId
    assert_rows_equal(
        site.post_store().read(), [("stocks", "post 1", "POSITIVE", 2, 1)]
    )
    counts_df = (
        site.stream(POST_STORE).batches().groupBy().sum("stored_rows", "skipped_rows")
    )
    assert_rows_equal(counts_df, [(2, 1)])
    assert (
        publish.get_post_publisher_stream(site).batches().count() <= 5 < last_batch_id
    )
