"""Tests for date-range scans of landing directories and archiving of consumed stream files."""

import os
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import month, weekday

from tapewire import cli
from tapewire.deployment import Deployment
from tapewire.folders import VISIBLE_FILES_GLOB, Folder
from tapewire.plans import discover_jobs
from tapewire.schemas import NEWS_TOPIC, PRICE_TOPIC, RAW_FEEDS
from tapewire.settings import Settings
from tapewire.sinks.tables import AppendTable
from tapewire.sources.landed import DateRange
from tapewire.sources.topics import FolderTopic
from tapewire.streaming.ingest import price_writer
from tapewire.streaming.runner import await_termination
from tests.builders import (
    TABLE_SCHEMAS,
    make_arrow_table,
    at,
    create_data_dir,
    make_df,
    land,
    message,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.faults import delete_last_commit

JOBS = discover_jobs()
MARCH_FETCH_CONF = {
    "spark.tapewire.fetched_from": "2024-03-01",
    "spark.tapewire.fetched_until": "2024-03-31",
}


@pytest.fixture(scope="module")
def by_day(spark, data_root, tmp_path_factory) -> tuple[str, str]:
    """Return unpartitioned and date-partitioned directories with three months of the raw feeds."""
    flat_dir, partitioned_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("flat", "dated")
    )
    for table in RAW_FEEDS:
        df = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        df.where(month("fetched_at").between(2, 4)).write.parquet(
            f"{flat_dir}/{table}.parquet"
        )
        cli.main(["split-by-day", table, "--data", flat_dir, "--into", partitioned_dir])
    return flat_dir, partitioned_dir


@pytest.mark.parametrize(
    "job", ["quote_response_scan", "news_response_scan", "post_listing_scan"]
)
def test_date_range_prunes_partitions_and_matches_unpartitioned_scan(
    spark, by_day, configured, job
):
    flat_dir, partitioned_dir = by_day
    unfiltered_df = JOBS[job](spark, flat_dir)
    assert_rows_equal(JOBS[job](spark, partitioned_dir), to_sorted_rows(unfiltered_df))
    march_filter = (
        "fetched_at >= '2024-03-01 00:00:00Z' AND fetched_at < '2024-04-01 00:00:00Z'"
    )
    expected = to_sorted_rows(unfiltered_df.where(march_filter))
    assert 0 < len(expected) < unfiltered_df.count()

    configured(MARCH_FETCH_CONF)
    for data_dir in by_day:
        assert_rows_equal(JOBS[job](spark, data_dir), expected)
    assert all(
        "/fetched_date=2024-03-" in file
        for file in JOBS[job](spark, partitioned_dir).inputFiles()
    )


def test_downstream_filters_prune_partitions_and_date_range_is_pushed_down(
    spark, by_day, configured
):
    def get_scan_plan(data_dir: str, date_range: DateRange) -> str:
        df = Deployment(spark, data_dir).landing("post_listings").read_days(date_range)
        df = df.where(weekday("fetched_date") == 0)
        return df._jdf.queryExecution().executedPlan().toString()

    configured({"spark.sql.maxMetadataStringLength": "2000"})
    flat_dir, partitioned_dir = by_day
    assert (
        "weekday(fetched_date"
        in get_scan_plan(partitioned_dir, DateRange()).partition("PartitionFilters")[2]
    )
    assert "GreaterThanOrEqual(fetched_at" in get_scan_plan(
        flat_dir, DateRange(date(2024, 3, 1))
    )


def test_date_range_boundaries_with_mixed_directory_layout(spark, tmp_path):
    def write_responses(subdir: str, *responses: tuple) -> Path:
        target_dir = tmp_path / "news_responses.parquet" / subdir
        target_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS["news_responses"], responses),
            target_dir / "a.parquet",
        )
        return target_dir / "a.parquet"

    write_responses(
        ".",
        (1, at(microseconds=-1)),
        (2, at()),
        (3, at(days=2, microseconds=-1)),
        (4, at(days=2)),
    )
    write_responses("collector/7", (5, at(days=1)), (6, at(days=9)))
    write_responses("fetched_date=2024-03-10/hour=3", (7, at(days=1, hours=3)))
    write_responses("fetched_date=soon", (8, at()))
    write_responses("_staging", (9, at()))
    # Deliberately invalid Parquet, so the test fails if this partition is not pruned.
    write_responses("fetched_date=2024-03-11").write_bytes(b"made up")

    def read_response_ids(start_date: date | None, end_date: date | None) -> list[int]:
        settings = Settings(fetched_from=start_date, fetched_until=end_date)
        site = Deployment(spark, str(tmp_path), settings=settings)
        return sorted(
            row.response_id for row in site.landed("news_responses").collect()
        )

    assert read_response_ids(date(2024, 3, 9), date(2024, 3, 10)) == [2, 3, 5, 7, 8]
    assert read_response_ids(None, date(2024, 3, 8)) == [1]
    assert read_response_ids(date(2024, 3, 12), None) == [6]


def test_stream_rejects_date_range(spark, by_day, configured):
    configured(MARCH_FETCH_CONF)
    with pytest.raises(ValueError, match="lost for good"):
        JOBS["quote_ingest"](spark, by_day[1])


def test_stream_output_matches_for_partitioned_and_unpartitioned_input(spark, by_day):
    flat_dir, partitioned_dir = by_day
    assert_rows_equal(
        JOBS["news_ingest"](spark, partitioned_dir),
        to_sorted_rows(JOBS["news_ingest"](spark, flat_dir)),
    )


def test_consumed_files_are_archived_without_data_loss(spark, tmp_path, configured):
    data_path = tmp_path / "my data"
    work_path = tmp_path / "work"
    data_dir = create_data_dir(data_path)
    topic_path = data_path / "price_messages.parquet"
    configured({"spark.tapewire.consumed_dir": str(tmp_path / "consumed")})
    configured({"spark.tapewire.files_per_batch": "2"})
    for run in range(3):
        existing_files = set(topic_path.iterdir())
        for offset in range(4 * run, 4 * run + 4):
            land(data_path, "price_messages", [message(offset, {"price": offset})])
        # Backdate each run's files to a year before those of the previous run.
        for file in set(topic_path.iterdir()) - existing_files:
            os.utime(file, (time.time() - run * 365 * 86_400,) * 2)
        stored_df = JOBS["price_stream_store"](spark, data_dir, str(work_path))
        assert len(list(topic_path.iterdir())) <= 2
        delete_last_commit(work_path)
    assert_rows_equal(
        stored_df.select("price"), [(float(offset),) for offset in range(12)]
    )
    replayed_df = Deployment(spark, data_dir).replay(PRICE_TOPIC)
    assert_rows_equal(
        replayed_df.select("msg_offset"), [(offset,) for offset in range(12)]
    )
    with pytest.raises(ValueError, match="already consumed"):
        JOBS["latest_price_stream"](spark, data_dir, str(work_path))


def test_topic_file_listing_stays_bounded_across_loads(spark, tmp_path):
    settings = Settings(consumed_dir=str(tmp_path / "consumed"))
    site = Deployment(spark, str(tmp_path / "data"), str(tmp_path / "work"), settings)
    topic = site.output_topic(PRICE_TOPIC)
    stream = site.stream("store")
    table = site.price_table()
    for load_number in (0, 1, 2, 3, 0, 4, 5):
        messages_df = make_df(
            spark, "price_messages", [message(0, {"price": load_number})]
        )
        topic.publish(messages_df, f"load-{load_number}")
        site.reclaimer.sweep()
        await_termination(
            stream.start(topic.stream(progress=stream.progress), price_writer(table))
        )
        assert len(topic.folder.matching(VISIBLE_FILES_GLOB)) <= 2
    assert_rows_equal(
        table.read().select("price"),
        [(float(load_number),) for load_number in range(6)],
    )
    assert topic.read().select("msg_offset").distinct().count() == 6


def test_rejects_consumed_dir_inside_landing_dir(spark, tmp_path, configured):
    configured(
        {"spark.tapewire.consumed_dir": f"{tmp_path}/price_messages.parquet/done"}
    )
    with pytest.raises(ValueError, match="land again"):
        JOBS["price_stream_store"](spark, create_data_dir(tmp_path))


def test_publish_continues_after_mirrored_offsets_without_relisting_loads(
    spark, folder, monkeypatch
):
    topic = FolderTopic(NEWS_TOPIC, folder)
    for offset in (0, 2**33):
        topic.mirror(make_df(spark, "news_messages", [message(offset, b"earlier")]))
    outgoing_df = make_df(
        spark, "msg_value BINARY, msg_headers MAP<STRING, STRING>", [(b"new",)]
    )
    topic.publish(outgoing_df.coalesce(1))
    monkeypatch.setattr(Folder, "matching", lambda *_: pytest.fail("Listed again."))
    monkeypatch.setattr(
        AppendTable, "load_ids", lambda *_: pytest.fail("Listed again.")
    )
    FolderTopic(NEWS_TOPIC, folder).publish(outgoing_df.coalesce(1))
    assert_rows_equal(
        topic.read().select("msg_offset"),
        [(load_number * 2**33,) for load_number in range(4)],
    )
