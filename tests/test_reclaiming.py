"""Maintenance limits table size on disk and only deletes files written by the current run."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapewire import cli
from tapewire.deployment import Deployment
from tapewire.folders import PersistentCounter, Folder, FolderCleaner
from tapewire.operators.stories import find_connected_components
from tapewire.plans.ingest import publish
from tapewire.plans.stores import streams
from tapewire.plans.topics import replays
from tapewire.schemas import PRICE_TABLE
from tapewire.settings import Settings
from tapewire.sinks.compaction import CompactingTable
from tapewire.sinks.tables import AppendTable, KeyedTable, VersionedTable
from tapewire.streaming.ingest import typed_writer
from tapewire.streaming.ledger import BatchLedger
from tapewire.streaming.runner import await_termination
from tests.builders import at, create_data_dir, make_df, land, message
from tests.compare import assert_rows_equal, wait_until

ID_SCHEMA = "id BIGINT"


def list_parquet_files(root) -> set[Path]:
    return set(Path(getattr(root, "path", root)).rglob("part-*.parquet"))


def count_rows_on_disk(root) -> int:
    return sum(pq.read_metadata(file).num_rows for file in list_parquet_files(root))


def reopen_folder(folder: Folder, grace_seconds: float = 0) -> Folder:
    """Reopen the folder with a fresh cleaner to simulate a new run."""
    return Folder(folder.spark, folder.path, FolderCleaner(grace_seconds))


def price(offset: int, **since_start) -> tuple:
    return message(offset, {"symbol": "A", "price": offset}, at(**since_start))


def prices(spark, *days: float):
    rows = [(0, n, at(days=day), "A", float(n)) for n, day in enumerate(days)]
    return make_df(spark, streams.TRACED_PRICE_SCHEMA, rows)


def test_price_table_file_count_stays_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLedger, "records_per_file", 10)
    data_dir = create_data_dir(tmp_path / "data")
    work_dir = tmp_path / "work"
    for offset in range(20):
        land(Path(data_dir), "price_messages", [price(offset)])
    site = Deployment(spark, data_dir, str(work_dir), Settings(files_per_batch=1))
    file_counts = []
    table = site.price_table()

    def sweep_and_count_files() -> None:
        site.reclaimer.sweep()
        file_counts.append(len(list_parquet_files(work_dir)))

    await_termination(
        streams.start_price_stream(site, table, upkeep=sweep_and_count_files)
    )
    assert len(file_counts) == 21 and max(file_counts) <= table.merge_count + 2
    assert_rows_equal(table.read(), [("A", float(offset)) for offset in range(20)])
    assert count_rows_on_disk(work_dir) == 20
    assert len(list(work_dir.glob("progress/*/*/*.json"))) == 2 * 3
    totals = site.stream(PRICE_TABLE).batches().groupBy().sum("attempts", "rows_read")
    assert_rows_equal(totals, [(21, 20)])


@pytest.mark.parametrize(
    ("job", "returned", "stored"),
    [
        (replays.topic_audit_log, 10, 10),
        (replays.quote_messages_decode, 5, 10),
        (publish.quote_rejects, 5, 5),
    ],
)
def test_audit_log_typed_and_reject_tables_are_compacted(
    spark, tmp_path, monkeypatch, configured, job, returned, stored
):
    monkeypatch.setattr(CompactingTable, "merge_count", 2)
    monkeypatch.setattr(CompactingTable, "_order_of_size", lambda *_: 0)
    configured({"spark.tapewire.files_per_batch": "1"})
    data_dir = Path(create_data_dir(tmp_path / "data"))
    work_dir = tmp_path / "work"
    for batch in range(5):
        # The truncated message and response are synthetic test data.
        land(
            data_dir, "price_messages", [price(2 * batch), message(2 * batch + 1, b"{")]
        )
        land(data_dir, "quote_responses", [(batch, "A", at(), "{")])
    assert job(spark, str(data_dir), str(work_dir)).count() == returned
    assert count_rows_on_disk(work_dir / "tables") == stored
    assert (
        max(len(list_parquet_files(table)) for table in work_dir.glob("tables/*")) <= 2
    )


def test_retried_batch_reports_row_counts_after_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(CompactingTable, "merge_count", 2)
    tables = [
        CompactingTable(folder / name, ID_SCHEMA) for name in ("typed", "quarantine")
    ]
    decoded_df = spark.range(0, 3, 1, 1).selectExpr(
        "id", "id > 0 AS readable", "'' AS msg_value"
    )
    for load_id in ("first", "second", "second"):
        assert typed_writer(*tables)(decoded_df, load_id) == (2, 1)
    assert [(table.read().count(), len(table.pieces())) for table in tables] == [
        (4, 1),
        (2, 1),
    ]


def test_compaction_keeps_appends_idempotent_and_skips_full_size_loads(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(CompactingTable, "merge_count", 2)
    monkeypatch.setattr(CompactingTable, "full_bytes", 10_000)
    AppendTable(folder, ID_SCHEMA).append(spark.range(100, 9000, 1, 1), "large")
    large_files = list_parquet_files(folder)
    table = CompactingTable(reopen_folder(folder), ID_SCHEMA)
    for batch in (0, 1, 2, 0, 3, 4, 1):
        table.append(spark.range(batch, batch + 1, 1, 1), f"load-{batch}")
        table.folder.reclaimer.sweep()
    assert_rows_equal(
        table.read().where("id < 101"), [(n,) for n in (0, 1, 2, 3, 4, 100)]
    )
    assert (
        large_files < list_parquet_files(folder)
        and len(list_parquet_files(folder)) <= 3
    )


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(
    spark, folder, capsys
):
    def open_tables(root: Folder):
        return CompactingTable(root / "merged", ID_SCHEMA), VersionedTable(
            root / "replaced", ID_SCHEMA
        )

    for table in open_tables(reopen_folder(folder)):
        table.append(spark.range(0, 1, 1, 1), "earlier")
    previous_files = list_parquet_files(folder)
    run_folder = reopen_folder(folder)
    for table in open_tables(run_folder):
        for batch in (1, 2):
            table.append(spark.range(batch, batch + 1, 1, 1))
            table.compact()
            run_folder.reclaimer.sweep()
        assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    for unowned_folder in (
        run_folder,
        run_folder / "merged",
        run_folder / "replaced/version=2",
    ):
        unowned_folder.retire()
    run_folder.reclaimer.sweep()
    assert previous_files < list_parquet_files(folder) and count_rows_on_disk(
        folder
    ) == 2 * (3 + 1)

    cli.main(["superseded", "--work", folder.path])
    listed_paths = [
        line.rpartition(":")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert set(map(Path, listed_paths)) == {file.parent for file in previous_files}


def test_superseded_files_stay_readable_during_grace_period(spark, folder):
    run_folder = reopen_folder(folder, grace_seconds=3)
    table = KeyedTable(run_folder, ID_SCHEMA, keys=["id"])
    table.upsert(spark.range(5))
    snapshot_df = table.read()
    table.compact()
    superseded_at = time.monotonic()
    run_folder.reclaimer.sweep()
    assert (snapshot_df.count(), count_rows_on_disk(folder)) == (5, 10)
    run_folder.reclaimer.sweep(wait=True)
    assert time.monotonic() - superseded_at >= 3
    assert (table.read().count(), count_rows_on_disk(folder)) == (5, 5)


def test_maintenance_frees_space_and_is_idempotent(spark, tmp_path):
    messages = [price(n, hours=n / 100) for n in range(4000)] + [price(4000, days=200)]
    dirs = create_data_dir(tmp_path / "data", price_messages=messages), str(
        tmp_path / "work"
    )
    assert (
        streams.retained_prices(spark, *dirs).count()
        == count_rows_on_disk(dirs[1])
        == 3
    )
    written_paths = set(Path(dirs[1], "tables").rglob("*"))
    for _ in range(2):
        assert streams.retained_prices(spark, *dirs).count() == 3
    assert set(Path(dirs[1], "tables").rglob("*")) == written_paths


def test_running_job_rolls_up_prices_and_frees_space_between_batches(
    spark, tmp_path, configured
):
    configured(
        {
            "spark.tapewire.every": "0 seconds",
            "spark.tapewire.reclaim_after_seconds": "0",
        }
    )
    data_dir = create_data_dir(tmp_path / "data")
    work_dir = tmp_path / "work"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(streams.retained_prices, spark, data_dir, str(work_dir))
        try:
            wait_until(lambda: spark.streams.active or future.done())
            for batch in range(3):
                land(
                    Path(data_dir),
                    "price_messages",
                    [price(50 * batch + n) for n in range(50)],
                )
                for query in spark.streams.active * 2:
                    query.processAllAvailable()
                assert count_rows_on_disk(work_dir) == 1
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(
        future.result().select("last_price", "message_count"), [(149.0, 150)]
    )


def test_price_retention_days_are_configurable(spark, tmp_path, configured):
    configured({"spark.tapewire.keep_price_days": "7"})
    now = datetime.now(timezone.utc)
    messages = [
        message(age, {"price": age}, now - timedelta(days=age)) for age in (1, 6, 9)
    ]
    retained_df = streams.retained_prices(
        spark, create_data_dir(tmp_path, price_messages=messages)
    )
    assert_rows_equal(
        retained_df.select("last_price", "tier"),
        [(1.0, "raw"), (6.0, "raw"), (9.0, "daily")],
    )


def test_connected_components_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("tapewire-*"))
    result_df = find_connected_components(
        spark.range(40).selectExpr("id AS node", "id + 1 AS other")
    )
    assert result_df.select("component").distinct().count() == 1
    assert len(set(checkpoint_dir.glob("tapewire-*")) - existing_checkpoints) == 1


def test_counter_advances_without_directory_listing(folder, monkeypatch):
    monkeypatch.setattr(Folder, "matching", lambda *_: pytest.fail("Listed."))
    assert [PersistentCounter(folder, "n=").advance() for _ in range(20)] == list(
        range(20)
    )
