"""A durable audit log of what each micro-batch read and where those rows were written.

Three sources of metrics are stored separately and joined at read time: a query listener records
each batch's offsets and input row counts, the batch writer reports how many rows it stored, and
dead letters are counted from the dead-letter table.

The listener is notified only after a batch commits, and the process can crash in between. Each
attempt therefore also records the input metadata known so far, as a fallback for a missing
progress event.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections import defaultdict
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tapewire.folders import Folder
from tapewire.operators.grouping import get_latest_per_key
from tapewire.sinks.tables import LOAD_ID, AppendTable, create_empty_df
from tapewire.streaming.checkpoints import PlannedBatch

log = logging.getLogger(__name__)

SAVED = "saved"
FAILED = "failed"

_ROWS_PASSED_METRIC = "tapewire_rows_passed"
_MAX_WAIT_SECONDS = 60
_BATCH_KEY_SCHEMA = "batch_id BIGINT, load_id STRING"
_READ_METRICS_SCHEMA = (
    "started_at TIMESTAMP, duration_ms BIGINT, rows_read BIGINT, "
    "rows_passed BIGINT, state_rows BIGINT, sources ARRAY<STRUCT<"
    "source: STRING, start_offset: STRING, end_offset: STRING, rows_read: BIGINT>>"
)
_EARLY_READ_FIELDS = ("started_at", "rows_passed", "sources")
_RECORD_SCHEMAS = {
    "outcomes": (
        f"{_BATCH_KEY_SCHEMA}, status STRING, error STRING, finished_at TIMESTAMP, "
        f"stored_rows BIGINT, skipped_rows BIGINT, input STRUCT<{_READ_METRICS_SCHEMA}>"
    ),
    "reads": f"{_BATCH_KEY_SCHEMA}, {_READ_METRICS_SCHEMA}",
    "replays": "load_id STRING, replayed_at TIMESTAMP",
}


class WriteResult(NamedTuple):
    """Counts of a batch's rows that were stored, or skipped because they had nothing to store."""

    stored: int
    skipped: int = 0


class BatchAttempt(NamedTuple):
    """One attempt to write a batch. ``rows`` is set if the batch was cached and counted."""

    batch: PlannedBatch
    load_id: str
    rows: int | None = None


def make_load_id(query_id: object, batch_id: int) -> str:
    """Build a load ID. Batch IDs reset with a new checkpoint, so prefix its unique query ID."""
    return f"{query_id}-{batch_id:012d}"


class BatchLedger:
    """Records a stream's batch attempts, read metrics and replays.

    Each record starts in its own small file, so writing it needs no reads or directory listings.
    Every ``records_per_file`` records, a run compacts them into one file and retires the originals.
    """

    records_per_file = 500

    def __init__(self, folder: Folder):
        self.folder = folder
        self._loose: dict[str, dict[Folder, dict]] = defaultdict(dict)

    def record_attempt(
        self,
        attempt: BatchAttempt,
        result: WriteResult | None,
        error: Exception | None = None,
    ) -> None:
        batch_id, timestamp_ms, offsets, _ = attempt.batch
        started_at = datetime.fromtimestamp(
            timestamp_ms / 1000, timezone.utc
        ).isoformat()
        sources = [{"start_offset": start, "end_offset": end} for start, end in offsets]
        outcome = {
            "batch_id": batch_id,
            "load_id": attempt.load_id,
            "status": FAILED if error else SAVED,
            "error": f"{type(error).__name__}: {error}" if error else None,
            "finished_at": _utc_now_iso(),
            "stored_rows": result and result.stored,
            "skipped_rows": result and result.skipped,
            "input": dict(zip(_EARLY_READ_FIELDS, (started_at, attempt.rows, sources))),
        }
        level = logging.ERROR if error else logging.INFO
        log.log(
            level,
            "%s: batch %d %s",
            self.folder.path,
            batch_id,
            outcome["error"] or SAVED,
        )
        self._record("outcomes", outcome)

    def record_read(self, progress: StreamingQueryProgress) -> None:
        observed_metric = progress.observedMetrics.get(_ROWS_PASSED_METRIC)
        rows_passed = observed_metric[0] if observed_metric else 0
        if not rows_passed and all(
            s.startOffset == s.endOffset for s in progress.sources
        ):
            # Skip no-data batches that produced no output.
            return
        sources = [
            {
                "source": source.description,
                "start_offset": (
                    None if source.startOffset == "None" else source.startOffset
                ),
                "end_offset": source.endOffset,
                "rows_read": source.numInputRows,
            }
            for source in progress.sources
        ]
        read_metrics = {
            "batch_id": progress.batchId,
            "load_id": make_load_id(progress.id, progress.batchId),
            "started_at": progress.timestamp,
            "duration_ms": progress.batchDuration,
            "rows_read": progress.numInputRows,
            "rows_passed": rows_passed,
            "state_rows": sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
            "sources": sources,
        }
        self._record("reads", read_metrics)

    def record_replay(self, load_id: str) -> None:
        (self.folder / "replays").write_json(
            load_id, {"load_id": load_id, "replayed_at": _utc_now_iso()}
        )

    def is_replayed(self, load_id: str) -> bool:
        return (self.folder / "replays" / f"{load_id}.json").exists()

    def attempts(self) -> DataFrame:
        return self._read("outcomes").drop("input")

    def batches(self, dead_letters: AppendTable | None) -> DataFrame:
        """Return one row per batch, regardless of retries and stream restarts.

        ``rows_read`` counts rows from the ``sources``; ``rows_passed`` counts those that reached
        the writer. If the writer reports counts, ``unaccounted_rows`` is ``rows_passed`` minus the
        stored, skipped and dead-letter rows, and should be 0. A batch with no progress event
        (unfinished, or the last before a crash) has a null ``rows_read``. It still has its offsets
        and, if the stream is stateful or uses dead letters, its ``rows_passed``.
        """
        last_attempts = get_latest_per_key(
            self._read("outcomes"),
            [LOAD_ID],
            ["finished_at"],
            count("*").alias("attempts"),
        )
        dead_letter_rows = create_empty_df(self.folder.spark, f"{LOAD_ID} STRING")
        dead_letter_rows = (
            dead_letters.read_with_load_ids() if dead_letters else dead_letter_rows
        )
        accounted_count = col("stored_rows") + col("skipped_rows") + col("dead_letters")
        return (
            self._read("reads")
            .dropDuplicates([LOAD_ID])
            .join(last_attempts, ["batch_id", LOAD_ID], "full")
            .join(
                dead_letter_rows.groupBy(LOAD_ID).agg(count("*").alias("dead_letters")),
                LOAD_ID,
                "left",
            )
            .join(self._read("replays"), LOAD_ID, "left")
            .withColumns(
                {
                    name: coalesce(name, col("input")[name])
                    for name in _EARLY_READ_FIELDS
                }
            )
            .drop("input")
            .fillna({"status": SAVED, "attempts": 0, "dead_letters": 0})
            .withColumn("unaccounted_rows", col("rows_passed") - accounted_count)
        )

    def _record(self, record_type: str, record: dict) -> None:
        name = f"{record['batch_id']:012d}-{uuid.uuid4().hex}"
        uncompacted = self._loose[record_type]
        uncompacted[(self.folder / record_type).write_json(name, record)] = record
        if len(uncompacted) == self.records_per_file:
            (self.folder / record_type).write_json(
                f"{name}-and-before", *uncompacted.values()
            )
            for file in self._loose.pop(record_type):
                file.retire()
            self.folder.sweep()

    def _read(self, record_type: str) -> DataFrame:
        folder = self.folder / record_type
        if not folder.exists():
            return create_empty_df(folder.spark, _RECORD_SCHEMAS[record_type])
        records = folder.spark.read.schema(_RECORD_SCHEMAS[record_type]).json(
            folder.path
        )
        return records.dropna(subset=LOAD_ID).distinct()


def observe_row_count(df: DataFrame) -> DataFrame:
    """Attach an observed metric that reports each batch's row count in its progress event."""
    return df.observe(_ROWS_PASSED_METRIC, count(lit(1)))


def start_with_ledger(writer: DataStreamWriter, ledger: BatchLedger) -> StreamingQuery:
    """Start a query with a listener that records its read metrics in the ledger.

    The writer's DataFrame must be instrumented with ``observe_row_count``.
    """
    streams = ledger.folder.spark.streams
    listener = _LedgerListener(ledger)
    streams.addListener(listener)
    try:
        query = writer.start()
        listener.run_id = query.runId
        _LISTENERS[query.runId] = listener
        return query
    except BaseException:
        streams.removeListener(listener)
        raise
    finally:
        listener.knows_its_run.set()


def await_ledger_records(query: StreamingQuery) -> None:
    """Wait until all batches of a terminated query are recorded. Listeners run asynchronously."""
    listener = _LISTENERS.get(query.runId)
    if listener and not listener.has_heard_all.wait(_MAX_WAIT_SECONDS):
        log.warning("%s: the last reads may be missing.", listener.ledger.folder.path)


class _LedgerListener(StreamingQueryListener):
    """Records progress for one query run and unregisters itself when that run terminates.

    Listeners receive events for every query in the session, so events are filtered by run ID.
    """

    def __init__(self, ledger: BatchLedger):
        self.ledger, self.run_id = ledger, None
        self.knows_its_run = threading.Event()
        self.has_heard_all = threading.Event()

    def onQueryStarted(self, event) -> None:
        """Ignore this event, which fires before ``run_id`` is set and has no batch metrics."""

    def onQueryProgress(self, event) -> None:
        if self._is_mine(event.progress.runId):
            self.ledger.record_read(event.progress)

    def onQueryTerminated(self, event) -> None:
        if self._is_mine(event.runId):
            self.ledger.folder.spark.streams.removeListener(self)
            del _LISTENERS[self.run_id]
            self.has_heard_all.set()

    def _is_mine(self, run_id: uuid.UUID) -> bool:
        self.knows_its_run.wait()
        return str(run_id) == self.run_id


_LISTENERS: dict[str, _LedgerListener] = {}


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
