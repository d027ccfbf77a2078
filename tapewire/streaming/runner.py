"""Start, monitor and recover micro-batch streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewire.folders import Folder, cached
from tapewire.sinks.tables import AppendTable
from tapewire.streaming import ledger
from tapewire.streaming.checkpoints import CAUGHT_UP_PROPERTY, Checkpoint
from tapewire.streaming.ledger import BatchAttempt, BatchLedger, WriteResult

# Writes one batch in a single pass and optionally returns row counts. It is retried with the same
# load ID if the stream crashes before the batch is committed.
BatchWriter = Callable[[DataFrame, str], WriteResult | None]


class PartialWriteError(Exception):
    """Raised when a batch was written except for ``rows``, so only those need dead-lettering."""

    def __init__(
        self, message: str, rows: DataFrame, written: WriteResult | None = None
    ):
        super().__init__(message)
        self.rows, self.written = rows, written


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query and records its progress.

    Without ``every``, the query processes the available data and stops. With a trigger interval
    such as ``"10 seconds"``, it runs until stopped. In both modes, a restart resumes from the
    checkpoint. A failed batch write terminates the query unless a ``dead_letters`` table is
    configured to store the batch's input.
    """

    progress: Folder
    every: str | None = None
    dead_letters: AppendTable | None = None

    def start(
        self,
        rows: DataFrame,
        batch_writer: BatchWriter,
        output_mode: str = "append",
        upkeep: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start the query. ``upkeep`` runs after each batch and may rewrite the stream's tables."""
        checkpoint = Checkpoint(self.progress / "checkpoint")
        uncommitted_ids = checkpoint.unfinished()
        is_stateful = output_mode != "append"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            sc = batch.sparkSession.sparkContext
            planned_batch = checkpoint.planned(batch_id)
            sc.setLocalProperty(CAUGHT_UP_PROPERTY, str(planned_batch.caught_up_ms))
            load_id = ledger.make_load_id(
                sc.getLocalProperty("sql.streaming.queryId"), batch_id
            )
            if is_stateful or self.dead_letters or batch_id in uncommitted_ids:
                # The writer may skip this batch or read it twice, but Spark must compute it
                # exactly once to commit its state and count its rows.
                with cached(batch):
                    if (row_count := batch.count()) or not is_stateful:
                        self._write_batch(
                            batch_writer,
                            batch,
                            BatchAttempt(planned_batch, load_id, row_count),
                        )
            else:
                self._write_batch(
                    batch_writer, batch, BatchAttempt(planned_batch, load_id)
                )
            upkeep()
            self.progress.sweep()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        stream_writer = (
            ledger.observe_row_count(rows)
            .writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint.folder.path)
            .trigger(**trigger)
        )
        return ledger.start_with_ledger(stream_writer, self._ledger)

    def outcomes(self) -> DataFrame:
        """Return one row per batch write attempt, including the error if it failed."""
        return self._ledger.attempts()

    def batches(self) -> DataFrame:
        """Return one row per batch with its offsets and read, stored and dead-lettered row counts."""
        return self._ledger.batches(self.dead_letters)

    def replay_dead_letters(self, batch_writer: BatchWriter) -> None:
        """Retry each dead-lettered batch that has not yet been replayed successfully.

        A batch that fails again remains pending for the next replay. The remaining batches are
        still attempted, and then the first error is raised.
        """
        errors = []
        for load_id in self.dead_letters.load_ids():
            if self._ledger.is_replayed(load_id):
                continue
            try:
                batch_writer(self.dead_letters.read_load(load_id), load_id)
            except Exception as error:
                errors.append(error)
            else:
                self._ledger.record_replay(load_id)
            self.progress.sweep()
        if errors:
            raise errors[0]

    @cached_property
    def _ledger(self) -> BatchLedger:
        return BatchLedger(self.progress)

    def _write_batch(
        self, batch_writer: BatchWriter, batch: DataFrame, attempt: BatchAttempt
    ) -> None:
        load_id = attempt.load_id
        if self.dead_letters and self.dead_letters.has(load_id):
            return
        try:
            result = batch_writer(batch, load_id)
        except Exception as error:
            is_partial = isinstance(error, PartialWriteError)
            failed_rows, result = (
                (error.rows, error.written) if is_partial else (batch, WriteResult(0))
            )
            self._ledger.record_attempt(attempt, result, error)
            if self.dead_letters is None:
                raise
            self.dead_letters.append(failed_rows, load_id)
        else:
            self._ledger.record_attempt(attempt, result)


def run_concurrently(*query_factories: Callable[[], StreamingQuery]) -> None:
    """Start the queries and wait for all of them. If one fails, stop the rest and raise."""
    queries: list[StreamingQuery] = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.05)
            ]
    finally:
        for query in queries:
            query.stop()
        for query in queries:
            ledger.await_ledger_records(query)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise if it failed."""
    run_concurrently(lambda: query)
