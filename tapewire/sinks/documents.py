"""Batched export of labelled headlines from the executors to a document store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2

from tapewire.folders import PersistentCounter, Folder, materialize
from tapewire.operators.grouping import get_latest_per_key

# Upserts each document by ID. Raises DocumentRejectedError if the store rejects any of the
# documents. Any other error, such as an authentication failure, fails the batch.
PutDocumentsFn = Callable[[Mapping[str, dict]], None]
# Opens a connection to the store. Called once per task, so it must be picklable.
WriterFactory = Callable[[], AbstractContextManager[PutDocumentsFn]]

DOCUMENTS_PER_CALL = 500

_DOCUMENT_FIELDS = ("headline", "sentiment")


class DocumentRejectedError(Exception):
    """The store is available but rejected a document in the request."""


class DocumentStore(Protocol):
    def writer(self) -> WriterFactory:
        """Return a writer factory for one export or batch."""

    def read(self) -> DataFrame:
        """Return the ``document_id``, ``headline`` and ``sentiment`` of every document."""


def export_sentiments(
    labels_df: DataFrame,
    open_writer: WriterFactory,
    documents_per_call: int = DOCUMENTS_PER_CALL,
) -> int:
    """Write one document per row and return the number written. Headlines must be unique.

    Stores restrict the length and characters of IDs, so the ID is the headline's SHA-256. This
    also makes repeated exports and task retries idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_writer() as put:
            for batch in batches:
                for offset in range(0, batch.num_rows, documents_per_call):
                    rows = batch.slice(offset, documents_per_call).to_pylist()
                    put({row.pop("document_id"): row for row in rows})
                yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = _build_documents(labels_df).mapInArrow(
        write_partition, "written BIGINT"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def try_export_sentiments(
    labels_df: DataFrame,
    open_writer: WriterFactory,
    documents_per_call: int = DOCUMENTS_PER_CALL,
    totals: Observation | None = None,
) -> DataFrame:
    """Write the documents and return the ``headline`` and ``error`` of each rejected one.

    A rejected request may have written some of its documents without reporting which, so it is
    bisected and retried until each rejection is isolated to one document. Bisecting resends
    documents, so while rejections continue, the request size shrinks to the recent average number
    of accepted documents per rejection.

    If ``totals`` is given, each label needs a ``count`` of its messages. The same pass then reports
    the number of rejected ``documents``, the sum of their ``messages`` and the minimum ``error``.
    """
    rejected_schema = pa.schema(
        {"headline": pa.string(), "error": pa.string(), "count": pa.int64()}
    )

    def put_or_bisect(put: PutDocumentsFn, rows: list[dict]) -> list[dict]:
        try:
            put(
                {
                    row["document_id"]: {name: row[name] for name in _DOCUMENT_FIELDS}
                    for row in rows
                }
            )
        except DocumentRejectedError as error:
            if len(rows) == 1:
                return [{**rows[0], "error": repr(error)}]
            mid = len(rows) // 2
            return put_or_bisect(put, rows[:mid]) + put_or_bisect(put, rows[mid:])
        return []

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = documents_per_call
        with open_writer() as put:
            for batch in batches:
                for offset in range(0, batch.num_rows, documents_per_call):
                    rows = batch.slice(offset, documents_per_call).to_pylist()
                    chunks = [
                        rows[i : i + chunk_size]
                        for i in range(0, len(rows), chunk_size)
                    ]
                    rejected = [
                        row for chunk in chunks for row in put_or_bisect(put, chunk)
                    ]
                    num_accepted = len(rows) - len(rejected)
                    chunk_size = (
                        max(num_accepted // len(rejected), 1)
                        if rejected
                        else documents_per_call
                    )
                    yield pa.RecordBatch.from_pylist(rejected, rejected_schema)

    documents_df = (
        _build_documents(labels_df, "count") if totals else _build_documents(labels_df)
    )
    rejected_df = documents_df.mapInArrow(
        write_partition, "headline STRING, error STRING, count BIGINT"
    )
    if totals:
        rejected_df = rejected_df.observe(
            totals,
            count("*").alias("documents"),
            coalesce(F.sum("count"), lit(0)).alias("messages"),
            F.min("error").alias("error"),
        )
    return materialize(rejected_df.drop("count"))


def _build_documents(labels_df: DataFrame, *extra_cols: str) -> DataFrame:
    return labels_df.select(
        sha2("headline", 256).alias("document_id"), *_DOCUMENT_FIELDS, *extra_cols
    )


@dataclass(frozen=True)
class FolderDocumentStore:
    """A document store backed by a shared directory.

    Each task writes one JSON Lines file rather than one file per document. Reads deduplicate by
    ID, keeping the document from the latest export.
    """

    folder: Folder

    def writer(self) -> WriterFactory:
        export_counter = PersistentCounter(self.folder, "export=")
        uri = export_counter.entry(export_counter.advance()).uri()

        @contextmanager
        def open_writer() -> Iterator[PutDocumentsFn]:
            filesystem, path = fs.FileSystem.from_uri(uri)
            filename = f"{uuid.uuid4().hex}.json"
            # Readers ignore underscore-prefixed files, so they never see a partial write.
            with filesystem.open_output_stream(f"{path}/_{filename}") as output:
                yield lambda documents: output.write(_encode_json_lines(documents))
            filesystem.move(f"{path}/_{filename}", f"{path}/{filename}")

        return open_writer

    def read(self) -> DataFrame:
        schema = "id STRING, document STRUCT<headline: STRING, sentiment: STRING>, export INT"
        self.folder.create()
        exports_df = self.folder.spark.read.schema(schema).json(self.folder.path)
        latest_df = get_latest_per_key(exports_df, ["id"], ["export"])
        return latest_df.select(col("id").alias("document_id"), "document.*")


def _encode_json_lines(documents: Mapping[str, dict]) -> bytes:
    lines = (
        json.dumps({"id": key, "document": value}) + "\n"
        for key, value in documents.items()
    )
    return "".join(lines).encode()
