"""Helpers for running vectorized code on DataFrame batches and groups, plus scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewire.folders import Folder, create_scratch_folder, temporary_folder
from tapewire.llm.arrays import run_offsets, to_single_chunk

# Bytes of text processed at a time, chosen to bound memory use and preserve cache locality.
SLICE_BYTES = 2**21

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class OutputSchema:
    """A task's output schema. Call it with column values to build a matching record batch."""

    def __init__(self, spark: SparkSession, schema: str | StructType):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        use_large_types = (
            spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
        )
        self._arrow = to_arrow_schema(self.schema, prefers_large_types=use_large_types)

    def __call__(self, *columns) -> pa.RecordBatch:
        arrays = [
            (
                to_single_chunk(column).cast(field.type)
                if isinstance(column, pa.Array | pa.ChunkedArray)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, self._arrow, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self._arrow)

    def table(self, *columns) -> pa.Table:
        return pa.Table.from_batches([self(*columns)])

    def empty(self) -> pa.Table:
        return self._arrow.empty_table()


class PassthroughColumns:
    """Passes a DataFrame's columns through a task under positional names to avoid name collisions.

    The output has the input columns, except those named in ``added_schema``, followed by the added
    columns.
    """

    def __init__(self, rows: DataFrame, added_schema: str):
        added_fields = StructType.fromDDL(added_schema).fields
        replaced_names = {field.name.lower() for field in added_fields}
        self._lowered = [name.lower() for name in rows.columns]
        self._kept = [
            i for i, name in enumerate(self._lowered) if name not in replaced_names
        ]
        self._names = [rows.columns[i] for i in self._kept] + [
            f.name for f in added_fields
        ]
        schema = StructType()
        for i, field in enumerate(
            [*(rows.schema[i] for i in self._kept), *added_fields]
        ):
            schema.add(f"c{i}", field.dataType)
        self.output = OutputSchema(rows.sparkSession, schema)

    def renamed(self, rows: DataFrame) -> DataFrame:
        return rows.toDF(*(f"c{i}" for i in range(len(self._lowered))))

    def name_of(self, column: str) -> str:
        """Return the positional name of an input column."""
        if column.lower() not in self._lowered:
            raise ValueError(f"There is no column called {column}.")
        return f"c{self._lowered.index(column.lower())}"

    def batch(
        self, source: pa.RecordBatch | pa.Table, added_columns: Sequence
    ) -> pa.RecordBatch:
        return self.output(*(source[f"c{i}"] for i in self._kept), *added_columns)

    def restored(self, result: DataFrame) -> DataFrame:
        return result.toDF(*self._names)


def with_computed_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    added_schema: str,
    make_compute_fn: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """Add columns computed from slices of the input columns, without a shuffle.

    ``make_compute_fn`` is called once per task and returns the function to apply to each slice.
    Added columns replace existing columns of the same name.
    """
    passthrough = PassthroughColumns(rows, added_schema)
    input_names = [passthrough.name_of(name) for name in input_cols]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_fn = make_compute_fn()
        for batch in slice_batches(batches, input_names):
            yield passthrough.batch(
                batch, compute_fn(*(batch[name] for name in input_names))
            )

    return passthrough.restored(
        passthrough.renamed(rows).mapInArrow(append_columns, passthrough.output.schema)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of data in ``columns``.

    List elements count as four bytes each. Rows are never split, so a long row can exceed the target.
    """
    for batch in batches:
        cumulative_bytes = np.cumsum(sum(_row_lengths(batch[name]) for name in columns))
        offsets = run_offsets(cumulative_bytes // target_bytes)
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def _row_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy() * 4
    return pc.binary_length(column).fill_null(0).to_numpy()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group spans two output tables.

    With many small groups, this is much cheaper than having Spark call a UDF once per group.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = run_offsets(batch[key].to_numpy())[-2] if len(batch) else 0
        if last_group_start:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def cast_to_string(rows: DataFrame, column: str) -> DataFrame:
    """Cast a column to string, since an all-null column may not have a string type."""
    return rows.withColumn(column, col(column).cast("string"))


class ScratchSpace:
    """Stores intermediate tables in the shared folder so that they survive executor loss."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._tables = 0

    def write(self, rows: DataFrame) -> DataFrame:
        """Write rows to Parquet and read them back, releasing their shuffle files immediately."""
        spark = rows.sparkSession
        self._tables += 1
        path = (self._folder / f"table-{self._tables}").path
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            rows.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        return spark.read.schema(rows.schema).parquet(path)


def create_persistent_scratch(spark: SparkSession) -> ScratchSpace:
    """Create scratch space for tables that back a DataFrame returned to the caller."""
    return ScratchSpace(create_scratch_folder(spark))


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space in a temporary folder that is deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield ScratchSpace(folder)
