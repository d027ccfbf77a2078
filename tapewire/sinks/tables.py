"""Plain Parquet tables with atomic, idempotent writes.

Each write is called a load. It is written to a staging directory and renamed to ``load_id=<id>``,
so readers never see partial data and a load replayed after a crash is detected by its ID. The
requirements are the same as for Spark's streaming checkpoints: a file system with atomic renames
and a single writer per table. Data is never overwritten, and a table never reverts to a superseded
load. Superseded loads are retired so that the run that wrote them can reclaim their space.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tapewire.folders import Folder
from tapewire.operators.grouping import get_latest_per_key
from tapewire.sinks import buckets

LOAD_ID = "load_id"


def new_load_id() -> str:
    return uuid.uuid4().hex


def validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[\w-]+", load_id, re.ASCII):
        raise ValueError(
            f"A load id holds only letters, digits, '_' and '-', not {load_id!r}."
        )
    return load_id


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = _to_nullable_struct(schema).fields
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).limit(0)


def _to_nullable_struct(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def get_load_marker(table_dir: Folder, load_id: str) -> Folder:
    """Return the empty marker directory that records a load after its rows are rewritten."""
    return table_dir / "_earlier_loads" / validate_load_id(load_id)


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader.

    ``split_by`` lists the partition columns. With ``sort_by``, each partition is rebalanced into a
    few files and sorted, which enables data skipping based on Parquet statistics.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = _to_nullable_struct(schema)
        self.split_by = tuple(split_by)
        self.sort_by = tuple(sort_by)

    def load_ids(self) -> list[str]:
        return [name.partition("=")[2] for name in self.folder.matching(f"{LOAD_ID}=*")]

    def load_folder(self, load_id: str) -> Folder:
        return self.folder / f"{LOAD_ID}={validate_load_id(load_id)}"

    def has(self, load_id: str) -> bool:
        return (
            self.load_folder(load_id).exists()
            or get_load_marker(self.folder, load_id).exists()
        )

    def rows_in(self, load_id: str) -> int | None:
        """Return a load's row count on disk, or None if the load has been rewritten."""
        return (
            None
            if get_load_marker(self.folder, load_id).exists()
            else self.read_load(load_id).count()
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append the rows, projected to the table schema, unless the load is already committed."""
        load_id = load_id or new_load_id()
        if not self.has(load_id):
            self.load_folder(load_id).publish(
                lambda staging_dir: self._write(rows, staging_dir)
            )

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        rows = rows.select(*(col(f.name).cast(f.dataType) for f in self.schema.fields))
        if self.sort_by:
            # Unlike repartition, rebalance splits a skewed partition across several tasks.
            rebalanced_df = rows.hint("rebalance", *self.split_by)
            rows = rebalanced_df.sortWithinPartitions(*self.split_by, *self.sort_by)
        rows.write.partitionBy(*self.split_by).parquet(folder.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later loads do not affect the returned DataFrame."""
        return self.read_with_load_ids().drop(LOAD_ID)

    def read_with_load_ids(self) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(LOAD_ID, "string")
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, schema)
        return (
            self.folder.spark.read.schema(schema)
            .parquet(self.folder.path)
            .select(*schema.names)
        )

    def read_load(self, load_id: str) -> DataFrame:
        path = self.load_folder(load_id).path
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(path)
            .select(*self.schema.names)
        )


class VersionedTable:
    """A table whose contents can be replaced atomically. Each version is an AppendTable.

    After many small appends, the table compacts into a new version. Compaction is deferred until
    the new loads are a significant fraction of the table, which limits write amplification.
    """

    compact_after_loads = 32
    compact_after_growth = 0.25
    _COMPACTED = "compacted"

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = _to_nullable_struct(schema)
        self.split_by = tuple(split_by)
        self.sort_by = tuple(sort_by)
        self._known_version: int | None = None

    def version(self) -> int:
        """Return the current version. Versions are listed once; later calls probe for the next."""
        latest = self._known_version
        if latest is None or not self._version_folder(latest).exists():
            names = self.folder.matching("version=*")
            latest = max((int(name.partition("=")[2]) for name in names), default=0)
        while self._version_folder(latest + 1).exists():
            latest += 1
        self._known_version = latest
        return latest

    def has(self, load_id: str) -> bool:
        return (
            self.current().has(load_id)
            or get_load_marker(self.folder, load_id).exists()
        )

    def current(self) -> AppendTable:
        return self._table_in(self._version_folder(self.version()))

    def read(self) -> DataFrame:
        return self.current().read()

    def replace(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Replace the table's contents with the rows, which may be derived from the table."""
        load_id = load_id or new_load_id()
        if not self.has(load_id):
            self._publish_version(lambda table: table.append(rows, load_id))

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        self._append(lambda _: rows, load_id or new_load_id())

    def _append(self, build_df: Callable[[int], DataFrame], load_id: str) -> None:
        if self.has(load_id):
            return
        table = self.current()
        num_loads = len(table.load_ids())
        if num_loads >= self.compact_after_loads and self._has_grown(table):
            self.compact()
            table, num_loads = self.current(), 1
        table.append(build_df(num_loads), load_id)

    def compact(self) -> None:
        df = self.read()
        self._publish_version(lambda table: table.append(df, self._COMPACTED))

    def _has_grown(self, table: AppendTable) -> bool:
        compacted_bytes = self._compacted_bytes(table)
        return table.folder.contents().bytes >= compacted_bytes * (
            1 + self.compact_after_growth
        )

    def _compacted_bytes(self, table: AppendTable) -> int:
        load_dir = table.load_folder(self._COMPACTED)
        return load_dir.contents().bytes if load_dir.exists() else 0

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def _table_in(self, folder: Folder) -> AppendTable:
        return AppendTable(folder, self.schema, self.split_by, self.sort_by)

    def _publish_version(self, write_fn: Callable[[AppendTable], None]) -> None:
        previous_table = self.current()
        version = self.version() + 1
        previous_load_ids = previous_table.load_ids()
        for load_id in previous_load_ids:
            get_load_marker(self.folder, load_id).create()
        self._version_folder(version).publish(
            lambda staging_dir: write_fn(self._table_in(staging_dir))
        )
        self._known_version = version
        for load_id in previous_load_ids:
            previous_table.load_folder(load_id).retire()


class SummaryTable(VersionedTable):
    """Running aggregates per key, stored as one partial aggregate per load and merged on read.

    ``merge`` maps each column to an aggregate function, which must be associative and commutative
    (sum, min, max). An append then processes only its own batch, even for late-arriving rows.
    Filters on ``split_by`` keys benefit from partition pruning, and filters on ``sort_by`` keys
    from data skipping within files.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]],
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema, split_by, sort_by or split_by)
        self.keys = tuple(keys)
        self.merge = merge

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        super().append(self._merged(rows), load_id)

    def read(self) -> DataFrame:
        table = self.current()
        return (
            table.read() if len(table.load_ids()) <= 1 else self._merged(table.read())
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in self.merge.items())
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*self.schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key. An upsert writes only its own rows.

    Reads keep the row with the greatest ``newest_by`` values for each key. Nulls sort lowest, and
    ties go to the latest load. Keys must be unique within each load.

    Seeded and compacted rows are bucketed by key. A read shuffles only the later loads to match
    those buckets, and the table compacts automatically before they become a large part of it.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self.schema = _to_nullable_struct(schema)
        self._changes = _ChangeLog(folder, self.schema, keys, newest_by)

    def load_ids(self) -> list[str]:
        """Return the IDs of the loads since the last compaction."""
        return self._changes.current().load_ids()

    def seed(self, rows: DataFrame, load_id: str) -> None:
        """Bulk load the rows into buckets if the table has no loads yet, otherwise upsert them."""
        if self.load_ids():
            self.upsert(rows, load_id)
        else:
            self._changes.settle(
                rows.withColumn(LOAD_ID, lit(load_id)), rows.count(), load_id
            )

    def compact(self) -> None:
        """Compact all rows into buckets now instead of waiting for automatic compaction."""
        self._changes.compact()

    def upsert(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Insert or update the rows. Rows matching ``delete_if`` are deleted instead."""
        is_deleted = (
            lit(False) if delete_if is None else coalesce(delete_if, lit(False))
        )
        self._changes.append(rows.withColumn("_deleted", is_deleted), load_id)

    def delete(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Delete the rows, which must be passed as they were read from the table."""
        self.upsert(rows, load_id, delete_if=lit(True))

    def read(self) -> DataFrame:
        return self.read_with_load_ids().drop(LOAD_ID)

    def read_with_load_ids(self) -> DataFrame:
        """Return the current rows with the ID of the load that wrote each one."""
        return self._changes.live_rows()

    def find(self, *key_values) -> DataFrame:
        """Look up the row with the given key values, scanning only one bucket."""
        return self._changes.live_rows(key_values).drop(LOAD_ID)


class _ChangeLog(VersionedTable):
    """A KeyedTable's bucketed base rows and all later changes, numbered in load order."""

    compact_after_bytes = 2**26

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str],
    ):
        metadata_schema = StructType.fromDDL("_number INT, _deleted BOOLEAN")
        super().__init__(folder, StructType([*schema.fields, *metadata_schema.fields]))
        self._settled_schema = StructType(list(schema.fields)).add(LOAD_ID, "string")
        self.keys = tuple(keys)
        self.newest_by = tuple(newest_by)

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        self._append(
            lambda n: rows.withColumn("_number", lit(n)), load_id or new_load_id()
        )
        table = self.current()
        uncompacted_bytes = table.folder.contents().bytes - self._compacted_bytes(table)
        if uncompacted_bytes >= self.compact_after_bytes and self._has_grown(table):
            self.compact()

    def compact(self) -> None:
        self.settle(self.live_rows(), self.read().count(), self._COMPACTED)

    def settle(self, rows: DataFrame, max_rows: int, load_id: str) -> None:
        rows = rows.select(
            *(col(f.name).cast(f.dataType) for f in self._settled_schema)
        )

        def write_buckets(staging_dir: Folder) -> None:
            buckets.write(rows, self.keys, max_rows, staging_dir)

        self._publish_version(
            lambda table: table.load_folder(load_id).publish(write_buckets)
        )

    def live_rows(self, key_values: Sequence | None = None) -> DataFrame:
        table = self.current()
        columns = self._settled_schema.names
        base_load_ids = self._settled_loads(table)
        changes_df = table.read_with_load_ids().where(~col(LOAD_ID).isin(base_load_ids))
        if len(table.load_ids()) - len(base_load_ids) > 1:
            changes_df = get_latest_per_key(
                changes_df, self.keys, (*self.newest_by, "_number")
            )
        merged_df = changes_df = buckets.slotted(changes_df, self.keys).where(
            self._is_key(key_values)
        )
        for load_id in base_load_ids:
            base_df = buckets.read(table.load_folder(load_id), self._settled_schema)
            base_df = base_df.where(self._is_key(key_values))
            merged_df = buckets.merge_changes(
                base_df, changes_df, self.keys, self.newest_by
            )
        return merged_df.where("_deleted IS NOT TRUE").select(*columns)

    def _is_key(self, key_values: Sequence | None) -> Column:
        if key_values is None:
            return lit(True)
        pairs = zip(self.keys, map(lit, key_values), strict=True)
        return buckets.build_key_filter(
            {name: v.cast(self.schema[name].dataType) for name, v in pairs}
        )

    def _settled_loads(self, table: AppendTable) -> list[str]:
        """Return the IDs of the version's bucketed loads, of which there is at most one."""
        metadata_paths = table.folder.matching(
            f"{LOAD_ID}=*/{buckets.BUCKET_METADATA_FILE}.json"
        )
        return [path.split("/")[0].partition("=")[2] for path in metadata_paths]

    def _compacted_bytes(self, table: AppendTable) -> int:
        return sum(
            table.load_folder(load).contents().bytes
            for load in self._settled_loads(table)
        )
