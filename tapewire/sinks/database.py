"""Exactly-once appends to a relational table over JDBC.

Spark's JDBC writer commits each partition separately, so a failed job leaves partial data and a
task retried after its commit writes duplicates. Each load is therefore written to its own staging
table first, where its row count is validated. It is then copied in chunks of bounded size, each in
the same transaction as its ledger entry, so retrying a failed load inserts only the missing
chunks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from tapewire.folders import Folder, cached
from tapewire.sinks.tables import validate_load_id, new_load_id, create_empty_df

# Stores each row's hash bucket, which is used to partition loads and reads evenly.
BUCKET_COLUMN = "row_bucket"
_NUM_BUCKETS = 2**16
_UNHASHABLE_TYPES = ("map", "struct", "array", "variant")


@dataclass(frozen=True)
class Database:
    """A JDBC URL and credentials. At most ``connections`` tasks connect concurrently.

    Set ``jdbc_class`` when Java cannot resolve the driver class from the URL alone, for example
    when the driver jar is supplied with ``--jars``.
    """

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    jdbc_class: str | None = None

    @classmethod
    def embedded(cls, folder: Folder) -> Database:
        """Create an in-process Derby database for experimenting in local mode."""
        spark = folder.spark
        location = urlparse(folder.uri())
        is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
        if not is_local_mode or location.scheme != "file":
            raise ValueError(
                "Executors cannot reach an embedded database; give a database_url."
            )
        folder.create()
        path = unquote(location.path)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        return cls(spark, f"jdbc:derby:{path}/market;create=true")

    def login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._access(table)).mode(mode)
        writer.options(numPartitions=self.connections, batchsize=10000).save()

    def read(self, table: str, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._access(table))
        return reader.options(fetchsize=10000, **options).load()

    def quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def add_column(self, table: str, column: StructField) -> None:
        sql = self.spark._jvm.org.apache.spark.sql
        data_type = sql.types.DataType.fromJson(column.dataType.json())
        jdbc_type = sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect()
        )
        definition = f"{self.quoted(column.name)} {jdbc_type.databaseTypeDefinition()}"
        with self.transaction() as statement:
            statement.executeUpdate(f"ALTER TABLE {table} ADD COLUMN {definition}")

    def has_table(self, table: str) -> bool:
        try:
            self.read(table)
        except (Py4JJavaError, PySparkException):
            return False
        return True

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.login().items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _access(self, table: str) -> dict[str, str]:
        driver_option = {"driver": self.jdbc_class} if self.jdbc_class else {}
        return {"url": self.url, "dbtable": table, **self.login(), **driver_option}


class _DuplicateStagingError(Exception):
    """The staging table contains duplicate rows because a task ran twice."""


class DatabaseTable:
    """An append-only table, created along with its ``<name>_ledger`` table if it does not exist.

    Missing columns are added to an existing table and are null for existing rows. Writers with
    different schemas can therefore share a table, regardless of which one creates it.
    """

    staging_attempts = 3
    rows_per_commit = 1_000_000

    def __init__(self, database: Database, name: str, schema: str):
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self._stored = StructType.fromDDL(f"{schema}, {BUCKET_COLUMN} INT")
        self._ledger = f"{name}_ledger"
        self._last_count: dict[str, int] = {}
        database.write(create_empty_df(database.spark, self._stored), name, "ignore")
        existing_columns = {column.lower() for column in database.read(name).columns}
        for column in self._stored:
            if column.name.lower() not in existing_columns:
                database.add_column(name, column)
        if not database.has_table(self._ledger):
            with database.transaction() as statement:
                statement.executeUpdate(
                    f"CREATE TABLE {self._ledger} (load_id VARCHAR(255) NOT NULL PRIMARY KEY)"
                )

    def has(self, load_id: str) -> bool:
        query = f"SELECT 1 FROM {self._ledger} WHERE load_id = '{validate_load_id(load_id)}'"
        with self.database.transaction() as statement:
            return statement.executeQuery(query).next()

    def rows_in(self, load_id: str) -> int | None:
        """Return a load's staged row count, or None unless it is this instance's latest load."""
        return self._last_count.get(load_id)

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append the rows, projected to the table schema, unless the load is already committed.

        Extra columns only feed the bucket hash, which spreads out otherwise identical rows.
        """
        load_id = load_id or new_load_id()
        if self.has(load_id):
            return
        hash_cols = [
            f.name
            for f in rows.schema
            if f.dataType.typeName() not in _UNHASHABLE_TYPES
        ]
        rows = rows.withColumn(BUCKET_COLUMN, pmod(xxhash64(*hash_cols), _NUM_BUCKETS))
        rows = rows.select(*(col(f.name).cast(f.dataType) for f in self._stored.fields))
        with cached(rows):
            for attempts_left in reversed(range(self.staging_attempts)):
                try:
                    return self._stage_and_commit(rows, load_id)
                except _DuplicateStagingError:
                    if not attempts_left:
                        raise

    def read(self) -> DataFrame:
        """Read the table in evenly sized partitions, one per allowed connection."""
        partition_options = {
            "lowerBound": 0,
            "upperBound": _NUM_BUCKETS,
            "numPartitions": self.database.connections,
        }
        df = self.database.read(
            self.name, partitionColumn=BUCKET_COLUMN, **partition_options
        )
        return df.select(*self.schema.names)

    def _stage_and_commit(self, df: DataFrame, load_id: str) -> None:
        database = self.database
        staging_table = f"{self.name}_{uuid.uuid4().hex[:16]}"
        database.write(
            create_empty_df(database.spark, self._stored),
            staging_table,
            "errorifexists",
        )
        try:
            source_count = df.count()
            database.write(df, staging_table, "append")
            with database.transaction() as statement:
                result_set = statement.executeQuery(
                    f"SELECT COUNT(*) FROM {staging_table}"
                )
                staged_count = result_set.next() and result_set.getLong(1)
            if staged_count != source_count:
                raise _DuplicateStagingError(
                    f"{source_count} rows were sent but {staged_count} were staged."
                )
            self._commit(
                staging_table,
                load_id,
                parts=max(1, math.ceil(source_count / self.rows_per_commit)),
            )
            self._last_count = {load_id: staged_count}
        finally:
            with database.transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _commit(self, staging_table: str, load_id: str, parts: int) -> None:
        """Copy bucket ranges in parallel, then commit the final range under the load's own ID."""
        columns = ", ".join(map(self.database.quoted, self._stored.names))
        bucket_col = self.database.quoted(BUCKET_COLUMN)
        if parts > 1:
            with self.database.transaction() as statement:
                statement.executeUpdate(
                    f"CREATE INDEX {staging_table}_parts ON {staging_table} ({bucket_col})"
                )

        def copy_part(part: int) -> None:
            part_id = (
                load_id if part == parts - 1 else f"{load_id}-part-{part}-of-{parts}"
            )
            if self.has(part_id):
                return
            lower_bound, upper_bound = (
                _NUM_BUCKETS * i // parts for i in (part, part + 1)
            )
            with self.database.transaction() as statement:
                statement.executeLargeUpdate(
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table} "
                    f"WHERE {bucket_col} >= {lower_bound} AND {bucket_col} < {upper_bound}"
                )
                statement.executeUpdate(
                    f"INSERT INTO {self._ledger} VALUES ('{part_id}')"
                )

        with ThreadPoolExecutor(self.database.connections) as pool:
            list(pool.map(copy_part, range(parts - 1)))
        copy_part(parts - 1)
