"""Builders for small test inputs: API responses, messages, DataFrames and data directories."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewire.operators.quotes import BAR_FIELDS, SERIES_KEY
from tapewire.schemas import (
    LANDED_TABLE_SCHEMAS,
    TOPIC_MESSAGE_SCHEMA,
    PRICE_TOPIC,
    TOPIC_CAPTURE_TABLES,
)

START = datetime(2024, 3, 9, tzinfo=timezone.utc)
TABLE_SCHEMAS = {
    **LANDED_TABLE_SCHEMAS,
    **dict.fromkeys(TOPIC_CAPTURE_TABLES.values(), TOPIC_MESSAGE_SCHEMA),
}
TERM_WEIGHTS = [
    ("surge", 1),
    ("strong", 1),
    ("record", 3),
    ("plunge", -1),
    ("loss", -1),
    ("fraud", -3),
]


def at(**delta: float) -> datetime:
    return START + timedelta(**delta)


def to_naive_datetime(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=None)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema or landed table name, padding short rows with nulls."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def land(data_dir: Path, table: str, rows: list[tuple]) -> None:
    """Append the rows to a landed table as one Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table], rows), table_dir / f"_{filename}"
    )
    (table_dir / f"_{filename}").rename(table_dir / filename)


def create_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every landed table. `sentiment_terms` defaults to TERM_WEIGHTS, the rest to empty."""
    for table in TABLE_SCHEMAS:
        land(
            data_dir,
            table,
            tables.get(table, TERM_WEIGHTS if table == "sentiment_terms" else []),
        )
    return str(data_dir)


def bar(close="10.5", volume="100", **overrides) -> dict:
    return {**dict(zip(BAR_FIELDS, ("10", "11", "9", close, volume))), **overrides}


def make_quote_body(series) -> str:
    return json.dumps({"Meta Data": {"2. Symbol": "IGNORED"}, SERIES_KEY: series})


def make_article(title="Shares surge", **overrides) -> dict:
    defaults = {
        "source": {"id": None, "name": "Wire"},
        "title": title,
        "url": "https://wire.example/1",
        "publishedAt": "2024-03-09T10:00:00Z",
    }
    return {**defaults, **overrides}


def news_body(articles) -> str:
    return json.dumps({"status": "ok", "articles": articles})


def message(
    offset: int, value, timestamp=START, partition=0, topic=PRICE_TOPIC
) -> tuple:
    """Build a topic message row. Dicts are serialized as JSON; bytes and None are unchanged."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return topic, partition, offset, timestamp, 0, None, payload
