"""Encode records as topic messages and decode them, in batch or streaming queries.

Two producer versions share the topics: one writes ``close`` and ``title``, the other
``price`` and ``headline``. The decoders accept both schemas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    lit,
    timestamp_seconds,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tapewire.functions import strict_json
from tapewire.functions.times import format_instant, parse_date, parse_instant
from tapewire.operators.grouping import get_latest_per_key
from tapewire.schemas import (
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    NEWS_MESSAGE_SCHEMA,
    POST_MESSAGE_SCHEMA,
    QUOTE_MESSAGE_SCHEMA,
)

CORRUPT = "corrupt"

# Maps message fields to table columns where the names differ.
_FIELD_TO_COLUMN = {
    "date": "trade_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "source": "source_name",
}
_MAX_EPOCH_SECONDS = 253_402_300_799


def encode(records: DataFrame, schema: str, origin: Sequence[str] = ()) -> DataFrame:
    """Serialize records as keyless JSON messages with exactly the fields in ``schema``.

    The ``origin`` columns are sent as headers, so a message can be traced to its source record.
    """
    fields = [
        col(_FIELD_TO_COLUMN.get(field.name, field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema).fields
    ]
    headers = [
        expr for name in origin for expr in (lit(name), col(name).cast("string"))
    ]
    return records.select(
        strict_json.encode(*fields).alias("msg_value"),
        create_map(*headers).cast("map<string, string>").alias("msg_headers"),
    )


def encode_news_records(records: DataFrame) -> DataFrame:
    """Deduplicate archived news records and encode each as a message."""
    deduplicated_df = records.drop("fetched_at").distinct()
    formatted_df = deduplicated_df.withColumn(
        "published_at", format_instant("published_at")
    )
    return encode(formatted_df, NEWS_MESSAGE_SCHEMA, origin=["record_id"])


def decode_published_fields(messages: DataFrame, schema: str) -> DataFrame:
    """Invert ``encode``, adding each payload field under its table column name."""
    field_names = StructType.fromDDL(schema).names
    fields = {
        _FIELD_TO_COLUMN.get(name, name): _get_payload_field(name)
        for name in field_names
    }
    return parse_payload(messages, schema).withColumns(fields).drop("payload")


def get_origin_header(name: str, data_type: str = "bigint") -> Column:
    """Return the value of an origin header, cast to ``data_type``."""
    return try_element_at("msg_headers", lit(name)).cast(data_type).alias(name)


def parse_payload(messages: DataFrame, schema: str) -> DataFrame:
    """Add ``payload``, a struct of the ``schema`` fields; null unless the value is a JSON object."""
    return strict_json.decode(messages, "msg_value", "payload", schema)


def decode_prices(messages: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``price`` to every message; either may be null."""
    return _add_payload_fields(
        messages,
        "symbol STRING, price DOUBLE, close DOUBLE",
        symbol=_get_payload_field("symbol"),
        price=coalesce(_get_payload_field("price"), _get_payload_field("close")),
    )


def filter_valid_prices(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with both a symbol and a price."""
    return decode_prices(messages).where("symbol IS NOT NULL AND price IS NOT NULL")


def decode_headlines(messages: DataFrame) -> DataFrame:
    """Add ``headline`` and ``source_name`` to every message; either may be null."""
    return _add_payload_fields(
        messages,
        "headline STRING, title STRING, source STRING",
        headline=coalesce(_get_payload_field("headline"), _get_payload_field("title")),
        source_name=_get_payload_field("source"),
    )


def filter_valid_headlines(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with a headline."""
    return decode_headlines(messages).where("headline IS NOT NULL")


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Add the typed bar columns and a ``readable`` flag for whether the payload parsed."""
    return _add_payload_fields(
        messages,
        f"{QUOTE_MESSAGE_SCHEMA}, price DOUBLE",
        readable=col("payload").isNotNull(),
        symbol=_get_payload_field("symbol"),
        trade_date=parse_date(_get_payload_field("date")),
        open_price=_get_payload_field("open"),
        high_price=_get_payload_field("high"),
        low_price=_get_payload_field("low"),
        close_price=coalesce(_get_payload_field("close"), _get_payload_field("price")),
        volume=_get_payload_field("volume"),
    )


def decode_articles(messages: DataFrame) -> DataFrame:
    """Add the typed article columns and a ``readable`` flag for whether the payload parsed."""
    return _add_payload_fields(
        messages,
        f"{NEWS_MESSAGE_SCHEMA}, headline STRING",
        readable=col("payload").isNotNull(),
        headline=coalesce(_get_payload_field("headline"), _get_payload_field("title")),
        source_name=_get_payload_field("source"),
        published_at=parse_instant(_get_payload_field("published_at")),
        url=_get_payload_field("url"),
    )


def decode_posts(messages: DataFrame) -> DataFrame:
    """Add the typed post columns and a ``readable`` flag for whether the payload parsed."""
    epoch_seconds = _get_payload_field("created_utc")
    in_range = (epoch_seconds >= 0) & (epoch_seconds < _MAX_EPOCH_SECONDS + 1)
    return _add_payload_fields(
        messages,
        POST_MESSAGE_SCHEMA,
        readable=col("payload").isNotNull(),
        subreddit=_get_payload_field("subreddit"),
        title=_get_payload_field("title"),
        score=_get_payload_field("score"),
        url=_get_payload_field("url"),
        created_at=when(in_range, timestamp_seconds(floor(epoch_seconds))),
    )


def decode_as_variant(messages: DataFrame) -> DataFrame:
    """Add ``document``, the value parsed as a VARIANT; null if it is not valid JSON."""
    return strict_json.parse(messages, "msg_value", "document")


def explode_top_level_fields(messages: DataFrame) -> DataFrame:
    """Explode each JSON object message into one ``field_name``, ``value`` row per top-level field."""
    parsed_df = strict_json.parse(
        messages, "msg_value", "fields", "map<string, variant>"
    )
    return parsed_df.select(
        *messages.columns, explode("fields").alias("field_name", "value")
    )


def build_audit_entries(messages: DataFrame) -> DataFrame:
    """Return each message's position, JSON type and raw payload.

    Invalid JSON gets the type ``corrupt`` and a null payload.
    """
    raw_json = when(col("document").isNotNull(), col("msg_value").cast("string"))
    return decode_as_variant(messages).select(
        "topic",
        *MESSAGE_POSITION,
        coalesce(strict_json.infer_json_type(raw_json), lit(CORRUPT)).alias(
            "json_type"
        ),
        raw_json.alias("payload"),
    )


def get_latest_per_headline(messages: DataFrame) -> DataFrame:
    """Return the latest message for each headline, with the message count as ``write_count``."""
    headlines_df = filter_valid_headlines(messages).select(
        "headline", "source_name", *MESSAGE_ORDER
    )
    return get_latest_per_key(
        headlines_df, ["headline"], MESSAGE_ORDER, count("*").alias("write_count")
    )


def _get_payload_field(name: str) -> Column:
    return col("payload")[name]


def _add_payload_fields(
    messages: DataFrame, schema: str, **columns: Column
) -> DataFrame:
    return parse_payload(messages, schema).withColumns(columns).drop("payload")
