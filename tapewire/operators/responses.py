"""Shared handling of quote and news responses, whose envelope contains either data or an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tapewire.functions import strict_json

# Reasons for rejecting a response instead of publishing it.
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
EMPTY_SERIES = "empty_series"
BAD_FIELD = "bad_field"

REJECTS_SCHEMA = (
    "feed STRING, response_id BIGINT, reason STRING, bad_article INT, details STRING"
)


def parse_envelope(responses: DataFrame, key: str) -> DataFrame:
    """Add ``content``, the JSON under the body's top-level key, and ``envelope_fault`` on failure."""
    parsed = strict_json.parse(
        responses, "body", "_reply", strict_json.object_schema(key)
    )
    content = col("_reply")[key]
    envelope_fault = when(col("_reply").isNull(), MALFORMED).when(
        content.isNull(), MISSING_KEY
    )
    return parsed.withColumns(
        {"content": content, "envelope_fault": envelope_fault}
    ).drop("_reply")


def extract_provider_details(reason: Column) -> Column:
    """Return the body of a well-formed response without data, which is the provider's error message."""
    return when(reason == MISSING_KEY, col("body"))


def filter_accepted(validation_results: DataFrame) -> DataFrame:
    return validation_results.where(col("reason").isNull())


def rejected(validation_results: DataFrame) -> DataFrame:
    return validation_results.where(col("reason").isNotNull())


def count_accepted_and_rejected(validation_results: DataFrame) -> tuple[int, int]:
    """Return the counts of accepted and rejected responses."""
    total_count, rejected_count = validation_results.agg(
        count("*"), count("reason")
    ).first()
    return total_count - rejected_count, rejected_count
