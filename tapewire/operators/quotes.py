"""Parse quote provider responses into typed quotes. Only building the history needs a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    explode,
    expr,
    is_variant_null,
    lit,
    map_keys,
    size,
    struct,
    try_element_at,
    when,
)

from tapewire.functions import strict_json
from tapewire.functions.times import parse_date
from tapewire.operators import responses as envelope
from tapewire.operators.grouping import get_latest_per_key, join_lookup_table
from tapewire.schemas import BAR_COLUMNS, PRICE_COLUMNS

# The provider's JSON keys for the daily series and the bar fields (in BAR_COLUMNS order),
# and the symbol used when a request does not specify one.
SERIES_KEY = "Time Series (Daily)"
BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
DEFAULT_SYMBOL = "IBM"


def fill_default_symbol(responses: DataFrame) -> DataFrame:
    return responses.withColumn("symbol", coalesce("symbol", lit(DEFAULT_SYMBOL)))


def filter_valid_requests(responses: DataFrame) -> DataFrame:
    """Fill null symbols with the default and drop responses whose requested symbol is empty."""
    return fill_default_symbol(responses).where(col("symbol") != "")


def add_latest_bar(responses: DataFrame) -> DataFrame:
    """Add ``trade_date``, the lexicographically greatest series key, and its unvalidated ``bar``."""
    return (
        envelope.parse_envelope(responses, SERIES_KEY)
        .withColumn("series", strict_json.members(col("content")))
        .withColumn("trade_date", array_max(map_keys("series")))
        .withColumn("bar", try_element_at("series", col("trade_date")))
    )


def judge_responses(responses: DataFrame) -> DataFrame:
    """Validate each response and return one row with its latest quote or a rejection ``reason``.

    Older bars are ignored and never used as a fallback for an invalid latest bar, because
    reporting a stale price as current is worse than reporting no price.
    """
    bars = _add_bar_columns(add_latest_bar(fill_default_symbol(responses)))
    is_empty_series = is_variant_null("content") | (size("series") == 0)
    reason = (
        when(col("symbol") == "", envelope.BAD_FIELD)
        .when(col("envelope_fault").isNotNull(), col("envelope_fault"))
        .when(is_empty_series, envelope.EMPTY_SERIES)
        .when(~_is_complete_bar(), envelope.BAD_FIELD)
    )
    return strict_json.with_pushdown_barrier(bars, "reason", reason).select(
        lit("quotes").alias("feed"),
        "response_id",
        "symbol",
        "fetched_at",
        "trade_date",
        *BAR_COLUMNS,
        "reason",
        lit(None).cast("int").alias("bad_article"),
        envelope.extract_provider_details(col("reason")).alias("details"),
    )


def select_accepted_quotes(validation_results: DataFrame) -> DataFrame:
    columns = ["response_id", "symbol", "fetched_at", "trade_date", *BAR_COLUMNS]
    return envelope.filter_accepted(validation_results).select(*columns)


def build_daily_history(responses: DataFrame) -> DataFrame:
    """Extract the valid bars from all responses, keeping the latest fetch per symbol and day."""
    bars = envelope.parse_envelope(filter_valid_requests(responses), SERIES_KEY).select(
        "symbol",
        "fetched_at",
        "response_id",
        explode(strict_json.members(col("content"))).alias("day", "bar"),
    )
    valid_bars = (
        _add_bar_columns(bars)
        .withColumn("trade_date", parse_date(col("day")))
        .where(col("trade_date").isNotNull() & _is_complete_bar())
        .select("symbol", "trade_date", *BAR_COLUMNS, "response_id", "fetched_at")
    )
    return get_latest_per_key(
        valid_bars,
        ["symbol", "trade_date"],
        ["fetched_at", "response_id"],
        count("*").alias("times_seen"),
    ).drop("fetched_at")


def find_unpublished_quotes(quotes: DataFrame, published: DataFrame) -> DataFrame:
    """Return the quotes with no match in ``published`` on symbol and trade_date."""
    join_keys = ["symbol", "trade_date"]
    return join_lookup_table(
        quotes, published.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _add_bar_columns(df: DataFrame) -> DataFrame:
    bar_schema = strict_json.object_schema(*BAR_FIELDS)
    *prices, volume = (col("_fields")[name] for name in BAR_FIELDS)
    values = struct(
        *(
            strict_json.coerce_number(price).alias(name)
            for price, name in zip(prices, PRICE_COLUMNS)
        ),
        strict_json.coerce_integer(volume).alias("volume"),
    )
    parsed = df.withColumn("_fields", strict_json.reshape(col("bar"), bar_schema))
    typed = strict_json.with_pushdown_barrier(parsed, "_values", values)
    return typed.select(*df.columns, "_values.*")


def _is_complete_bar() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in BAR_COLUMNS))
