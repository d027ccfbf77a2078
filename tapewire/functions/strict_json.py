"""Strict RFC 8259 JSON parsing with no implicit type coercion.

``from_json`` is too permissive for feeds: it reads the number 42 as the string "42", cannot
distinguish a missing field from a null one, and lets one malformed field corrupt others. Documents
are parsed into Spark's VARIANT type instead, where a missing field is SQL null, a null field is a
variant null and every value retains its JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    left,
    lit,
    ltrim,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tapewire.functions.numbers import finite
from tapewire.functions.times import parse_instant

_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push a filter below the generator that produces its input.
    """
    return df.withColumn(col_name, explode_outer(array(value)))


def try_decode_utf8(value: Column) -> Column:
    """Cast a binary or string column to string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse(
    df: DataFrame, input_col: str, output_col: str, schema: str = "variant"
) -> DataFrame:
    """Parse a JSON column as ``schema``, yielding null for invalid JSON or a schema mismatch."""
    parsed_df = _parse_document(df, input_col, schema)
    return with_pushdown_barrier(parsed_df, output_col, col("_document")).drop(
        "_document"
    )


def decode(df: DataFrame, input_col: str, output_col: str, schema: str) -> DataFrame:
    """Decode JSON objects into a struct with the given schema.

    The struct is null unless the input is a JSON object. Each field is decoded independently and is
    null if it is missing, null or of the wrong JSON type.
    """
    fields = StructType.fromDDL(schema).fields
    parsed_df = _parse_document(
        df, input_col, object_schema(*(field.name for field in fields))
    )
    document = col("_document")
    typed_fields = [
        _CONVERTERS_BY_TYPE[field.dataType.simpleString()](document[field.name]).alias(
            field.name
        )
        for field in fields
    ]
    decoded = when(document.isNotNull(), struct(*typed_fields))
    return with_pushdown_barrier(parsed_df, output_col, decoded).drop("_document")


def _parse_document(df: DataFrame, input_col: str, schema: str) -> DataFrame:
    """Add a ``_document`` column, which is null if the JSON is invalid or exceeds Spark's limits.

    The limits are roughly 1,000 nesting levels, 1,000 digits per number, 50,000 characters per key
    and 20 million per string. Rows over them are rejected or quarantined like any malformed row.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, parse
    # "[<text>,<hash of text>]" and check that the second element is the hash.
    sentinel = xxhash64(input_col)
    wrapped_json = concat(
        lit("["), try_decode_utf8(col(input_col)), lit(","), sentinel, lit("]")
    )
    is_fully_parsed = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_sealed", try_parse_json(wrapped_json))
        .withColumn(
            "_document",
            when(is_fully_parsed, try_variant_get("_sealed", "$[0]", schema)),
        )
        .drop("_sealed")
    )


def encode(*fields: Column | str) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def object_schema(*field_names: str) -> str:
    """Build a struct schema that extracts only the named fields of a JSON object, as variants."""
    return "struct<{}>".format(", ".join(f"`{name}`: variant" for name in field_names))


def reshape(value: Column, schema: str) -> Column:
    """Cast a variant to a struct, array or map, returning null on a schema mismatch."""
    return try_variant_get(value, "$", schema)


def members(value: Column) -> Column:
    return reshape(value, "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: "object", "array", "string", "number", "boolean" or "null"."""
    return infer_json_type(to_json(value))


def infer_json_type(json_text: Column) -> Column:
    """Infer the JSON type from the first non-whitespace character. The input must be valid JSON."""
    first_char = left(ltrim(json_text, lit(" \t\r\n")), lit(1))
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number(value: Column) -> Column:
    is_number = left(schema_of_variant(value), lit(3)).isin("BIG", "DEC", "DOU")
    return when(is_number, finite(value.try_cast("double")))


def integer(value: Column) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def coerce_number(value: Column) -> Column:
    text = value.try_cast("string")
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def coerce_integer(value: Column) -> Column:
    text = string(value)
    return coalesce(
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")), integer(value)
    )


_CONVERTERS_BY_TYPE = {
    "string": string,
    "double": number,
    "bigint": integer,
    "timestamp": lambda value: parse_instant(string(value)),
}
