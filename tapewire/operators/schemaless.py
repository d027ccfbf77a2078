"""Reading messages whose shape nobody has declared: value by value, or under a merged schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    flatten,
    inline_outer,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    schema_of_variant_agg,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tapewire.functions import strict_json
from tapewire.operators.messages import decode_as_variant

LEAF_COLUMNS = (
    "field_name",
    "path",
    "depth",
    "json_type",
    "string_value",
    "number_value",
    "boolean_value",
)

_NODE_ARRAY_TYPE = (
    "array<struct<field_name: string, path: string, depth: int, value: variant>>"
)
# How the types of a merged schema are spelt in a table's. A field that was always null is open.
_TYPE_REPLACEMENTS = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "VARIANT"}


def leaves(messages: DataFrame) -> DataFrame:
    """One row for each value that holds no other, in batch or on a stream, without a shuffle.

    ``path`` reads like ``$.quotes[0]["1. open"]``, ``depth`` counts its steps, and ``field_name``
    is the top-level member that it lies in. A message that is a bare value has the path ``$``.
    """
    # Most messages are flat objects, so their members are taken out in generated code first, and
    # only those that hold further values are walked.
    document = col("document")
    members = col("members")
    opened = decode_as_variant(messages).where(document.isNotNull())
    opened = opened.withColumn("members", strict_json.members(document))
    unopened = when(size(members) > 0, None).otherwise(document)
    rows = opened.withColumn("document", unopened).select("*", explode_outer(members))
    root = _build_node(lit(None).cast("string"), lit("$"), lit(0), document)
    start = when(
        document.isNull(), _build_member_node(root, col("key"), col("value"))
    ).otherwise(root)
    rows = strict_json.with_pushdown_barrier(rows, "start", start).select(
        *messages.columns, "start"
    )
    rows = rows.select(*messages.columns, inline_outer(_collect_leaves(col("start"))))
    value, kind = col("value"), col("json_type")
    typed = {
        "string_value": strict_json.string(value),
        "number_value": strict_json.number(value),
        "boolean_value": when(kind == "boolean", value.try_cast("boolean")),
    }
    rows = rows.withColumn("json_type", strict_json.json_type(value))
    return rows.withColumns(typed).drop("value")


def infer_merged_schemas(messages: DataFrame) -> DataFrame:
    """Each topic's ``object_count`` and the ``merged_schema`` that all those objects fit.

    Numbers are widened, and a field whose values are of different kinds has the type VARIANT. The
    schema grows with the number of different names, and is merged in each task before the shuffle.
    """
    objects = decode_as_variant(messages).where(
        strict_json.members(col("document")).isNotNull()
    )
    return objects.groupBy("topic").agg(
        count("*").alias("object_count"),
        schema_of_variant_agg("document").alias("merged_schema"),
    )


def parse_merged_payload(messages: DataFrame, merged_schema: str) -> DataFrame:
    """Add ``payload``, each message as nested structs and arrays; null unless it is an object."""
    table_type = re.sub(
        r"`[^`]*`|OBJECT<>?|\bVOID\b(?!:)",
        lambda word: _TYPE_REPLACEMENTS.get(word[0], word[0]),
        merged_schema,
    )
    return strict_json.parse(messages, "msg_value", "payload", table_type)


def _collect_leaves(top: Column) -> Column:
    """The leaves at or below a node, a level at a time. Levels beyond its depth cost nothing."""
    none = array().cast(_NODE_ARRAY_TYPE)

    def sorted_out(opened: Column, settled: Column) -> Column:
        ends = F.filter(opened, lambda entry: size(entry["children"]) == 0)["node"]
        return _build_traversal_state(
            flatten(opened["children"]), concat(settled, ends)
        )

    def descend(state: Column, _: Column) -> Column:
        def opened(node: Column) -> Column:
            children = coalesce(_get_children(node), none)
            return struct(node.alias("node"), children.alias("children"))

        # As the argument of a function, the level is opened once although it is read twice.
        level = array(transform(state["open"], opened))
        after = transform(level, lambda entries: sorted_out(entries, state["leaves"]))[
            0
        ]
        return when(size(state["open"]) > 0, after).otherwise(state)

    # No value is deeper than it has opening brackets.
    levels = sequence(lit(0), regexp_count(to_json(top["value"]), lit(r"[\[{]")))
    alone = array(top).cast(_NODE_ARRAY_TYPE)
    below = aggregate(levels, _build_traversal_state(alone, none), descend)["leaves"]
    return when(_get_children(top).isNull(), alone).otherwise(below)


def _build_traversal_state(still_open: Column, found: Column) -> Column:
    return struct(still_open.alias("open"), found.alias("leaves"))


def _get_children(node: Column) -> Column:
    """Null for a node that is neither an object nor an array."""

    def member(entry: Column) -> Column:
        return _build_member_node(node, entry["key"], entry["value"])

    def element(value: Column, index: Column) -> Column:
        path = concat(node["path"], lit("["), index.cast("string"), lit("]"))
        return _build_node(node["field_name"], path, node["depth"] + 1, value)

    return coalesce(
        transform(map_entries(strict_json.members(node["value"])), member),
        transform(strict_json.reshape(node["value"], "array<variant>"), element),
    )


def _build_member_node(parent: Column, name: Column, value: Column) -> Column:
    quoted = concat(lit('["'), regexp_replace(name, r'["\\]', r"\\$0"), lit('"]'))
    step = when(name.rlike(r"\A[A-Za-z_]\w*\z"), concat(lit("."), name)).otherwise(
        quoted
    )
    field_name = when(parent["depth"] == 0, name).otherwise(parent["field_name"])
    return _build_node(
        field_name, concat(parent["path"], step), parent["depth"] + 1, value
    )


def _build_node(
    field_name: Column, path: Column, depth: Column, value: Column
) -> Column:
    columns = {"field_name": field_name, "path": path, "depth": depth, "value": value}
    return struct(*(column.alias(name) for name, column in columns.items()))
