"""Normalize chat records from different layouts into canonical turns using schema fingerprints.

A record's fingerprint is the hash of its nested field paths. Even a large corpus has few distinct
fingerprints, so layouts are matched once per fingerprint and the result is joined back to the
records. Layouts are declarative: they specify the paths that hold roles and texts. All logic is
implemented as DataFrame expressions.

Paths are dot-separated field names, and ``[]`` matches every element of an array.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    flatten,
    lit,
    map_entries,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StructType, VariantType

from tapewire.functions import strict_json
from tapewire.llm.frames import create_persistent_scratch
from tapewire.operators.grouping import join_lookup_table

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_ARRAY_WILDCARD = "[]"
_FIELD_NAME_PATTERN = r"[^.\[\]]+"
_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleRule:
    """Rule that emits one fixed-role turn, joining the values at ``texts`` with blank lines.

    No turn is emitted if all of the values are missing or null.
    """

    role: str
    texts: tuple[str, ...]

    def reads(self) -> list[str]:
        return list(self.texts)

    def turns(self, record: Column) -> Column:
        parts = concat(*(_texts_at(record, path) for path in self.texts))
        text = array_join(array_remove(parts, ""), "\n\n")
        return when(size(parts) > 0, array(_turn_struct(lit(self.role), text)))


@dataclass(frozen=True)
class MessageListRule:
    """Rule that emits one turn per message object at the path ``at``.

    ``role``, ``texts`` and ``calls`` are paths relative to the message. Texts are concatenated, and
    roles not in ``aliases`` are left unchanged. The objects at ``calls`` (tool calls and their
    results) are appended as one JSON line each, with fields sorted by name.
    """

    at: str
    role: str
    texts: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)
    calls: tuple[str, ...] = ()

    def reads(self) -> list[str]:
        return [
            f"{self.at}.{path}".lstrip(".")
            for path in (self.role, *self.texts, *self.calls)
        ]

    def turns(self, record: Column) -> Column:
        def build_turn(message: Column) -> Column:
            role = array_join(_texts_at(message, self.role), "")
            if self.aliases:
                aliases = create_map(
                    *(lit(x) for pair in self.aliases.items() for x in pair)
                )
                role = coalesce(try_element_at(aliases, role), role)
            parts = concat(*(_texts_at(message, path) for path in self.texts))
            text = array_join(parts, "")
            if self.calls:
                calls = (
                    transform(_objects_at(message, path), _as_json)
                    for path in self.calls
                )
                text = array_join(array_remove(concat(array(text), *calls), ""), "\n")
            return _turn_struct(role, text)

        return transform(_objects_at(record, self.at), build_turn)


@dataclass(frozen=True)
class ChatLayout:
    """Layout that matches records containing all ``paths`` and applies ``rules`` in order."""

    name: str
    paths: tuple[str, ...]
    rules: tuple[FixedRoleRule | MessageListRule, ...]

    def reads(self) -> list[str]:
        """Return the field paths that the rules read, including their ancestor paths."""
        paths = [path for rule in self.rules for path in rule.reads()]
        return sorted(
            {
                path[: match.end()]
                for path in paths
                for match in re.finditer(_FIELD_NAME_PATTERN, path)
            }
        )

    def turns(self, record: Column) -> Column:
        return flatten(
            array_compact(array(*(rule.turns(record) for rule in self.rules)))
        )


def _question_answer_layout(
    name: str, question_paths: tuple[str, ...], answer_path: str
) -> ChatLayout:
    system_rule = FixedRoleRule(SYSTEM, ("system", "system_prompt"))
    rules = (
        system_rule,
        FixedRoleRule(USER, question_paths),
        FixedRoleRule(ASSISTANT, (answer_path,)),
    )
    return ChatLayout(name, (question_paths[0], answer_path), rules)


# Layouts for common instruction and chat formats. The first matching layout is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (
            FixedRoleRule(SYSTEM, ("system",)),
            MessageListRule(
                "messages[]",
                "role",
                ("content", "content[].text"),
                calls=("function_call", "tool_calls[].function"),
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            FixedRoleRule(SYSTEM, ("system",)),
            MessageListRule(
                "conversations[]", "from", ("value",), {"human": USER, "gpt": ASSISTANT}
            ),
        ),
    ),
    ChatLayout(
        "parts",
        ("contents[].role", "contents[].parts"),
        (
            MessageListRule(
                "contents[]",
                "role",
                ("parts[].text",),
                {"model": ASSISTANT},
                calls=("parts[].functionCall", "parts[].functionResponse"),
            ),
        ),
    ),
    _question_answer_layout("instruction_output", ("instruction", "input"), "output"),
    _question_answer_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _question_answer_layout("prompt_completion", ("prompt",), "completion"),
    _question_answer_layout("question_answer", ("question",), "answer"),
    ChatLayout("turn", ("role", "text"), (MessageListRule("", "role", ("text",)),)),
)


def profile_layouts(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    record: str = "record",
) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, ``n_records`` and matching ``layout``.

    ``layout`` is null if none matches. Paths are extracted to the maximum depth needed to match any
    layout. Records that are null or not JSON objects share the fingerprint of an empty path list.
    Use this to find out which layouts a new corpus still needs.
    """
    layout_matches = [
        when(size(array_except(lit(list(layout.paths)), "paths")) == 0, layout.name)
        for layout in layouts
    ]
    return (
        _with_schema_fingerprint(
            records_df.select(col(record).alias("record")), layouts
        )
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("n_records"))
        .withColumn("layout", coalesce(*layout_matches))
    )


def find_unmapped_fields(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    record: str = "record",
) -> DataFrame:
    """Return each ``path`` that the matched ``layout`` ignores, with its count (``n_records``).

    A matching layout can still drop content, such as a reasoning field next to each answer, so
    check this before training on a new corpus. Path depth is the same as in ``profile_layouts``.
    All paths of unmatched records are listed under a null layout. Null, empty or malformed records
    have no paths, duplicate rows are each counted, and empty input produces no rows.
    """
    mapped_paths = [
        when(col("layout") == layout.name, lit(layout.reads())) for layout in layouts
    ]
    unmapped_paths = coalesce(array_except("paths", coalesce(*mapped_paths)), "paths")
    return (
        profile_layouts(records_df, layouts, record=record)
        .withColumn("path", explode(unmapped_paths))
        .groupBy("layout", "path")
        .agg(F.sum("n_records").alias("n_records"))
    )


def normalize_records(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    key: str = "conv_id",
    order: str | None = None,
    record: str = "record",
) -> DataFrame:
    """Normalize each record to ``conv_id``, ``position`` (from ``order``), ``layout``, ``turns``.

    Records may be JSON strings, variants, structs or maps. Null, empty, malformed and unmatched
    records are retained with null ``layout`` and ``turns``. A null or missing role or text becomes
    an empty string, and numbers and booleans are converted to their JSON text. Text is never
    truncated, but Spark cannot parse a JSON string longer than 20 million characters. Rows are not
    deduplicated. Other columns and unknown fields are ignored, and empty input produces an empty
    DataFrame.

    The fingerprint lookup table is materialized before the join, so Spark knows its size and
    broadcasts it only if it is small. In that case the records are not shuffled.
    """
    if len({layout.name for layout in layouts}) < max(len(layouts), 1):
        raise ValueError(
            "There must be at least one layout, and each needs a name of its own."
        )
    input_df = records_df.select(
        col(key).alias("conv_id"),
        (col(order) if order else lit(0)).alias("position"),
        col(record).alias("record"),
    )
    lookup_df = (
        profile_layouts(input_df, layouts).select("fingerprint", "layout").dropna()
    )
    lookup_df = create_persistent_scratch(records_df.sparkSession).write(
        lookup_df.hint("rebalance")
    )
    turn_exprs = [
        when(col("layout") == layout.name, layout.turns(col("record")))
        for layout in layouts
    ]
    return join_lookup_table(
        _with_schema_fingerprint(input_df, layouts), lookup_df, ["fingerprint"]
    ).select(
        "conv_id",
        "position",
        "layout",
        coalesce(*turn_exprs).cast(_TURNS_SCHEMA).alias("turns"),
    )


def explode_turns(normalized_df: DataFrame) -> DataFrame:
    """Explode normalized records to one row per turn: ``conv_id``, ``turn``, ``role``, ``text``.

    ``turn`` sorts by record position, then by index within the record. Multi-turn records with the
    same position use a hash as a tiebreaker so that their turns do not interleave. Records without
    a layout produce no turns, so check for those first if a conversation can span records.
    """
    turns_df = strict_json.with_pushdown_barrier(normalized_df, "turns", col("turns"))
    turns_df = turns_df.withColumn("tie", when(size("turns") > 1, xxhash64("turns")))
    exploded_df = turns_df.select(
        "conv_id", "position", "tie", posexplode("turns").alias("at", "said")
    )
    return exploded_df.select(
        "conv_id", struct("position", "tie", "at").alias("turn"), "said.*"
    )


def _with_schema_fingerprint(df: DataFrame, layouts: Sequence[ChatLayout]) -> DataFrame:
    """Convert ``record`` to a variant and add its sorted ``paths`` and their ``fingerprint``."""
    record_type = df.schema["record"].dataType
    if isinstance(record_type, StructType | MapType):
        # to_json drops null struct fields, which in a mixed-layout table belong to other layouts.
        df = df.withColumn("record", to_json("record"))
    if not isinstance(record_type, VariantType):
        df = strict_json.parse(df.withColumnRenamed("record", "raw"), "raw", "record")
    max_depth = max(
        len(_split_path(path)) for layout in layouts for path in layout.paths
    )
    paths = array_sort(
        array_distinct(_nested_field_paths(col("record"), None, max_depth))
    )
    paths_df = df.drop("raw").withColumn("paths", paths)
    return paths_df.withColumn("fingerprint", unhex(sha2(to_json("paths"), 256)))


def _nested_field_paths(value: Column, path: Column | None, depth: int) -> Column:
    """Return the field paths up to ``depth`` levels below ``value``, prefixed with ``path``."""
    empty_array = array().cast("array<string>")
    if depth == 0:
        return empty_array

    def get_member_paths(member: Column) -> Column:
        escaped_name = regexp_replace(member["key"], r"[.\[\\]", r"\\$0")
        member_path = (
            escaped_name if path is None else concat(path, lit("."), escaped_name)
        )
        return concat(
            array(member_path),
            _nested_field_paths(member["value"], member_path, depth - 1),
        )

    def get_element_paths(element: Column) -> Column:
        return _nested_field_paths(
            element, concat(path, lit(_ARRAY_WILDCARD)), depth - 1
        )

    path_exprs = [
        flatten(transform(map_entries(strict_json.members(value)), get_member_paths))
    ]
    if path is not None and depth > 1:
        path_exprs.append(flatten(transform(_array_elements(value), get_element_paths)))
    return coalesce(*path_exprs, empty_array)


def _split_path(path: str) -> list[str]:
    return re.findall(r"\[\]|[^.\[]+", path)


def _array_elements(value: Column) -> Column:
    return strict_json.reshape(value, "array<variant>")


def _values_at(value: Column, path: str) -> Column:
    """Return all values at a path within a variant, in document order."""

    def resolve_segment(values: Column, segment: str) -> Column:
        if segment == _ARRAY_WILDCARD:
            return flatten(array_compact(transform(values, _array_elements)))
        return array_compact(
            transform(
                values, lambda x: try_variant_get(x, f"$['{segment}']", "variant")
            )
        )

    values = array(value)
    for segment in _split_path(path):
        values = resolve_segment(values, segment)
    return values


def _objects_at(value: Column, path: str) -> Column:
    return F.filter(
        _values_at(value, path), lambda x: strict_json.members(x).isNotNull()
    )


def _as_json(value: Column) -> Column:
    return to_json(value)


def _texts_at(value: Column, path: str) -> Column:
    """Return the non-null scalar values at a path, cast to strings."""

    def scalar_to_string(item: Column) -> Column:
        is_scalar = strict_json.members(item).isNull() & _array_elements(item).isNull()
        return when(is_scalar, item.try_cast("string"))

    return array_compact(transform(_values_at(value, path), scalar_to_string))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
