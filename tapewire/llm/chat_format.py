"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A control string inside a message must not be able to end the turn or impersonate another role.
To prevent this injection, a backslash is inserted after the first character of each control
string, and existing backslashes are doubled so that escaping is reversible. All logic is
implemented as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tapewire.llm.chat_layouts import ASSISTANT


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    The three delimiters and the ``reserved`` strings (the tokenizer's other special tokens) are
    escaped in roles and texts. Only text from the ``trained`` roles contributes to the loss.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self):
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash."
            )
        suffixes = {control[i:] for control in controls for i in range(1, len(control))}
        has_nested = sum(
            inner in outer for inner in controls for outer in controls
        ) > len(controls)
        if has_nested or any(
            control.startswith(suffix) for control in controls for suffix in suffixes
        ):
            raise ValueError(
                "Control strings must not overlap, or a text could complete one."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_char_pattern = "|".join(
            f"{_escape_regex(s[0])}(?={_escape_regex(s[1:])})" for s in self.controls
        )
        return regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns_of(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn(rendered_turn: Column) -> Column:
            body = substring_index(rendered_turn, self.turn_start, -1)
            role, text = (
                substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _escape_regex(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""

        def concat_spans(data: Column) -> Column:
            def slice_span(span: Column) -> Column:
                return substring(data, span["start"] + 1, span["end"] - span["start"])

            return array_join(
                transform(spans, lambda span: slice_span(span).cast("string")), ""
            )

        # Bind the text as a lambda argument so it is cast to binary once rather than per span.
        return self.unescape(
            transform(array(formatted.cast("binary")), concat_spans)[0]
        )


def apply_chat_template(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per conversation with its key, ``formatted`` text and ``loss_spans``.

    Each span is the UTF-8 byte range ``[start, end)`` of a trained turn's escaped text, excluding
    delimiters. Turns are sorted by ``order`` (nulls first), with ties broken by role, then text.
    A null role or text is treated as empty, and empty text still produces a turn. Rows are not
    deduplicated, and rows with a null key form a single conversation. Text is never truncated.
    Other columns are ignored, and empty input produces an empty DataFrame.

    Requires one shuffle. Each conversation becomes a single value, so it must fit in task memory.
    """
    role_expr, text_expr = (
        coalesce(col(name).cast("string"), lit("")) for name in (role, text)
    )
    input_df = turns_df.select(
        col(key).alias("key"),
        col(order).alias("at"),
        role_expr.alias("role"),
        text_expr.alias("text"),
    )
    turn_window = Window.partitionBy("key").orderBy("at", "role", "text")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_start, role_end, turn_end = map(lit, template.controls[:3])
    rendered_turn = concat(
        turn_start, template.escape(col("role")), role_end, "escaped", turn_end
    )
    text_end = F.sum(octet_length("marked")).over(cumulative_window) - len(
        template.turn_end.encode()
    )
    rendered_df = (
        input_df.repartition("key")
        .withColumn("escaped", template.escape(col("text")))
        .withColumns({"marked": rendered_turn, "size": octet_length("escaped")})
        .withColumn("end", text_end.cast("int"))
    )
    span = struct((col("end") - col("size")).alias("start"), "end")
    spans = collect_list(when(col("role").isin(*template.trained), span))
    sorted_turns = sort_array(collect_list(struct("end", "marked")))
    return rendered_df.groupBy(col("key").alias(key)).agg(
        array_join(sorted_turns["marked"], "").alias("formatted"),
        sort_array(spans).alias("loss_spans"),
    )


def _escape_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
