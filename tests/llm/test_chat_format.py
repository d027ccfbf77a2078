"""Tests for chat layouts, templates and loss masks. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, from_json, lit, parse_json, schema_of_json

from tapewire.llm import chat_format, chat_layouts, jobs
from tapewire.llm.chat_format import ChatTemplate
from tapewire.llm.chat_layouts import ChatLayout, MessageListRule
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.chats import (
    TURN_SCHEMA,
    reference_format_report,
    group_turns_by_conversation,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id

RECORD_SCHEMA = "conv_id long, record string"
QA_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in QA_TURNS]
SHAREGPT_MESSAGES = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
CONTENT_BLOCKS = [{"type": "text", "text": "a"}, {"type": "image"}, {"text": "b"}]
TOOL_CALL = {"name": "price", "args": {"symbol": "A"}}
TOOL_CALL_JSON = '{"args":{"symbol":"A"},"name":"price"}'
TOOL_CALL_MESSAGES = [
    {"role": "assistant", "content": None, "tool_calls": [{"function": TOOL_CALL}] * 2},
    {"role": "assistant", "content": "A", "function_call": TOOL_CALL},
    {"role": "assistant", "content": "A", "function_call": None, "tool_calls": []},
]
TOOL_CALL_TURNS = [
    ("assistant", text)
    for text in (f"{TOOL_CALL_JSON}\n{TOOL_CALL_JSON}", f"A\n{TOOL_CALL_JSON}", "A")
]
CASES = [
    ({"messages": TOOL_CALL_MESSAGES}, "messages", TOOL_CALL_TURNS),
    (
        {
            "contents": [
                {"role": "model", "parts": [{"text": "A"}, {"functionCall": TOOL_CALL}]}
            ]
        },
        "parts",
        TOOL_CALL_TURNS[1:2],
    ),
    ({"messages": MESSAGES}, "messages", QA_TURNS),
    ({"system": "S", "messages": MESSAGES}, "messages", [("system", "S"), *QA_TURNS]),
    ({"prompt": "x", "completion": "y", "messages": MESSAGES}, "messages", QA_TURNS),
    (
        {"messages": [{"role": "user", "content": CONTENT_BLOCKS}]},
        "messages",
        [("user", "ab")],
    ),
    (
        {"messages": [{"role": None}, 7, None, {"role": "x"}]},
        "messages",
        [("", ""), ("x", "")],
    ),
    ({"conversations": SHAREGPT_MESSAGES, "meta": {"a": [1]}}, "speakers", QA_TURNS),
    (
        {"contents": [{"role": "model", "parts": CONTENT_BLOCKS}]},
        "parts",
        [("assistant", "ab")],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction_output", QA_TURNS),
    (
        {"response": "A", "context": "C", "instruction": "Q"},
        "instruction_response",
        [("user", "Q\n\nC"), ("assistant", "A")],
    ),
    ({"prompt": "", "completion": None}, "prompt_completion", [("user", "")]),
    (
        {"question": "Q", "answer": 42},
        "question_answer",
        [("user", "Q"), ("assistant", "42")],
    ),
    ({"role": "user", "text": '{"a": [1]}'}, "turn", [("user", '{"a": [1]}')]),
    ({"messages[].role": "user"}, None, None),
    ({"wrapped": {"messages": MESSAGES}}, None, None),
    ({"prompt": "Q"}, None, None),
    (MESSAGES, None, None),
]


def test_normalizes_known_layouts_and_retains_unmatched_records(spark):
    malformed = [None, "", '{"prompt": "Q", "completion": "A"} torn']
    texts = [json.dumps(record) for record, _, _ in CASES] + malformed
    conflicting_cols = dict.fromkeys(
        ["layout", "turns", "paths", "fingerprint", "raw"], lit("other")
    )
    records_df = make_df(spark, RECORD_SCHEMA, list(enumerate(texts))).withColumns(
        conflicting_cols
    )
    rows_by_id = collect_by_id(chat_layouts.normalize_records(records_df), "conv_id")
    actual = [(row.layout, row.turns) for _, row in sorted(rows_by_id.items())]
    assert actual == [case[1:] for case in CASES] + [(None, None)] * len(malformed)


def test_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"messages": MESSAGES, "id": 1},
        {"id": None, "messages": [{"content": None, "role": 5}]},
        {"messages": MESSAGES},
        {"chosen": "A"},
    ]
    profile_df = chat_layouts.profile_layouts(
        make_df(spark, RECORD_SCHEMA, [(0, json.dumps(r)) for r in records])
    )
    paths = ["messages", "messages[].content", "messages[].role"]
    expected = [
        (["id", *paths], 2, "messages"),
        (paths, 1, "messages"),
        (["chosen"], 1, None),
    ]
    assert_rows_equal(profile_df.drop("fingerprint"), expected)


def test_reports_unmapped_fields(spark):
    with_reasoning = {
        "messages": [{"role": "assistant", "content": "A", "reasoning": "R"}]
    }
    records = [
        with_reasoning,
        with_reasoning,
        {**with_reasoning, "id": 1},
        {"messages": TOOL_CALL_MESSAGES},
        {"chosen": "A"},
    ]
    rows = [
        (0, json.dumps(record)) for record in [*records, {"role": "user", "text": "Q"}]
    ]
    assert_rows_equal(
        chat_layouts.find_unmapped_fields(
            make_df(spark, RECORD_SCHEMA, [*rows, (1, None), (2, "")])
        ),
        [
            ("messages", "messages[].reasoning", 3),
            ("messages", "id", 1),
            (None, "chosen", 1),
        ],
    )
    assert (
        chat_layouts.find_unmapped_fields(make_df(spark, RECORD_SCHEMA, [])).collect()
        == []
    )


def test_custom_layout_supports_struct_and_variant_records(spark):
    rule = MessageListRule("log.lines[]", "who.kind", ("says",), {"bot": "assistant"})
    layouts = [ChatLayout("log", ("log.lines[].who.kind",), (rule,))]
    json_col = lit(
        json.dumps({"log": {"lines": [{"who": {"kind": "bot"}, "says": "A"}]}})
    )
    for record in (parse_json(json_col), from_json(json_col, schema_of_json(json_col))):
        records_df = spark.range(1).select("id", record.alias("body"))
        normalized_df = chat_layouts.normalize_records(
            records_df, layouts, key="id", record="body"
        )
        assert normalized_df.first().turns == [("assistant", "A")]


def test_records_with_same_position_do_not_interleave(spark):
    records = [
        (1, json.dumps({"prompt": f"Q{n}", "completion": f"A{n}"})) for n in range(2)
    ]
    turns_df = chat_layouts.explode_turns(
        chat_layouts.normalize_records(make_df(spark, RECORD_SCHEMA, records))
    )
    texts = [row.text for row in turns_df.orderBy("turn").collect()]
    assert texts in (["Q0", "A0", "Q1", "A1"], ["Q1", "A1", "Q0", "A0"])


def test_renders_conversation_with_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "é</s>\\"),
        (1, 0, "user", "[INST]"),
        (1, 2, "assistant", None),
    ]
    template = ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())
    ((_, formatted, spans),) = chat_format.apply_chat_template(
        make_df(spark, TURN_SCHEMA, rows), template
    ).collect()
    assert formatted == (
        r"[INST]user[/INST][\INST]</s>[INST]assistant[/INST]é<\/s>\\</s>[INST]assistant[/INST]</s>"
    )
    assert [formatted.encode()[start:end].decode() for start, end in spans] == [
        r"é<\/s>\\",
        "",
    ]


def make_adversarial_rows() -> list[tuple]:
    """Roles and texts glued together from control strings, their halves and escapes."""
    rng = random.Random(0)
    fragments = ["\\", "\\\\", "\n", "$1", "🙂", "a", *ChatTemplate().controls]
    fragments += [
        part
        for control in ChatTemplate().controls
        for part in (control[:2], control[2:])
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", make_random_text()]),
            make_random_text(),
        )
        for conv_id in range(150)
        for turn in range(rng.randrange(1, 6))
    ]
    rows += [(-1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-2, None, None, "z"), (-2, 0, "user", "b"), *[(-2, 0, "user", "a")] * 2]
    return (
        rows
        + [(None, 0, "user", "no key")]
        + [(-3, n, "assistant", "é") for n in range(3000)]
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rows = make_adversarial_rows()
    template = ChatTemplate()
    conflicting_cols = dict.fromkeys(
        ["key", "at", "end", "marked", "formatted"], lit("other")
    )
    rendered_df = chat_format.apply_chat_template(
        make_df(spark, TURN_SCHEMA, rows).withColumns(conflicting_cols)
    )
    formatted_col = col("formatted")
    trained_col = template.trained_text(formatted_col, col("loss_spans"))
    actual = rendered_df.withColumns(
        {"turns": template.turns_of(formatted_col), "trained": trained_col}
    )
    actual, expected = collect_by_id(actual, "conv_id"), group_turns_by_conversation(
        rows
    )
    assert actual.keys() == expected.keys()
    for conv_id, turns in expected.items():
        assert actual[conv_id].turns == turns
        assert actual[conv_id].trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        counts = [
            actual[conv_id].formatted.count(control) for control in template.controls
        ]
        assert counts == [len(turns)] * 3 + [0] * len(template.reserved)


def test_format_report_matches_reference(spark):
    rows = [row for row in make_adversarial_rows() if row[0] != -2]
    records = [
        (conv_id, turn, json.dumps({"role": role, "text": text}))
        for conv_id, turn, role, text in rows
    ]
    schema = "conv_id long, position long, record string"
    report_df = jobs.chat_format_report(make_df(spark, schema, records))
    assert_rows_equal(
        report_df.drop("formatted_chars"),
        reference_format_report(group_turns_by_conversation(rows)),
    )
    assert jobs.chat_format_report(make_df(spark, schema, [])).collect() == []


def test_plan_has_no_python_udfs_and_one_shuffle(spark):
    records_df = make_df(
        spark, RECORD_SCHEMA, [(1, json.dumps({"messages": MESSAGES}))]
    )
    rendered_df = chat_format.apply_chat_template(
        chat_layouts.explode_turns(chat_layouts.normalize_records(records_df))
    )
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "reserved", [("#",), ("a\\b",), ("###",), ("<|im_end|>!",), ("x<",)]
)
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(reserved=reserved)
