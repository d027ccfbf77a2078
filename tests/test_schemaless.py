"""Tests for schemaless message decoding, checked against a pure-Python JSON flattener."""

import json
import random
import re

from tapewire import cli
from tapewire.operators import schemaless
from tapewire.plans.topics.replays import dynamic_decode
from tapewire.schemas import TOPIC_MESSAGE_SCHEMA, NEWS_TOPIC, PRICE_TOPIC
from tapewire.sinks.tables import AppendTable
from tapewire.sources.topics import get_captured_topic
from tapewire.streaming.runner import StreamRunner, await_termination
from tests.builders import create_data_dir, make_df, message
from tests.compare import assert_rows_equal

FIELD_NAMES = [
    "a",
    "B_2",
    "1. open",
    "",
    'say "hi"',
    "back\\slash",
    "é",
    "a\n",
    "$1",
    "[0]",
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    type(None): "null",
}


def reference_flatten_json(value, root_field=None, path="$", depth=0) -> list[tuple]:
    if isinstance(value, dict) and value:
        rows = []
        for name, member in value.items():
            escaped = name.replace("\\", "\\\\").replace('"', '\\"')
            segment = (
                f".{name}"
                if re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII)
                else f'["{escaped}"]'
            )
            rows += reference_flatten_json(
                member, root_field if depth else name, path + segment, depth + 1
            )
        return rows
    if isinstance(value, list) and value:
        leaves_per_item = (
            reference_flatten_json(item, root_field, f"{path}[{i}]", depth + 1)
            for i, item in enumerate(value)
        )
        return [leaf for leaves in leaves_per_item for leaf in leaves]
    json_type = {**JSON_TYPE_NAMES, dict: "object", list: "array"}[type(value)]
    values = (
        cast(value) if JSON_TYPE_NAMES[cast] == json_type else None
        for cast in (str, float, bool)
    )
    return [(root_field, path, depth, json_type, *values)]


def made_up(rng: random.Random, depth: int):
    shape = rng.choice(["object", "object", "array", "plain"]) if depth else "plain"
    if shape == "plain":
        return rng.choice(
            [None, True, False, 0, -1.5, 2**40, "", "7", '{"a": [1]}', "true"]
        )
    names = rng.sample(FIELD_NAMES, rng.randrange(4))
    members = {name: made_up(rng, depth - 1) for name in names}
    return members if shape == "object" else list(members.values())


def test_extracts_every_leaf_with_its_path_in_batch_and_streaming(
    spark, tmp_path, folder
):
    rng = random.Random(0)
    values = [made_up(rng, 6) for _ in range(150)]
    values += [
        json.loads('{"a": [' * 150 + "1" + "]}" * 150),
        {"wide": list(range(5000))},
    ]
    messages = [
        message(i, json.dumps(value).encode()) for i, value in enumerate(values)
    ]
    # Synthetic values, deliberately corrupted for this test.
    messages += [
        message(-1, None),
        message(-2, b'{"a": [1}'),
        message(-3, b'"\xff"'),
        message(-4, b""),
    ]
    expected = [
        (i, *leaf)
        for i, value in enumerate(values)
        for leaf in reference_flatten_json(value)
    ]

    data_dir = create_data_dir(tmp_path / "data", price_messages=messages)
    decoded_df = dynamic_decode(spark, data_dir).drop("topic", "msg_partition")
    assert_rows_equal(decoded_df, expected)
    assert not re.search(
        "Exchange|Python", decoded_df._jdf.queryExecution().executedPlan().toString()
    )
    table = AppendTable(folder / "leaves", decoded_df.schema)
    leaves = schemaless.leaves(
        get_captured_topic(spark, data_dir, PRICE_TOPIC).stream()
    )
    await_termination(
        StreamRunner(folder / "progress").start(
            leaves.select(*decoded_df.columns), table.append
        )
    )
    assert_rows_equal(table.read(), expected)


def test_merged_schema_covers_and_parses_all_payload_shapes(spark, tmp_path):
    values = [
        {
            "price": 1,
            "bar": {"1. open": 2, "VOID": None},
            "tags": [{"a": "x"}],
            "extra": {},
        },
        {
            "price": 2.5e30,
            "bar": {"OBJECT<": True},
            "tags": [{"b": 1}],
            "volume": "many",
        },
        {"volume": 3},
    ]
    messages = [
        *(message(i, value) for i, value in enumerate(values)),
        message(3, b"[1]"),
    ]
    news = [message(0, {"title": "t"}, topic=NEWS_TOPIC)]
    data_dir = create_data_dir(
        tmp_path / "data", price_messages=messages, news_messages=news
    )
    dynamic_decode(spark, data_dir, str(tmp_path / "work"))
    merged_schema = (
        "OBJECT<bar: OBJECT<`1. open`: BIGINT, `OBJECT<`: BOOLEAN, VOID: VOID>, extra: OBJECT<>, "
        "price: DOUBLE, tags: ARRAY<OBJECT<a: STRING, b: BIGINT>>, volume: VARIANT>"
    )
    saved_schemas = spark.read.parquet(f"{tmp_path}/work/tables/topic_schemas").drop(
        "version", "load_id"
    )
    assert_rows_equal(
        saved_schemas,
        [(PRICE_TOPIC, 3, merged_schema), (NEWS_TOPIC, 1, "OBJECT<title: STRING>")],
    )

    cli.main(
        ["decode", PRICE_TOPIC, "--data", data_dir, "--output", str(tmp_path / "typed")]
    )
    columns = "price", "bar.`1. open`", "bar.`OBJECT<`", "tags[0].b", "volume::string"
    in_memory_df = schemaless.parse_merged_payload(
        make_df(spark, TOPIC_MESSAGE_SCHEMA, messages), merged_schema
    )
    for typed_df in (in_memory_df, spark.read.parquet(str(tmp_path / "typed"))):
        fields = typed_df.orderBy("msg_offset").selectExpr(
            *(f"payload.{name}" for name in columns)
        )
        assert fields.collect() == [
            (1.0, 2, None, None, None),
            (2.5e30, None, True, 1, "many"),
            (None, None, None, None, "3"),
            (None,) * 5,
        ]
