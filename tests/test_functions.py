import json
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapewire.functions import strict_json, text, times
from tapewire.functions.numbers import finite, floor_div
from tests.builders import make_df


def evaluate_expression(spark, data_type, values, column_fn) -> list:
    df = make_df(spark, f"n INT, x {data_type}", list(enumerate(values)))
    result_df = df.select("n", column_fn(col("x")).alias("y")).orderBy("n")
    return result_df.toArrow()["y"].to_pylist()


def decoded(spark, values: list[bytes | None], schema: str) -> list:
    df = make_df(spark, "n INT, raw BINARY", list(enumerate(values)))
    return (
        strict_json.decode(df, "raw", "y", schema)
        .orderBy("n")
        .toArrow()["y"]
        .to_pylist()
    )


def check_json_validity(spark, values: list[bytes]) -> list[bool]:
    df = make_df(spark, "n INT, raw BINARY", list(enumerate(values)))
    parsed_df = strict_json.parse(df, "raw", "y").select(
        "n", col("y").isNotNull().alias("valid")
    )
    return [row.valid for row in parsed_df.orderBy("n").collect()]


# Synthetic payloads that are deliberately malformed.
INVALID_JSON = [
    b"",
    b" ",
    b'{"a": 1',
    b'{"a": 1} trailing',
    b'{"a": 1}{"a": 2}',
    b'{"a": 1},{"a": 2}',
    b'{"a": 1},"b": 2',
    b'{"a": 1}}',
    b'{"a": 1},0]',
    b'{"a": 1,}',
    b"{'a': 1}",
    b"{a: 1}",
    b'{"a": NaN}',
    b'{"a": 01}',
    b'{"a": +1}',
    b'{"a": 1.}',
    b'{"a": 1, "b": "\\q"}',
    b'{"a": 1, "b": "raw\ttab"}',
    b'{"a": 1, "b": "\xff"}',
    b'{"a": 1, "b": "\xed\xa0\x80"}',
    b'{"a": 1} // note',
    b'\xef\xbb\xbf{"a": 1}',
]


def test_accepts_only_complete_standard_json(spark):
    assert check_json_validity(spark, INVALID_JSON) == [False] * len(INVALID_JSON)
    assert decoded(spark, INVALID_JSON, "a BIGINT") == [None] * len(INVALID_JSON)
    assert all(
        check_json_validity(
            spark, [b"null", b" 1 ", b'"x"', b"[]", b'\r\n\t{"a": {}}\n']
        )
    )


def test_non_object_json_decodes_to_null(spark):
    values = [None, b"null", b'[{"a": 1}]', b"1", b'""', b'"{\\"a\\": 1}"', b"{}"]
    assert decoded(spark, values, "a BIGINT") == [None] * 6 + [{"a": None}]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "STRING",
            {
                '"7"': "7",
                '""': "",
                '"\\u00e9"': "é",
                "7": None,
                "{}": None,
                "true": None,
            },
        ),
        (
            "DOUBLE",
            {"7": 7.0, "-1.5e2": -150.0, "187.42": 187.42, '"7"': None, '"NaN"': None},
        ),
        ("BIGINT", {"-7": -7, "7.0": None, "7e0": None, '"7"': None, str(2**63): None}),
        ("BIGINT", {str(2**63 - 1): 2**63 - 1, "null": None, "[7]": None, '""': None}),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, data_type, expected):
    values = [f'{{"A": 1, "a": {literal}, "b": 2}}'.encode() for literal in expected]
    result = decoded(spark, values, f"a {data_type}, b BIGINT")
    assert result == [{"a": value, "b": 2} for value in expected.values()]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("sdi"), children),
    max_leaves=6,
)


@st.composite
def damaged_documents(draw) -> bytes:
    """Generate an encoded JSON object, often corrupted by deleting or inserting a few bytes."""
    document = draw(st.dictionaries(st.sampled_from("sdi"), JSON_VALUES))
    encoded = json.dumps(document, ensure_ascii=False).encode()
    offset = draw(st.integers(0, len(encoded)))
    insertion = draw(
        st.sampled_from([b"", b"", b" ", b"}", b"]", b",", b'"', b"\\", b".", b"\xc3"])
    )
    return (
        encoded[:offset]
        + insertion
        + encoded[offset + draw(st.sampled_from([0, 0, 1, 3])) :]
    )


def reference_decode(value: bytes) -> dict | None:
    try:
        document = json.loads(value.decode())
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    s, d, i = (document.get(name) for name in "sdi")
    return {
        "s": s if type(s) is str else None,
        "d": float(d) if type(d) in (int, float) else None,
        "i": i if type(i) is int and -(2**63) <= i < 2**63 else None,
    }


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(values=st.lists(damaged_documents(), min_size=40, max_size=60))
def test_decode_matches_standard_library(spark, values):
    expected = [reference_decode(value) for value in values]
    assert decoded(spark, values, "s STRING, d DOUBLE, i BIGINT") == expected


def test_parse_date_requires_valid_iso_date(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-3-1",
        "2024-03-01\n",
        " 2024-03-01",
        "0000-01-01",
    ]
    assert (
        evaluate_expression(spark, "STRING", texts, times.parse_date)
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_parse_instant_requires_seconds_and_time_zone(spark):
    valid = ["2024-03-10T02:30:00Z", "2024-03-10T03:30:00.000000+01:00"]
    invalid = [
        "2024-03-10T02:30:00",
        "2024-03-10T24:00:00Z",
        "2024-03-10T02:30:00.1234567Z",
        "now",
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
    assert (
        evaluate_expression(spark, "STRING", valid + invalid, times.parse_instant)
        == [timestamp] * 2 + [None] * 4
    )


def test_date_extraction_and_formatting_use_utc_including_pre_epoch(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    ]
    days = evaluate_expression(spark, "TIMESTAMP", timestamps, times.utc_day)
    assert days == [date(2024, 3, 10), date(1969, 12, 31)]
    formatted = evaluate_expression(
        spark, "TIMESTAMP", [*timestamps, None], times.format_instant
    )
    assert formatted == ["2024-03-10T02:30:00Z", "1969-12-31T23:59:59Z", None]


def test_finite_and_floor_div(spark):
    doubles = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(spark, "DOUBLE", doubles, finite) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    integers = [-1, -10, 9, 2**63 - 1]
    assert evaluate_expression(
        spark, "BIGINT", integers, lambda n: floor_div(n, 10)
    ) == [n // 10 for n in integers]


def test_words_are_runs_of_ascii_letters(spark):
    texts = ["Don't PANIC, 2day", "", "Kelvin café", None]
    expected = [["don", "t", "panic", "day"], [], ["elvin", "caf"], None]
    assert evaluate_expression(spark, "STRING", texts, text.ascii_words) == expected


def test_mentioned_symbols_extracts_uppercase_cashtags(spark):
    texts = ["$AB,$ABc $$C $AB", "$12 $ab AB $ AB"]
    assert evaluate_expression(spark, "STRING", texts, text.mentioned_symbols) == [
        ["AB", "C"],
        [],
    ]
