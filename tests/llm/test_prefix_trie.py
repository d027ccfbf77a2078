"""Test the conversation trie against a tuple-based reference. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tapewire.llm import jobs, prefix_trie, turn_paths
from tapewire.llm.frames import create_persistent_scratch
from tapewire.llm.id_digests import compute_id_digests
from tapewire.llm.radix_tree import RadixTree
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.chats import (
    TURN_SCHEMA,
    group_turns_by_conversation,
    sha256,
    reference_trie_report,
)
from tests.llm.corpora import EDGE_CASE_TEXTS

COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
UNIT_SEQUENCES = st.lists(
    st.sampled_from([b"\0\0", b"\0\1", b"\1\0", b"\xff\0"]), max_size=5
)


@settings(max_examples=300, deadline=None)
@given(st.lists(UNIT_SEQUENCES.map(b"".join), unique=True))
def test_radix_tree_yields_unique_aligned_prefixes_in_order(keys):
    actual = [
        (keys[p.number][: 2 * p.units], p.is_key) for p in RadixTree(keys).prefixes(2)
    ]
    prefixes = sorted({key[:end] for key in keys for end in range(0, len(key) + 1, 2)})
    assert actual == [(prefix, prefix in keys) for prefix in prefixes]


@pytest.mark.parametrize(
    ("children", "capacity"),
    [(4, 4), (5, 16), (16, 16), (17, 48), (48, 48), (49, 256), (256, 256)],
)
def test_radix_tree_grows_node_capacity_and_compresses_paths(children, capacity):
    first_bytes = random.Random(children).sample(range(256), children)
    keys = [
        bytes([first]) + b"long shared tail" + suffix
        for suffix in (b"b", b"a")
        for first in first_bytes
    ]
    tree = RadixTree(keys)
    assert sorted(tree.capacities()) == [4] * children + [capacity]
    assert [keys[p.number] for p in tree.prefixes(18) if p.is_key] == sorted(keys)


def make_branching_rows() -> list[tuple]:
    """Generate turns where a third of conversations are duplicates and most others share a first turn."""
    rng, rows = random.Random(1), []
    for conv_id in rng.sample(range(-500, 5000), 300):
        texts = ["one two three"] * (rng.random() < 0.8)
        texts += [
            rng.choice(["a", "b c", "d\te\nf", ""]) for _ in range(rng.randrange(1, 6))
        ]
        texts = ["one two three", "b c"] if conv_id % 3 == 0 else texts
        rows += [
            (conv_id, turn, ("user", "assistant")[turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("range_turns", [2**18, 25])
def test_nodes_are_independent_of_range_boundaries(spark, range_turns):
    rows = make_branching_rows()
    nodes_df, terminals_df = prefix_trie.build(
        make_df(spark, TURN_SCHEMA, rows), range_turns=range_turns
    )
    assert_rows_equal(
        nodes_df.select(*COUNT_COLUMNS),
        [
            node[:-1]
            for node in reference_trie_report(group_turns_by_conversation(rows))
        ],
    )
    depths_df = terminals_df.join(nodes_df.drop("conv_id"), "node_id").select(
        "conv_id", "depth"
    )
    assert_rows_equal(
        depths_df,
        [
            (conv_id, len(turns))
            for conv_id, turns in group_turns_by_conversation(rows).items()
        ],
    )


@pytest.mark.parametrize(("segment_turns", "range_turns"), [(1, 2**18), (3, 20)])
def test_nodes_are_independent_of_segment_boundaries(spark, segment_turns, range_turns):
    rng, rows = random.Random(segment_turns), []
    for conv_id in rng.sample(range(-50, 50), 16):
        num_turns = rng.choice([1, 2, 3, 3, 4, 6, 6, 7, 10])
        texts = rng.choices(["a b", "c"], [5, 1], k=num_turns)
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
    turns_df = make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows)))
    conversations = {**group_turns_by_conversation(rows), 77: []}
    conversations_df = make_df(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations]
    )
    options = {"segment_turns": segment_turns, "range_turns": range_turns}
    nodes_df, terminals_df = prefix_trie.build(turns_df, conversations_df, **options)
    assert_rows_equal(
        nodes_df.select(*COUNT_COLUMNS),
        [node[:-1] for node in reference_trie_report(conversations)],
    )
    depths_df = terminals_df.join(nodes_df.drop("conv_id"), "node_id").select(
        "conv_id", "depth"
    )
    assert_rows_equal(
        depths_df, [(conv_id, len(turns)) for conv_id, turns in conversations.items()]
    )


def test_conversation_of_duplicate_rows_is_split_into_full_segments(spark):
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, None, "user", "again")] * 2500 + [(2, 0, "user", "x")]
    )
    turn_col = turn_paths.turn_summary("turn", "role", "text").alias("turn")
    segments_df = turn_paths.segments(
        turns_df.select("conv_id", turn_col), 1000, create_persistent_scratch(spark)
    )
    assert_rows_equal(
        segments_df.select("conv_id", "top", F.size("words"), "goes_on"),
        [
            (1, 0, 1000, True),
            (1, 1000, 1000, True),
            (1, 2000, 500, False),
            (2, 0, 1, False),
        ],
    )


def test_report_handles_edge_case_rows_and_empty_conversations(spark):
    rows = [
        (conv_id, 1, "user", text) for conv_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [(20, None, None, "first"), (20, -1, "user", "x"), (21, 0, "", "first")]
    rows += [(22, 0, "ab", "c"), (23, 0, "a", "bc"), *[(24, 0, "user", "x")] * 2]
    extra_columns = dict.fromkeys(
        ["path", "words", "depth", "node_id", "range"], lit("other")
    )
    turns_df = make_df(spark, TURN_SCHEMA, [*rows, (None, 0, "user", "x")]).withColumns(
        extra_columns
    )
    conversations_df = make_df(
        spark, "conv_id long", [(-3,), (-3,), (100,), (20,), (None,)]
    )
    expected = reference_trie_report(
        {**group_turns_by_conversation(rows), -3: [], 100: []}
    )
    assert_rows_equal(jobs.prefix_trie_report(turns_df, conversations_df), expected)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = prefix_trie.build(make_df(spark, TURN_SCHEMA, rows)).nodes
    assert_rows_equal(nodes_df.select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)])


@pytest.mark.parametrize("segment_turns", [2**14, 1000])
def test_very_long_conversations(spark, segment_turns):
    rows = [
        (conv_id, turn, "user", "a b")
        for conv_id, size in ((1, 5000), (2, 4000))
        for turn in range(size)
    ]
    nodes_df = prefix_trie.build(
        make_df(spark, TURN_SCHEMA, rows), segment_turns=segment_turns
    ).nodes
    expected = [
        (d, 1 + (d <= 4000), 1, 2 * max(4001 - max(d, 1), 0)) for d in range(5001)
    ]
    assert_rows_equal(
        nodes_df.select("depth", "n_convs", "n_leaves", "saved_tokens"), expected
    )


def test_empty_input_produces_no_nodes(spark):
    assert jobs.prefix_trie_report(make_df(spark, TURN_SCHEMA, [])).collect() == []


def test_id_digests_use_numeric_order_across_batches(spark, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    members_df = spark.range(-6000, 6000, 1, 3).select(
        pmod("id", lit(2)).alias("parity"), "id"
    )
    expected = [
        (parity, sha256(",".join(map(str, range(parity - 6000, 6000, 2)))))
        for parity in (0, 1)
    ]
    assert_rows_equal(compute_id_digests(members_df, "parity", "id"), expected)
