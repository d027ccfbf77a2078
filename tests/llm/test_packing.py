"""Tests that packing places each token exactly once, within token, segment and loss-token limits."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tapewire.llm import jobs
from tapewire.llm.packing import SequenceLimits, pack_sequences, place
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_docs_df, generate_text


def grouped(segments, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: getattr(segment, sort_key)):
        groups[getattr(segment, group_key)].append(segment)
    return groups


def assert_contiguous(segments: list, offset_field: str) -> int:
    ends = np.cumsum([segment.length for segment in segments]).tolist()
    assert [getattr(segment, offset_field) for segment in segments] == [0, *ends[:-1]]
    return ends[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=25),
    st.builds(
        SequenceLimits, st.integers(1, 50), st.integers(1, 6), st.integers(1, 50)
    ),
    st.none() | st.integers(1, 10),
)
def test_segments_cover_each_example_and_respect_all_limits(examples, limits, min_cut):
    prompt_lens, response_lens = np.array(examples, np.int64).reshape(-1, 2).T
    segments = place(prompt_lens + response_lens, prompt_lens, limits, min_cut)
    by_example = grouped(segments, "example", "start")
    for i, (prompt_len, response_len) in enumerate(examples):
        assert assert_contiguous(by_example[i], "start") == prompt_len + response_len
        for segment in by_example[i]:
            assert segment.loss_tokens == max(
                0, min(segment.length, segment.start + segment.length - prompt_len)
            )
        if (
            not min_cut
            and prompt_len + response_len <= limits.tokens
            and response_len <= limits.loss_tokens
        ):
            assert len(by_example[i]) == 1
    for sequence in grouped(segments, "sequence", "offset").values():
        assert assert_contiguous(sequence, "offset") <= limits.tokens
        assert len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens


def test_heuristic_pairs_examples_with_complementary_demands():
    # Packing in input order would pair examples with few loss tokens and leave the rest unpaired.
    prompt_lens = np.array([45] * 10 + [5] * 10)
    segments = place(
        np.full(20, 50),
        prompt_lens,
        SequenceLimits(tokens=100, segments=4, loss_tokens=50),
    )
    assert segments[-1].sequence + 1 == 10


def reference_packing(demands: list[tuple], limits: SequenceLimits) -> list[list[int]]:
    """Pack with the published dot-product heuristic. Each example must fit in one sequence."""
    weights = [sum(column) / limit**3 for column, limit in zip(zip(*demands), limits)]
    pending, sequences = dict(enumerate(demands)), []
    while pending:
        capacity = list(limits)
        sequences.append([])
        while candidates := [
            i for i in pending if all(map(int.__le__, pending[i], capacity))
        ]:
            best = max(
                candidates,
                key=lambda i: np.dot(np.multiply(weights, capacity), pending[i]),
            )
            capacity = [
                remaining - demand
                for remaining, demand in zip(capacity, pending.pop(best))
            ]
            sequences[-1].append(best)
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 7)), max_size=90))
def test_placement_and_tie_breaking_match_reference(examples):
    # Power-of-two limits keep the dot products exact, so rounding cannot affect ties.
    limits = SequenceLimits(tokens=32, segments=4, loss_tokens=16)
    prompt_lens, response_lens = np.array(examples, np.int64).reshape(-1, 2).T
    sequences = grouped(
        place(prompt_lens + response_lens, prompt_lens, limits), "sequence", "offset"
    )
    expected = reference_packing(
        [
            (prompt_len + response_len, 1, response_len)
            for prompt_len, response_len in examples
        ],
        limits,
    )
    assert [
        [segment.example for segment in sequences[i]] for i in sorted(sequences)
    ] == expected


def test_chat_packing_reaches_all_three_limits(spark, data_root, listed_vocabulary):
    turns_df = jobs.read(spark, str(data_root / "sf0.1"), "conversations")
    prompts_df = turns_df.where("role = 'user'").selectExpr(
        "conv_id", "turn + 1 AS turn", "text AS ask"
    )
    examples_df = (
        turns_df.where("role = 'assistant'")
        .join(prompts_df, ["conv_id", "turn"])
        .coalesce(1)
    )
    limits = SequenceLimits(tokens=1200, segments=4, loss_tokens=1024)
    segments_df = pack_sequences(
        examples_df, listed_vocabulary, limits, key="conv_id", prompt="ask"
    )
    usage = segments_df.groupBy("sequence_id").agg(
        F.sum("length"), count("*"), F.sum("loss_tokens")
    )
    usage = np.array(usage.collect())[:, 1:]
    assert usage.max(axis=0).tolist() == list(limits)
    assert len(usage) < 1.15 * (usage.sum(axis=0) / limits).max()


def test_very_short_texts_pack_efficiently(spark):
    docs_df = documents(
        spark, [generate_text(seed, 5) for seed in range(5000)]
    ).coalesce(1)
    segments_df = jobs.pack_documents(docs_df)
    num_tokens, num_sequences = segments_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens > 0.98 * 1024 * num_sequences


def test_prompt_tokens_are_excluded_from_loss(spark, listed_vocabulary, tokenizers_ids):
    # Synthetic prompt/response pair.
    prompt = "What is a bin?"
    response = " A place for things."
    examples_df = spark.createDataFrame(
        [("a", prompt, response)], "name string, ask string, reply string"
    )
    [segment] = pack_sequences(
        examples_df, listed_vocabulary, end_id=7, key="name", text="reply", prompt="ask"
    ).collect()
    token_ids = np.frombuffer(segment.ids, "<u4").tolist()
    assert token_ids == [*tokenizers_ids(prompt), *tokenizers_ids(response), 7]
    assert (segment.name, segment.loss_tokens) == (
        "a",
        len(tokenizers_ids(response)) + 1,
    )


def test_edge_case_texts_are_packed_without_dropping_tokens(spark, tokenizers_ids):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"prompt": lit("clash"), "start": lit(3)}
    )
    by_document = grouped(jobs.pack_documents(docs_df).collect(), "doc_id", "start")
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        token_ids = np.frombuffer(
            b"".join(segment.ids for segment in by_document[doc_id]), "<u4"
        )
        assert token_ids.tolist() == [*tokenizers_ids(text), 0]


def test_handles_empty_input_duplicate_rows_and_null_keys(spark, listed_vocabulary):
    assert pack_sequences(make_docs_df(spark, []), listed_vocabulary).count() == 0
    segments_df = pack_sequences(
        make_docs_df(spark, [(1, "same"), (1, "same"), (None, None)]), listed_vocabulary
    )
    assert sorted((row.doc_id or 0, row.length) for row in segments_df.collect()) == [
        (0, 1),
        (1, 2),
        (1, 2),
    ]


def test_packing_job_has_high_utilization_and_correct_checksums(
    spark, small_dir, small_texts, tokenizers_ids
):
    segments = jobs.packed_sequences(spark, small_dir).collect()
    by_document = grouped(segments, "doc_id", "start")
    for doc_id, text in small_texts.items():
        token_ids = np.array([*tokenizers_ids(text), 0], "<u4")
        assert assert_contiguous(by_document[doc_id], "start") == len(token_ids)
        for segment in by_document[doc_id]:
            assert segment.ids_crc32 == zlib.crc32(
                token_ids[segment.start :][: segment.length].tobytes()
            )
            assert segment.doc_tokens == len(token_ids)
    sequence_lens = [
        assert_contiguous(s, "offset")
        for s in grouped(segments, "sequence_id", "offset").values()
    ]
    assert max(sequence_lens) <= 1024
    assert sum(sequence_lens) > 0.99 * 1024 * len(sequence_lens)
