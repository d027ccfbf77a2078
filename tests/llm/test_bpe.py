"""Tests that BPE encoding matches the tokenizer libraries and decoding restores the input."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tapewire.llm import bpe, jobs
from tapewire.llm.arrays import RaggedArray
from tapewire.llm.pretokenize import Pretokenizer
from tapewire.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.conftest import SPLIT_PATTERN, tiktoken_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, make_docs_df

PRETOKENIZER = Pretokenizer()
EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("'''stmdrevl  \n\t \u0085\x1c1٣é東!.🙂A", max_size=30), max_size=6
)


def encode_texts(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    ids = bpe.Encoder(vocabulary, PRETOKENIZER).encode(
        RaggedArray.of_bytes(pa.array(texts, pa.string()))
    )
    return ids.to_lists().to_pylist()


@settings(max_examples=1500, deadline=None, database=None)
@given(EDGE_CASE_TEXT_LISTS)
def test_pretokenizer_matches_split_regex(texts):
    data = RaggedArray.of_bytes(pa.array(texts, pa.string()))
    starts = np.append(PRETOKENIZER.piece_starts(data), len(data.values))
    expected = [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert RaggedArray(data.values, starts).to_binary().to_pylist() == expected


def test_both_vocabulary_formats_match_reference_tokenizers(
    ranked_vocabulary, listed_vocabulary, tiktoken_ids, tokenizers_ids, small_texts
):
    texts = [
        *EDGE_CASE_TEXTS,
        *small_texts.values(),
        "it's  we'll\n\n 'd ''s 2024",
        "=" * 97,
        " " * 500,
    ]
    assert encode_texts(ranked_vocabulary, texts) == [
        tiktoken_ids(text) for text in texts
    ]
    assert encode_texts(listed_vocabulary, texts) == [
        tokenizers_ids(text) for text in texts
    ]


def test_unicode_character_classes_match_tiktoken(ranked_vocabulary, tiktoken_ids):
    code_points = [code for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = [f"{chr(code)}'s" for code in code_points]
    actual = encode_texts(ranked_vocabulary, texts)
    assert [text for text, ids in zip(texts, actual) if ids != tiktoken_ids(text)] == []


def test_cache_eviction_does_not_change_token_ids(
    monkeypatch, ranked_vocabulary, tiktoken_ids
):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 0)
    encoder = bpe.Encoder(ranked_vocabulary, PRETOKENIZER)
    for text in ("qzvx the qzvx", "the qzvx zzyq"):
        assert encoder.encode(
            RaggedArray.of_bytes(pa.array([text]))
        ).values.tolist() == tiktoken_ids(text)


def test_multilingual_vocabulary_matches_tiktoken(small_texts):
    filename = "byte_bpe_multi_50k.tiktoken"
    texts = [*EDGE_CASE_TEXTS, *list(small_texts.values())[:20]]
    expected = list(map(tiktoken_encoder(filename), texts))
    assert (
        encode_texts(Vocabulary.from_ranks(get_tokenizer_path(filename)), texts)
        == expected
    )


def test_edge_case_texts_round_trip_with_correct_token_offsets(
    spark, ranked_vocabulary
):
    texts = [*EDGE_CASE_TEXTS, "long text " * 300_000]
    docs_df = documents(spark, texts).withColumns({"ids": lit("clash"), "a.b": lit(1)})
    result = collect_by_id(
        bpe.decode(bpe.encode(docs_df, ranked_vocabulary), ranked_vocabulary)
    )
    assert [result[i].decoded for i in range(len(texts))] == [
        (t or "").encode() for t in texts
    ]
    assert result[0].__fields__ == [
        "doc_id",
        "text",
        "a.b",
        "ids",
        "offsets",
        "decoded",
    ]
    tokens = ranked_vocabulary.tokens.to_binary().to_pylist()
    row = result[4]
    assert all(
        row.decoded[offset:].startswith(tokens[id_])
        for id_, offset in zip(row.ids, row.offsets)
    )


def test_invalid_token_ids_or_offsets_decode_to_null(spark, ranked_vocabulary):
    rows = [
        (0, [15496, 13], [0, 5]),
        (1, [15496, 13], [0, 4]),
        (2, [99999], [0]),
        (3, [None], [0]),
    ]
    encoded_df = spark.createDataFrame(
        [*rows, (4, None, None)], "doc_id long, ids array<int>, offsets array<int>"
    )
    result = collect_by_id(bpe.decode(encoded_df, ranked_vocabulary))
    assert [result[i].decoded for i in range(5)] == [b"Hello.", None, None, None, b""]


@pytest.mark.parametrize("rows", [[], [(None, "same"), (None, "same")]])
def test_encode_preserves_row_count_for_empty_and_duplicate_input(
    spark, ranked_vocabulary, rows
):
    assert bpe.encode(make_docs_df(spark, rows), ranked_vocabulary).count() == len(rows)


def test_round_trip_job_hashes_token_ids_and_bytes(
    spark, small_dir, small_texts, tiktoken_ids
):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = tiktoken_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result = collect_by_id(jobs.bpe_round_trip(spark, small_dir))
    assert result == {
        doc_id: make_expected_row(doc_id, text) for doc_id, text in small_texts.items()
    }
