"""Tests for BM25 search against a brute-force reference. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tapewire.llm import jobs, lexical_search
from tapewire.llm.arrays import lengths_to_offsets
from tapewire.llm.norm_buckets import CsrMatrix, TopKInnerProducts
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_docs_df, generate_text


def terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_bm25_ranking(
    doc_rows: list[tuple], query_rows: list[tuple], k: int, k1=12, b=25
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(terms(text))) for doc_id, text in doc_rows if terms(text)
    ]
    num_docs = len(doc_terms)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def score(term_freqs: Counter, query_terms: Counter) -> int:
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
        return sum(
            query_freq
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term, query_freq in query_terms.items()
            if term in term_freqs
        )

    results = []
    for query_id, text in query_rows:
        query_terms = Counter(terms(text))
        top_k = sorted(
            (-score(term_freqs, query_terms), doc_id)
            for doc_id, term_freqs in doc_terms
        )[:k]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return results


def queries(spark, query_rows: list[tuple]):
    return spark.createDataFrame(query_rows, "item_id long, text string").coalesce(1)


def to_sparse_rows(dense: np.ndarray) -> CsrMatrix:
    rows, columns = np.nonzero(dense)
    return CsrMatrix(
        columns, dense[rows, columns], lengths_to_offsets((dense > 0).sum(axis=1))
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.integers(1, 9),
    st.sampled_from([3, 2**29]),
)
def test_pruned_top_k_matches_brute_force(seed, k, bucket_size, value_limit):
    rng = np.random.default_rng(seed)
    query_vectors, doc_vectors = (
        rng.integers(0, value_limit, (num_rows, 12))
        * (rng.random((num_rows, 12)) < rng.random())
        for num_rows in (5, 60)
    )
    doc_ids = rng.permutation(60) - 30
    top_k = TopKInnerProducts(to_sparse_rows(query_vectors), 12, k, bucket_size)
    for batch in (slice(0, 25), slice(25, 25), slice(25, 60)):
        top_k.add(doc_ids[batch], to_sparse_rows(doc_vectors[batch]))
    expected = [
        (query_id, doc_id, -neg_score)
        for query_id, products in enumerate(query_vectors @ doc_vectors.T)
        for neg_score, doc_id in sorted(zip(-products, doc_ids))[:k]
        if neg_score
    ]
    assert list(zip(*top_k.best())) == expected


def test_prunes_low_norm_buckets_and_rescores_few_pairs():
    rng = np.random.default_rng(0)
    scales = np.geomspace(1, 10**5, 4000).astype(np.int64)[:, None]
    doc_vectors = (
        rng.integers(1, 100, (4000, 40)) * (rng.random((4000, 40)) < 0.3) * scales
    )
    top_k = TopKInnerProducts(
        to_sparse_rows(rng.integers(0, 50, (10, 40))), 40, k=5, bucket_size=64
    )
    top_k.add(np.arange(4000), to_sparse_rows(doc_vectors))
    assert top_k.bounded < 10 * 4000 / 5
    assert top_k.rescored < top_k.bounded / 4


def test_search_job_matches_brute_force_bm25(spark, small_dir, small_texts):
    query_rows = list(
        zip(*pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict().values())
    )
    result_df = jobs.benchmark_matches(spark, small_dir)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(
        result_df, reference_bm25_ranking(list(small_texts.items()), query_rows, 20)
    )


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(2**22, 2**21), (700, 9000)])
def test_edge_cases_duplicates_and_ties_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    texts = [generate_text(seed, 1 + seed % 40, vocabulary=60) for seed in range(150)]
    texts += [*EDGE_CASE_TEXTS, "CAFÉ Café K9_k9 İ", *["w1 w2 copied"] * 80]
    doc_rows = list(zip(random.Random(0).sample(range(-200, 200), len(texts)), texts))
    doc_rows += doc_rows[:3]
    query_texts = [
        *EDGE_CASE_TEXTS,
        "Copied W1 w1",
        "cafÉ K9",
        "unheard of",
        *texts[:5],
    ]
    query_rows = [*enumerate(query_texts), (None, "w3"), (8, "w4")]

    index = lexical_search.build_index(
        make_docs_df(spark, [*doc_rows, (None, "w1")]), shard_bytes=shard_bytes
    )
    result_df = lexical_search.search(
        index,
        queries(spark, query_rows * 2),
        7,
        block_bytes=block_bytes,
        bucket_size=16,
    )
    assert_rows_equal(result_df, reference_bm25_ranking(doc_rows, query_rows, 7))


def test_custom_parameters_and_conflicting_column_names(spark):
    doc_rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id, vocabulary=9))
        for doc_id in range(20)
    ]
    extra_cols = dict.fromkeys(
        ["id", "key", "score", "rank", "terms", "query"], lit("other")
    )
    index = lexical_search.build_index(
        make_docs_df(spark, doc_rows).withColumns(extra_cols)
    )
    queries_df = spark.createDataFrame(
        [("q", "w1 w2")], "name string, body string"
    ).withColumns(extra_cols)
    result_df = lexical_search.search(
        index, queries_df, 3, key="name", text="body", k1_tenths=9, b_percent=75
    )
    assert result_df.columns == ["name", "rank", "doc_id", "score"]
    assert_rows_equal(
        result_df, reference_bm25_ranking(doc_rows, [("q", "w1 w2")], 3, k1=9, b=75)
    )


def test_zero_idf_term_returns_no_matches(spark):
    index = lexical_search.build_index(documents(spark, ["the"] * 600 + ["the end"]))
    result_df = lexical_search.search(
        index, queries(spark, [(1, "the"), (2, "the end")])
    )
    assert_rows_equal(result_df.select("item_id", "doc_id"), [(2, 600)])


def test_indexes_can_be_merged(spark):
    doc_rows = [
        (doc_id, generate_text(doc_id, 12, vocabulary=15)) for doc_id in range(30)
    ]
    old_index, new_index = (
        lexical_search.build_index(make_docs_df(spark, batch))
        for batch in (doc_rows[:9], doc_rows[9:])
    )
    merged_index = lexical_search.InvertedIndex.of(
        old_index.shards.union(new_index.shards)
    )
    query_rows = [(1, "w1 w7 w7")]
    result_df = lexical_search.search(merged_index, queries(spark, query_rows))
    assert_rows_equal(result_df, reference_bm25_ranking(doc_rows, query_rows, 20))


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["", "?"], [(1, "a")]), (["a"], [])]
)
def test_empty_index_or_query_set_returns_no_matches(spark, texts, items):
    index = lexical_search.build_index(documents(spark, texts))
    assert lexical_search.search(index, queries(spark, items)).collect() == []
