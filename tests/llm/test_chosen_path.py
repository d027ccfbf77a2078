"""Tests for the similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tapewire.llm import chosen_path, jobs
from tapewire.llm.chosen_path import (
    SimilarityJoinConfig,
    deduplicate_by_similarity,
    cluster_near_duplicates,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_docs_df, generate_text


def brute_force_clusters(texts: dict) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.decode().lower() for word in (text or "").encode().split()]
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    clusters, degrees = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "plan",
    [
        SimilarityJoinConfig(recall=0.99999),
        SimilarityJoinConfig(recall=0.99999, bucket_size=3, tile_size=8),
    ],
)
def test_clusters_and_degrees_match_brute_force(spark, plan):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 30,
        base_text.upper(),
        "a b c",
        "A  b\nc",
        "a b",
    ]
    texts += [
        apply_random_edits(base_text, rng.randrange(1, 5), rng) for _ in range(70)
    ]
    texts += [
        f"{shared_prefix} {generate_text(seed, rng.randrange(5, 60))}"
        for seed in range(10, 60)
    ]
    chain_words = generate_text(3, 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 200, rng),
    ]
    rng.shuffle(texts)
    actual = cluster_near_duplicates(documents(spark, texts), plan).collect()
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert sorted(map(tuple, actual)) == expected
    deduped_rows = deduplicate_by_similarity(documents(spark, texts), plan).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {cluster_id for _, cluster_id, _ in expected}
    )


def test_large_cluster_takes_linear_work_and_includes_single_edge_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_text = generate_text(1, 200)
    reach_totals = []
    cluster_texts = [apply_random_edits(base_text, 2, rng) for _ in range(600)]
    # Each of these meets the similarity threshold with exactly one cluster member.
    single_match_texts = [
        f"{cluster_texts[i]} {generate_text(i + 2, 44)}" for i in range(5)
    ]
    unmatched_texts = [f"{base_text} {generate_text(9, 70)}"]
    original_fn = chosen_path._promising_members

    def record_reach(leaves_df, *args):
        reach_totals.append(leaves_df.agg(F.sum("reach")).first()[0])
        return original_fn(leaves_df, *args)

    monkeypatch.setattr(chosen_path, "_promising_members", record_reach)
    config = SimilarityJoinConfig(bucket_size=4, tile_size=8)
    deduped_df = deduplicate_by_similarity(
        documents(spark, cluster_texts + single_match_texts + unmatched_texts), config
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 605]
    assert len(reach_totals) == 2 and sum(reach_totals) < 3 * config.runs * len(
        cluster_texts
    )


def test_run_count_increases_with_target_recall():
    assert (
        SimilarityJoinConfig(recall=0.9).runs
        < SimilarityJoinConfig().runs
        < SimilarityJoinConfig(recall=0.99999).runs
    )
    assert (
        1 - 0.8 ** SimilarityJoinConfig().depth
    ) ** SimilarityJoinConfig().runs < 0.001


def test_handles_duplicate_rows_null_keys_and_column_name_conflicts(spark):
    text = generate_text(5, 100)
    docs_df = make_docs_df(
        spark,
        [(7, text), (7, text), (None, text), (9, f"{text} more"), (3, None), (4, None)],
    )
    actual = cluster_near_duplicates(
        docs_df.withColumns({"node": lit(1), "class_id": lit(2)})
    ).collect()
    expected = [(3, 3, 0), (4, 4, 0), (7, 7, 3), (7, 7, 3), (9, 7, 3), (None, 7, 3)]
    assert sorted(map(tuple, actual), key=str) == expected
    assert cluster_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_keeps_one_row_per_cluster_with_null_or_duplicate_keys(spark):
    a, b, c, d, e, f = (generate_text(seed, 100) for seed in range(6, 12))
    retained = [
        (None, a),
        (None, b),
        (1, c),
        (1, d),
        (2, e),
        (3, None),
        (None, None),
        (4, " "),
    ]
    duplicates = [
        (None, a),
        (5, c),
        (None, f"{c} more"),
        (1, d),
        (3, None),
        (8, f"{e} more"),
    ]
    retained, duplicates = [*retained, (6, f"{f} more"), (7, " ")], [
        *duplicates,
        (None, f),
    ]
    docs_df = make_docs_df(spark, duplicates + retained).withColumns(
        {"name": lit(1), "row": lit(2)}
    )
    expected = [(*row, 1, 2) for row in retained]
    actual = map(tuple, deduplicate_by_similarity(docs_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_removes_near_duplicates_with_same_key(spark):
    text = generate_text(12, 100)
    for key in (None, 1):
        assert (
            deduplicate_by_similarity(
                make_docs_df(spark, [(key, text), (key, f"{text} more")])
            ).count()
            == 1
        )


def test_near_duplicate_job_matches_brute_force(spark, small_dir, small_texts):
    actual = jobs.near_duplicate_classes(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(small_texts)
