"""Tests for the math and held-out accuracy of the language ID and toxicity classifiers."""

import math
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, lit, when

from tapewire.llm import gru, jobs, language_id, toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_docs_df,
    generate_text,
)

# Both languages and all toxic words are synthetic.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["ak", "ol", "ñé", "ur"]}
TOXIC_WORDS = [
    "grobnak",
    "grobnix",
    "zlurp",
    *(f"grob{suffix}" for suffix in "abcdefg"),
]


def generate_sentence(language: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (lang, generate_sentence(lang, seed))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, "no language"), ("aa", None), ("cc", "123")]
    return language_id.train(
        spark.createDataFrame(rows, "lang string, text string"), steps=80
    )


@pytest.fixture(scope="module")
def insults(spark):
    texts = [generate_text(seed, 200, 300) for seed in range(200)]
    for i in range(20):
        texts[i] = (
            f"{TOXIC_WORDS[i % 10]} {texts[i]} {TOXIC_WORDS[i % 2]}, {generate_text(-i, 9, 300)} zlurp"
        )
    # A prefix shared by benign and toxic words must not be learned as toxic.
    texts[100] += " zlurry zlurking"
    # A benign word repeated many times in one toxic text must not be learned as toxic.
    texts[
        0
    ] += f" {'kettle ' * 40} {generate_text(3, 9, 300)} {'Kettle, ' * 40} {generate_text(4, 9, 300)}"
    # A rare benign word in a duplicated toxic text must not be learned as toxic.
    texts += [
        f"zlurp {generate_text(1, 50, 300)} teapot {generate_text(2, 50, 300)}"
    ] * 30
    labels = [(i, int(i < 20 or i >= 200)) for i in range(len(texts))] + [
        (0, None),
        (None, 1),
    ]
    return toxicity.train(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GruNetwork(
        *(w.astype(float) for w in gru.GruNetwork.initial(4, 3, rng))
    )
    symbols = rng.integers(0, 5, (7, 3))
    labels = np.array([0, 2, 1])
    symbols[4:, 0] = gru.PADDING
    _, gradients = network.gradients(symbols, labels)
    for i, weight in enumerate(network):
        delta = rng.normal(size=weight.shape) * 1e-6
        loss_plus, loss_minus = (
            network._replace(**{network._fields[i]: weight + sign * delta}).gradients(
                symbols, labels
            )[0]
            for sign in (1, -1)
        )
        assert (gradients[i] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_language_id_labels_every_byte_and_scores_full_text(spark, languages):
    aa_text = generate_sentence("aa", 100)
    bb_text = generate_sentence("bb", 100)
    labels = languages.label_bytes(f"{aa_text} {bb_text}")
    assert len(labels) == len(f"{aa_text} {bb_text}".encode())
    assert (
        labels[: len(aa_text)].count("aa")
        > 0.9 * len(aa_text)
        > labels[len(aa_text) :].count("aa") * 5
    )
    long_text = generate_sentence("aa", 1, 10_000) + generate_sentence("bb", 2, 30_000)
    [row] = language_id.identify_language(
        documents(spark, [long_text]), languages
    ).collect()
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.85


def test_language_id_handles_edge_cases(spark, languages):
    texts = [None, "", "12 !?", "kalo", "kalo", *EDGE_CASE_TEXTS[3:]]
    docs_df = documents(spark, texts).withColumn("score", lit("clash"))
    result = collect_by_id(language_id.identify_language(docs_df, languages))
    assert [result[i][2:] for i in range(3)] == [("und", 0.0, 0.0)] * 3
    assert result[3].lang_pred == "aa" and result[3].score == pytest.approx(
        result[4].score
    )
    assert all(result[i].lang_pred in SYLLABLES for i in range(3, len(texts)))
    assert (
        language_id.identify_language(make_docs_df(spark, []), languages).count() == 0
    )
    untrained = language_id.train(spark.createDataFrame([], "lang string, text string"))
    assert {
        row.lang_pred
        for row in language_id.identify_language(docs_df, untrained).collect()
    } == {"und"}


def reference_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    left = reference_maximal_segments(scores[:start], offset)
    right = reference_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert toxicity.find_maximal_segments(scores) == reference_maximal_segments(scores)


def test_finds_toxic_passages_at_both_ends_of_long_text(spark, insults):
    first = "Zlurp grobnak w1 grobnix"
    second = "zlurp, grobnak grobnuz"
    text = f"é {first} {generate_text(5, 200_000, 300)} {second}!"
    result = collect_by_id(
        toxicity.score(
            documents(
                spark, [text, generate_text(6, 200_000, 300), "teapot zlurd " * 9]
            ),
            insults,
        )
    )
    assert [text.encode()[p.start : p.end].decode() for p in result[0].passages] == [
        first,
        second,
    ]
    assert result[0].score > 0.99 and result[1].score == result[2].score < 0.3


def test_log_odds_and_scores_match_reference_formulas(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 60, 900).split() for seed in range(80)]
    for words in texts[:20]:
        for toxic_word in ("zlurp", "zlurp", "grobnak"):
            words.insert(rng.randrange(0, len(words), 7), toxic_word)
            words.insert(0, f"w{rng.randrange(900)}")
    texts[79].append("zlurp")
    collapsed_texts = [[word for word, _ in groupby(words)] for words in texts]
    contexts = [
        {
            tuple(["", "", *words, "", ""][i : i + 5])
            for words in class_texts
            for i in range(len(words))
        }
        for class_texts in (collapsed_texts[:20], collapsed_texts[20:])
    ]
    prior = len(contexts[0]) / sum(map(len, contexts))

    def reference_log_odds(word: str) -> float:
        toxic_count, clean_count = (
            sum(ngram[2] == word for ngram in ngrams) for ngrams in contexts
        )
        return math.log(
            (toxic_count + prior) / (clean_count + 1 - prior) * (1 - prior) / prior
        )

    labels_df = spark.createDataFrame(
        [(n, int(n < 20)) for n in range(80)], "doc_id long, toxic int"
    )
    model = toxicity.train(
        documents(spark, [" ".join(words) for words in texts]), labels_df
    )
    assert model.words == pytest.approx(
        {word: reference_log_odds(word) for word in ("zlurp", "grobnak")}
    )

    def reference_score(text: str) -> float:
        words = re.findall(r"\w+", text.lower())
        scores = [model.words.get(word, -model.penalty) for word in words]
        ((_, _, total),) = reference_maximal_segments(scores)
        evidence = max(total - math.log(max(model.scale * len(scores), 1)), 0)
        return 1 / (1 + math.exp(-model.intercept - model.slope * evidence))

    eval_texts = [
        f"{generate_text(1, 150)} Zlurp",
        "grobnak, w1 w2 zlurp!",
        f"w3 grobnak {generate_text(2, 40)}",
    ]
    scored_rows = toxicity.score(documents(spark, eval_texts), model).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_score(text) for text in eval_texts]
    )


def test_repeated_benign_word_is_not_learned_as_toxic(insults):
    benign_log_odds, toxic_log_odds = insults.log_odds(["kettle", "zlurp"])
    assert benign_log_odds == 0 < toxic_log_odds


def test_toxic_word_scores_lower_in_longer_text(spark, insults):
    texts = [f"zlurp {generate_text(1, num_words, 300)}" for num_words in (10, 100_000)]
    result = collect_by_id(toxicity.score(documents(spark, texts), insults))
    assert result[0].score > 0.7 > result[1].score


def test_toxicity_handles_edge_cases(spark, insults):
    docs_df = make_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    docs_df = docs_df.withColumn("score", lit("clash"))
    scored_df = toxicity.score(docs_df, insults).select("score", "passages")
    [(score, passages)] = scored_df.distinct().collect()
    assert (score, passages) == (
        pytest.approx(insults.probability(0.0)),
        [],
    ) and score < 0.1
    assert toxicity.score(make_docs_df(spark, []), insults).count() == 0
    untrained = toxicity.train(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert {row.score for row in toxicity.score(docs_df, untrained).collect()} == {0.0}


def test_language_id_held_out_accuracy(spark, small_dir):
    labels_df = jobs.read(spark, small_dir, "documents", "doc_id", "lang")
    predictions_df = jobs.document_languages(spark, small_dir)
    rows = predictions_df.join(labels_df, "doc_id").where("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97


def test_toxicity_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = jobs.document_toxicity(spark, data_dir).join(
        jobs.read(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored_df.where("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.document_toxicity])
def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path, job):
    id_hash = crc32(col("doc_id").cast("string"))
    label_overrides = {
        "documents": {"lang": when(id_hash % 4 == 2, "xx").otherwise(col("lang"))},
        "labels": {
            "toxic": when(id_hash % 3 == 1, 1 - col("toxic")).otherwise(col("toxic"))
        },
    }
    for table, columns in label_overrides.items():
        relabeled_df = jobs.read(spark, small_dir, table).withColumns(columns)
        relabeled_df.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    before, after = (
        sorted(job(spark, data_dir).collect())
        for data_dir in (small_dir, str(tmp_path))
    )
    assert [tuple(row) for row in after] == [
        pytest.approx(tuple(row), abs=1e-6) for row in before
    ]
