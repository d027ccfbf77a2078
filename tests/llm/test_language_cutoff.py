"""Tests for the unknown-language cutoff and for training data coverage.

The corpora use synthetic languages.
"""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline as pipeline
from tapewire.llm import gru, jobs, language_id
from tapewire.llm.arrays import RaggedArray
from tests.builders import make_df
from tests.llm.corpora import documents

DOC_SCHEMA = "doc_id long, text string, lang string"
UNSEEN_SCRIPT_TEXTS = [
    "ارتفعت الأسعار في السوق هذا الصباح بعد أن أعلنت الشركة عن نتائجها الجديدة لهذا العام",
    "Сегодня утром цены на рынке выросли после того, как компания объявила свои результаты.",
    "今天早上，公司公布了新的业绩之后，市场上的价格上涨了，许多人都感到非常意外。",
    "आज सुबह कंपनी के नतीजे आने के बाद बाज़ार में दाम बढ़ गए और बहुत से लोग हैरान रह गए।",
]
FINNISH_TEXT = (
    "Hinnat nousivat markkinoilla tänä aamuna, kun yhtiö julkisti uudet tuloksensa. Monet "
    "sijoittajat olivat yllättyneitä, sillä kukaan ei ollut odottanut näin hyvää vuotta."
)


def made_up(language: int, seed: int, num_words: int = 50) -> str:
    """Generate synthetic text. Each language has its own 12 syllables over a shared alphabet."""
    rng = random.Random(language)
    phonemes = "bcdfghklmnprstvz", "aeiou", ["", "", *"lnrs"]
    syllables = ["".join(map(rng.choice, phonemes)) for _ in range(12)]
    rng.seed(f"{language} {seed}")
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def random_letters(seed: int) -> str:
    alphabet = string.ascii_lowercase + " " * 5 * (seed % 2)
    return "".join(random.Random(seed).choices(alphabet, k=300))


def make_unlabelled_rows(texts: list[str]) -> list[tuple]:
    return [(-1 - i, text, None) for i, text in enumerate(texts)]


@pytest.mark.parametrize("count", [2, 4, 60])
def test_keeps_known_languages_and_drops_unknown_texts(spark, small_dir, count):
    labelled = [(n, made_up(n % count, n), f"l{n % count}") for n in range(1200)]
    unlabelled = [(n, made_up(n % count, n), None) for n in range(1200, 2400)]
    mixed_row = (2400, f"{made_up(0, 0)} {made_up(1, 0)}", None)
    unknown_rows = make_unlabelled_rows(
        [*UNSEEN_SCRIPT_TEXTS, *map(random_letters, range(10))]
    )
    docs_df = make_df(
        spark, DOC_SCHEMA, [*labelled, *unlabelled, mixed_row, *unknown_rows]
    )
    retained_ids = {
        row.doc_id
        for row in pipeline.drop_unidentified(spark, docs_df, small_dir).collect()
    }
    assert len(retained_ids & set(range(1200, 2400))) >= 0.99 * 1200
    assert min(retained_ids) >= 0 and max(retained_ids) == 2400


def test_keeps_dataset_languages_and_drops_others(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = jobs.read(spark, data_dir, "documents", "doc_id", "text", "lang")
    unknown_texts = [
        *UNSEEN_SCRIPT_TEXTS,
        FINNISH_TEXT,
        random_letters(0),
        random_letters(1),
    ]
    unknown_df = make_df(spark, DOC_SCHEMA, make_unlabelled_rows(unknown_texts))
    retained_rows = pipeline.drop_unidentified(
        spark, docs_df.union(unknown_df), data_dir
    ).collect()
    assert [row.text for row in retained_rows if row.doc_id < 0] == []
    assert len(retained_rows) >= 0.99 * docs_df.count()


def test_training_sample_is_stratified_by_language(spark):
    rows = [(n, made_up(n, n, 5), f"l{min(n, 204):03}") for n in range(2000)]
    model = language_id.train(make_df(spark, DOC_SCHEMA, rows), max_texts=410, steps=4)
    assert model.languages == tuple(f"l{n:03}" for n in range(205))
    with pytest.raises(ValueError, match="205 languages"):
        language_id.train(make_df(spark, DOC_SCHEMA, rows), max_texts=204)


def test_training_does_not_truncate_long_texts(spark):
    # Each language has one long text, whose two halves have nothing in common.
    halves = {"a": (1, 2), "b": (3, 4)}
    rows = [
        (0, " ".join(made_up(n, 0, 9000) for n in pair), lang)
        for lang, pair in halves.items()
    ]
    model = language_id.train(make_df(spark, DOC_SCHEMA, rows), steps=150)
    predictions_df = language_id.identify_language(
        documents(spark, [made_up(n, 1) for n in (1, 2, 3, 4)]), model
    )
    assert [(row.lang_pred, row.score > 0.8) for row in predictions_df.collect()] == [
        (lang, True) for lang in "aabb"
    ]


def reference_mean_pooling(network: gru.GruNetwork, data: bytes) -> np.ndarray:
    def compute_states(chunk: bytes, direction: int) -> list[np.ndarray]:
        state = np.zeros(network.readout.shape[-1])
        states = []
        for byte in chunk:
            input_proj = network.inputs[direction, :, byte]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states.append(state)
        return states

    probabilities = []
    for start in range(0, len(data), language_id.CHUNK_BYTES):
        chunk = data[start : start + language_id.CHUNK_BYTES]
        for forward, backward in zip(
            compute_states(chunk, 0), compute_states(chunk[::-1], 1)[::-1]
        ):
            exp_logits = np.exp(
                network.readout[0] @ forward
                + network.readout[1] @ backward
                + network.bias
            )
            probabilities.append(exp_logits / exp_logits.sum())
    return np.mean(probabilities, axis=0)


def test_mean_pooling_matches_per_byte_reference():
    network = gru.GruNetwork.initial(6, 4, np.random.default_rng(0))
    texts = ["x", "y" * 64, made_up(0, 0), *UNSEEN_SCRIPT_TEXTS]
    model = language_id.LanguageIdModel(("a", "b", "c"), network)
    expected = [reference_mean_pooling(network, text.encode())[:-1] for text in texts]
    assert model.pooled(RaggedArray.of_bytes(pa.array(texts))) == pytest.approx(
        np.array(expected), 1e-4
    )


def test_ties_resolve_to_first_language(spark):
    network = gru.GruNetwork.initial(4, 3, np.random.default_rng(0))
    model = language_id.LanguageIdModel(
        ("a", "b"), network._replace(readout=network.readout * 0)
    )
    assert (
        language_id.identify_language(documents(spark, ["any"]), model)
        .first()
        .lang_pred
        == "a"
    )
