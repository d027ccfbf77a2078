"""Tests for sentiment classifiers and sentiment store maintenance jobs."""

import json
from pathlib import Path

import numpy as np
import onnxruntime
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tapewire.deployment import Deployment
from tapewire.plans.prices.upkeep import daily_bars_merge
from tapewire.plans.sentiment import labels
from tapewire.plans.stores.streams import sentiment_stream_upsert
from tapewire.schemas import NEWS_TOPIC
from tapewire.sentiment.classifiers import LexiconClassifier, PythonClassifier
from tapewire.sentiment.pretrained import OnnxModel
from tests.awkward import generate_edge_case_tables
from tests.builders import START, TERM_WEIGHTS, at, create_data_dir, make_df, message
from tests.compare import assert_rows_equal, to_sorted_rows

EXPECTED_LABELS = {
    "": "POSITIVE",
    "LOSS": "NEGATIVE",
    "surge, loss": "POSITIVE",
    "surge loss2loss": "NEGATIVE",
    "losses plunged": "POSITIVE",
    "éloss": "NEGATIVE",
    "word " * 5000 + "fraud": "NEGATIVE",
    None: None,
}


def record(record_id: int, title: str | None, url: str | None = None) -> tuple:
    return record_id, title, None, at(hours=record_id), url, START


@pytest.mark.parametrize("unused_terms", [0, 50_000])
def test_lexicon_classifier_handles_small_and_large_lexicons(spark, unused_terms):
    terms = TERM_WEIGHTS + [(f"unused{i}", i % 3) for i in range(unused_terms)]
    classifier = LexiconClassifier(make_df(spark, "sentiment_terms", terms))
    texts = make_df(spark, "text STRING", [(text,) for text in EXPECTED_LABELS] * 2)
    assert_rows_equal(
        classifier.label(texts, "text"), list(EXPECTED_LABELS.items()) * 2
    )


def test_python_model_receives_no_nulls_or_duplicates(spark):
    def label_by_length(texts):
        assert None not in texts and len(set(texts)) == len(texts)
        return [str(len(text)) for text in texts]

    texts = ["a\x00b", "a\x00b", "a\x00", "", None]
    df = make_df(spark, "text STRING", [(text,) for text in texts]).coalesce(1)
    labelled_df = PythonClassifier.of(label_by_length).label(df, "text")
    assert_rows_equal(labelled_df, list(zip(texts, ["3", "3", "2", "0", None])))


def test_raises_when_model_returns_too_few_labels(spark):
    df = make_df(spark, "text STRING", [("a",), ("b",)]).coalesce(1)
    with pytest.raises(PySparkException, match="shorter"):
        PythonClassifier.of(lambda texts: ["POSITIVE"]).label(df, "text").collect()


def test_plain_function_can_replace_classifier(spark, tmp_path):
    def label_by_case(texts):
        return ["NEGATIVE" if text.isupper() else "POSITIVE" for text in texts]

    data_dir = create_data_dir(
        tmp_path,
        news_records=[record(1, "SURGE"), record(2, None)],
        news_messages=[message(1, {"title": "SURGE"}, topic=NEWS_TOPIC)],
        stored_sentiments=[("SURGE", "POSITIVE"), ("other", None)],
    )
    labelled_df = labels.headline_sentiment(spark, data_dir, classifier=label_by_case)
    assert_rows_equal(labelled_df, [(1, "SURGE", "NEGATIVE"), (2, None, None)])
    stored_df = sentiment_stream_upsert(spark, data_dir, classifier=label_by_case)
    assert_rows_equal(stored_df, [("SURGE", "NEGATIVE"), ("other", None)])


def test_backfill_classifies_only_headlines_with_missing_labels(spark, tmp_path):
    def label_missing(texts):
        assert set(texts) <= {"unlabelled", "absent"}
        return ["NEW"] * len(texts)

    data_dir = create_data_dir(
        tmp_path / "data",
        news_records=[
            record(n, t) for n, t in enumerate(["known", "unlabelled", "absent", None])
        ],
        stored_sentiments=[("known", "NEUTRAL"), ("unlabelled", None)],
    )
    expected = [("known", "NEUTRAL"), ("unlabelled", "NEW"), ("absent", "NEW")]
    for outcomes in (["kept", "filled", "inserted"], ["kept"] * 3):
        result_df = labels.sentiment_store_backfill(
            spark, data_dir, str(tmp_path / "work"), label_missing
        )
        assert_rows_equal(
            result_df, [(*row, outcome) for row, outcome in zip(expected, outcomes)]
        )


def test_rescoring_and_cleanup_are_idempotent(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data",
        news_records=[record(1, "draft", "u"), record(2, "loss", "u")],
        stored_sentiments=[
            ("draft", "POSITIVE"),
            ("loss", "POSITIVE"),
            ("elsewhere", None),
        ],
    )
    work_dir = str(tmp_path / "work")
    assert labels.sentiment_store_rescore(spark, data_dir, work_dir).count() == 2
    assert labels.sentiment_store_rescore(spark, data_dir, work_dir).isEmpty()
    assert labels.retitled_headline_cleanup(spark, data_dir, work_dir).count() == 1
    assert labels.retitled_headline_cleanup(spark, data_dir, work_dir).isEmpty()
    store = Deployment(spark, data_dir, work_dir).sentiment_store()
    assert_rows_equal(store.read(), [("loss", "NEGATIVE"), ("elsewhere", "POSITIVE")])


def test_daily_bars_merge_is_idempotent(spark, tmp_path):
    dirs = create_data_dir(tmp_path / "data", **generate_edge_case_tables()), str(
        tmp_path / "work"
    )
    initial_rows = to_sorted_rows(daily_bars_merge(spark, *dirs))
    assert {row[-1] for row in initial_rows} == {"inserted", "updated", "kept"}
    assert_rows_equal(
        daily_bars_merge(spark, *dirs), [(*row[:-1], "kept") for row in initial_rows]
    )


class CountingSession:
    """Fake ONNX session whose logits are the fractions of "bad" and "good" tokens per chunk."""

    def __init__(self, *_):
        self.name = "input_ids"

    def get_inputs(self):
        return [self]

    def run(self, _, inputs):
        ids = inputs["input_ids"]
        assert ids.shape[1] <= 6 and (ids[:, 0] == 1).all()
        lengths = (ids != 0).sum(axis=1)
        return [
            np.stack([(ids == token).sum(axis=1) / lengths for token in (3, 4)], axis=1)
        ]


def test_pretrained_model_does_not_truncate_long_texts(tmp_path: Path, monkeypatch):
    vocabulary = {
        token: n for n, token in enumerate(["[PAD]", "[CLS]", "[UNK]", "bad", "good"])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 1)]
    )
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    config = {
        "id2label": {"0": "NEGATIVE", "1": "POSITIVE"},
        "max_position_embeddings": 6,
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    (tmp_path / "model.onnx").write_bytes(b"")
    monkeypatch.setattr(onnxruntime, "InferenceSession", CountingSession)

    texts = ["good", "bad " + "filler " * 30 + "good good", "good bad bad", ""]
    predictions = OnnxModel(tmp_path.as_uri(), pieces_per_call=3)(texts)
    assert predictions == ["POSITIVE", "POSITIVE", "NEGATIVE", "NEGATIVE"]
