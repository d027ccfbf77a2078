"""Tests for evaluating trained models on held-out data."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from tapewire.operators.bars import daily_bars
from tapewire.sentiment import direction
from tapewire.sentiment.classifiers import LexiconClassifier
from tests.builders import START, TERM_WEIGHTS, at, make_df
from tests.compare import assert_rows_equal, to_sorted_rows

BEFORE_THE_TEST, IN_THE_TEST = START, at(days=90)


def read_report(work_dir: Path) -> dict:
    (report_path,) = work_dir.glob("scores/*/*.json")
    return json.loads(report_path.read_text())


def make_judgement_rows(labeled_headlines, timestamp, first_id=0) -> list[tuple]:
    return [
        (first_id + n, headline, label, timestamp)
        for n, (headline, label) in enumerate(labeled_headlines)
    ]


def test_direction_features_have_no_lookahead_bias(spark):
    classifier = LexiconClassifier(make_df(spark, "sentiment_terms", TERM_WEIGHTS))
    start_date = START.date()

    def make_examples(close_prices: list[float], titles: list[str]):
        quote_rows = [
            (
                n,
                "A",
                start_date + timedelta(n),
                None,
                None,
                None,
                close_price,
                None,
                START,
            )
            for n, close_price in enumerate(close_prices)
        ]
        news_rows = [
            (n, title, None, at(days=n, hours=23), None, START)
            for n, title in enumerate(titles)
        ]
        bars_df = daily_bars(make_df(spark, "quote_records", quote_rows))
        return direction.build_examples(
            make_df(spark, "news_records", news_rows), bars_df, classifier
        )

    rising_df = make_examples([1, 2, 3], ["$B", "$A surge", "$A surge"])
    flat_df = make_examples([1, 2, 2], ["$B", "$A surge", "$A fraud"])
    assert_rows_equal(
        rising_df.select(*direction.FEATURE_COLUMNS),
        to_sorted_rows(flat_df.select(*direction.FEATURE_COLUMNS)),
    )
    assert (rising_df.first().went_up, flat_df.first().went_up) == (True, False)
    assert direction.filter_known_before(rising_df, start_date + timedelta(2)).isEmpty()


def make_news_rows(titles: list) -> list[tuple]:
    return [(n, title, None, None, None, START) for n, title in enumerate(titles)]
