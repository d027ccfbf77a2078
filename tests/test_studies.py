"""Test peer correlations, the event study and article search on hand-verifiable inputs."""

import math
import random
import statistics
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest

from tapewire import cli
from tapewire.operators import peers
from tapewire.operators.peers import find_top_correlated_peers
from tapewire.plans.news.reports import article_search, headline_event_study
from tapewire.sentiment.classifiers import LexiconClassifier, label_distinct
from tests.builders import (
    TERM_WEIGHTS,
    make_article,
    at,
    create_data_dir,
    make_df,
    news_body,
)
from tests.compare import assert_rows_equal, to_sorted_rows

BAR_SCHEMA = "symbol STRING, trade_date DATE, close_price DOUBLE"


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def reference_peers(closes: dict[str, dict[int, float]]) -> list[tuple]:
    ratios_by_symbol = {}
    for symbol, series in closes.items():
        ratios = {
            b: series[b] / series[a] for a, b in zip(sorted(series), sorted(series)[1:])
        }
        ratios_by_symbol[symbol] = {
            d: ratio for d, ratio in ratios.items() if 0.7 <= ratio <= 1.4
        }
    top_peers = []
    for symbol, symbol_ratios in ratios_by_symbol.items():
        candidates = []
        for peer, peer_ratios in ratios_by_symbol.items():
            x, y = (
                [side[d] for d in symbol_ratios if d in peer_ratios]
                for side in (symbol_ratios, peer_ratios)
            )
            both_vary = len(set(x)) > 1 and len(set(y)) > 1
            if (
                peer != symbol
                and len(x) >= max(10, len(symbol_ratios) / 2)
                and both_vary
            ):
                correlation = statistics.correlation(x, y)
                candidates.append((-round(correlation, 9), peer, len(x), correlation))
        top_peers += [
            (symbol, rank, *candidate[1:])
            for rank, candidate in enumerate(sorted(candidates)[:5], 1)
        ]
    return top_peers


@pytest.mark.parametrize("block_size", [1024, 7])
def test_peers_with_ties_gaps_splits_and_constant_prices(spark, block_size):
    rng = random.Random(0)
    closes = {
        f"S{n}": {d: rng.uniform(9, 11) for d in rng.sample(range(60), 8 + n * 5 // 2)}
        for n in range(20)
    }
    full_series = {d: rng.uniform(9, 11) * (1 if d < 30 else 0.5) for d in range(60)}
    closes |= {symbol: full_series for symbol in ("é", "a", "B", "😀", "Ａ", " B", "Z")}
    closes["FLAT"] = dict.fromkeys(range(60), 5.0)
    closes["HALTED"] = {d: 5.0 if d < 40 else rng.uniform(5, 6) for d in range(60)}
    closes["EARLY"] = {d: rng.uniform(9, 11) for d in range(-12, 14)}
    rows = [
        (symbol, day(d), close)
        for symbol, series in closes.items()
        for d, close in series.items()
    ]
    peers_df = find_top_correlated_peers(
        make_df(spark, BAR_SCHEMA, rows), block_size=block_size
    )
    assert_rows_equal(peers_df, reference_peers(closes))


@pytest.mark.parametrize("symbols", [0, 1, 3])
def test_peers_with_fewer_symbols_than_top_k_and_empty_blocks(spark, symbols):
    rng = random.Random(2)
    closes = {
        f"S{n}": {d: rng.uniform(9, 11) for d in range(14)} for n in range(symbols)
    }
    closes["BRIEF"] = {0: 9.0, 1: 10.0}
    rows = [
        (symbol, day(d), close)
        for symbol, series in closes.items()
        for d, close in series.items()
    ]
    assert_rows_equal(
        find_top_correlated_peers(make_df(spark, BAR_SCHEMA, rows), block_size=1),
        reference_peers(closes),
    )


def count_shuffled_rows(df) -> int:
    """Return the total shuffle records written by a query. The query must have already run."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_shuffled_rows_per_symbol_do_not_grow_with_block_count(spark):
    rng = random.Random(1)
    closes = {f"S{n}": {d: rng.uniform(9, 11) for d in range(14)} for n in range(160)}
    rows = [
        (symbol, day(d), close)
        for symbol, series in closes.items()
        for d, close in series.items()
    ]
    for block_size in (1024, 8):
        peers_df = find_top_correlated_peers(
            make_df(spark, BAR_SCHEMA, rows), block_size=block_size
        )
        assert_rows_equal(peers_df, reference_peers(closes))
        peers_df.collect()
        # At most eight tasks each emit five peers per symbol, even with twenty blocks.
        assert 0 < count_shuffled_rows(peers_df) <= 5 * 8 * len(closes)


def test_ranks_peers_indistinguishable_in_single_precision(spark):
    rng = np.random.default_rng(3)
    base_returns = rng.normal(0, 0.02, 30)
    ratios = {f"TWIN{n}": 1 + base_returns + rng.normal(0, 1e-5, 30) for n in range(40)}
    ratios |= {
        f"FAINT{n}": 1 + 1e-7 * (base_returns + rng.normal(0, 0.02, 30))
        for n in range(8)
    }
    ratios["CONTRARY"] = 1 - base_returns
    # These series have near-zero variance where they overlap the others, but vary widely afterwards.
    for n in range(12):
        low_variance_ratios = 1.3 + 1e-5 * (base_returns + rng.normal(0, 0.02, 30))
        ratios[f"STEADY{n}"] = np.concatenate(
            [low_variance_ratios, rng.uniform(0.7, 0.8, 20)]
        )
    closes = {
        symbol: dict(enumerate(np.cumprod(series).tolist()))
        for symbol, series in ratios.items()
    }
    rows = [
        (symbol, day(d), close)
        for symbol, series in closes.items()
        for d, close in series.items()
    ]
    assert_rows_equal(
        find_top_correlated_peers(make_df(spark, BAR_SCHEMA, rows), block_size=1),
        reference_peers(closes),
    )


def test_running_top_k_prunes_most_double_precision_correlations(monkeypatch):
    block_size, num_blocks, num_days = 16, 100, 40
    ratios = np.random.default_rng(4).uniform(
        0.9, 1.1, (block_size * num_blocks, num_days)
    )
    series = {
        "block": np.arange(len(ratios)) // block_size,
        "symbol": [f"S{n:04}" for n in range(len(ratios))],
        "day": [list(range(num_days))] * len(ratios),
        "price_ratio": list(ratios),
    }
    blocks = [
        peers._serialize_block(pa.table(series).slice(n * block_size, block_size))
        for n in range(num_blocks)
    ]
    tiles = [
        pa.table([*peer_block.columns, *blocks[0].columns], list("abcd"))
        for peer_block in blocks
    ]
    original_correlations = peers._correlations
    pair_counts = []

    def correlations_spy(left, right, overlap, mask):
        pair_counts.append(overlap.size)
        return original_correlations(left, right, overlap, mask)

    monkeypatch.setattr(peers, "_correlations", correlations_spy)
    result = pa.Table.from_batches(
        peers._find_top_peers_in_tiles(pa.concat_tables(tiles).to_batches(), 5)
    )
    expected = [
        (f"S{row:04}", f"S{column:04}", num_days, float(correlations[column]))
        for row, correlations in enumerate(np.corrcoef(ratios)[:block_size])
        for column in np.argsort(-correlations)[1:6]
    ]
    assert_rows_equal(result, expected)
    assert sum(pair_counts) < block_size * len(ratios) / 5


def test_event_study_assigns_headlines_to_next_close_and_skips_sentiment_ties(
    spark, tmp_path
):
    closes = {"A": {0: 100, 1: 110, 4: 121, 5: 60}, "B": {0: 100, 1: 100, 4: 90, 5: 90}}
    quotes = [
        (100 * ord(symbol) + d, symbol, day(d), None, None, None, float(close), 1, at())
        for symbol, series in closes.items()
        for d, close in series.items()
    ]
    midnight = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # The first headline falls exactly on the second day's close. The next two cancel out, and the last is too late.
    headlines = [
        ("$A surge", 45),
        ("$B loss", 30),
        ("$B record", 44.9),
        ("$B fraud", 141),
    ]
    headlines += [("$A surge", 130)]
    news = [
        (n, title, None, None, None, midnight + timedelta(hours=hours))
        for n, (title, hours) in enumerate(headlines)
    ]
    data_dir = create_data_dir(tmp_path, quote_records=quotes, news_records=news)
    expected = [("POSITIVE", -1, 1, 0.05, 0.05), ("POSITIVE", 0, 1, 0.1, 0.15)]
    assert_rows_equal(headline_event_study(spark, data_dir), expected)


def test_article_search_uses_latest_text_per_url(spark, tmp_path, configured, capsys):
    older_articles = [
        make_article("Profit profit", url="a"),
        make_article(7, url="c", description="Warning"),
    ]
    newer_articles = [
        make_article("PROFIT-warning", url="b", description="profit"),
        make_article("Calm", url="a"),
        make_article("profit", url="a"),
        make_article("profit", url=None),
        "not an object",
    ]
    responses = [
        (2, at(), news_body(older_articles)),
        (1, at(hours=1), news_body(newer_articles)),
    ]
    dirs = create_data_dir(tmp_path / "data", news_responses=responses), str(
        tmp_path / "work"
    )
    configured({"spark.tapewire.searches": "Profit,warning profit,unheard,?"})

    def bm25_score(doc_freq: int, term_freq: int, doc_length: int) -> float:
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * 2.2 * term_freq / (term_freq + 0.3 + 0.9 * doc_length / (5 / 3))

    assert_rows_equal(
        article_search(spark, *dirs),
        [
            ("Profit", 1, "b", "PROFIT-warning", bm25_score(1, 2, 3)),
            (
                "warning profit",
                1,
                "b",
                "PROFIT-warning",
                bm25_score(1, 2, 3) + bm25_score(2, 1, 3),
            ),
            ("warning profit", 2, "c", None, bm25_score(2, 1, 1)),
        ],
    )
    cli.main(["search", "calm", "--work", dirs[1]])
    assert "Calm" in capsys.readouterr().out


def test_label_distinct_matches_classifier_labels_with_single_scan(spark, tmp_path):
    texts = [None, "", "?", "loss", "loss loss surge", "quiet fraud record", "a b c"]
    rows = [(text, weight, "mine", None) for text in texts for weight in (1, None)]
    make_df(
        spark, "text STRING, weight INT, term STRING, score INT", rows
    ).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    classifier = LexiconClassifier(make_df(spark, "sentiment_terms", TERM_WEIGHTS))
    labelled_df = label_distinct(classifier, rows, "text")
    assert (
        labelled_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    assert_rows_equal(labelled_df, to_sorted_rows(classifier.label(rows, "text")))
