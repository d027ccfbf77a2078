"""Tests that live table results are independent of input order and batch boundaries."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import dayofmonth, lit

from tapewire.plans import discover_jobs
from tapewire.plans.statements import load_job_statements
from tapewire.schemas import NEWS_TOPIC, PRICE_TOPIC
from tapewire.sources.topics import get_captured_topic
from tapewire.streaming import prices as price_tables
from tapewire.streaming.history import DailyFactStore
from tapewire.streaming.prices import HeavyHitterSymbols, PriceJumpAlerts
from tapewire.streaming.runner import StreamRunner, await_termination
from tests.builders import at, create_data_dir, land, message, to_naive_datetime
from tests.compare import assert_rows_equal

JOBS = discover_jobs()
STATEMENTS = load_job_statements()
LIVE_JOBS = [
    name
    for name, job in JOBS.items()
    if ".live." in job.__module__ and name in STATEMENTS
]
STREAMED_TABLES = (
    "price_messages",
    "news_messages",
    "post_messages",
    "post_listings",
    "quote_responses",
)


@pytest.fixture
def run_after(spark, tmp_path):
    """Return a function that lands new rows and reruns a job in the same work directory."""
    data_dir = create_data_dir(tmp_path / "data")

    def land_and_run(job: str, **rows_by_table):
        for table, rows in rows_by_table.items():
            land(Path(data_dir), table, rows)
        return JOBS[job](spark, data_dir, str(tmp_path / "work"))

    return land_and_run


def price(offset: int, value: float, **since_start) -> tuple:
    return message(offset, {"symbol": "A", "price": value}, at(**since_start))


def headline(offset: int, title: str, **since_start) -> tuple:
    return message(offset, {"title": title}, at(**since_start), topic=NEWS_TOPIC)


def test_late_prices_update_and_retract_alert_weeks_ahead(run_after):
    def run_alert_job(*messages):
        alerts_df = run_after("price_jump_alert_stream", price_messages=list(messages))
        return alerts_df.select("msg_offset", "previous_price")

    assert_rows_equal(
        run_alert_job(price(1, 100, days=0), price(2, 108, days=60)), [(2, 100.0)]
    )
    assert_rows_equal(run_alert_job(price(3, 90, days=20)), [(3, 100.0), (2, 90.0)])
    assert_rows_equal(run_alert_job(price(4, 104, days=40)), [(3, 100.0), (4, 90.0)])


@pytest.mark.parametrize("most_minutes", [1000, 0])
def test_late_prices_are_compared_with_adjacent_ticks_across_any_gap(
    run_after, monkeypatch, most_minutes
):
    monkeypatch.setattr(PriceJumpAlerts, "most_minutes", most_minutes)
    rng, seconds, ticks = random.Random(6), 0, []
    for offset in range(150):
        seconds += rng.choice([0, 5, 50, 600, 4000, 30_000, 200_000])
        ticks.append((offset, rng.choice([100.0, 102.0, 110.0]), seconds))
    shuffled = [
        price(n, value, seconds=seconds) for n, value, seconds in rng.sample(ticks, 150)
    ]
    for batch in (shuffled[:110], shuffled[110:135], shuffled[135:]):
        alerts_df = run_after("price_jump_alert_stream", price_messages=batch)
    expected = [
        (curr[0], prev[1])
        for prev, curr in pairwise(ticks)
        if not 0.95 < curr[1] / prev[1] < 1.05
    ]
    assert_rows_equal(alerts_df.select("msg_offset", "previous_price"), expected)


def test_late_price_does_not_reprocess_entire_day(run_after, monkeypatch):
    job = "price_jump_alert_stream"
    day_prices = [price(n, 100, seconds=10 * n) for n in range(8640)]
    assert run_after(job, price_messages=day_prices).isEmpty()
    even_blocks_spy = Mock(wraps=price_tables.with_even_blocks)
    monkeypatch.setattr(price_tables, "with_even_blocks", even_blocks_spy)
    alerts_df = run_after(job, price_messages=[price(9000, 50, hours=13, seconds=-1)])
    assert_rows_equal(
        alerts_df.select("msg_offset", "previous_price"), [(9000, 100.0), (4680, 50.0)]
    )
    assert even_blocks_spy.call_args.args[0].count() == 7 + 2 * 59 + 2 * 23


def test_lookup_includes_prices_stored_with_null_minute(run_after, monkeypatch):
    job = "price_jump_alert_stream"
    original_record = DailyFactStore.record

    def record_with_null_minute(store, facts, load_id):
        return original_record(store, facts.withColumn("minute", lit(None)), load_id)

    with monkeypatch.context() as patch:
        patch.setattr(DailyFactStore, "record", record_with_null_minute)
        run_after(job, price_messages=[price(n, 100 + n, hours=n) for n in range(4)])
    alerts_df = run_after(job, price_messages=[price(9, 50, hours=1.5)])
    assert_rows_equal(
        alerts_df.select("msg_offset", "previous_price"), [(9, 101.0), (2, 50.0)]
    )


def test_late_headline_merges_two_bursts(run_after):
    initial_headlines = [headline(1, "$A up", hours=17), headline(2, "$A up", hours=29)]
    assert run_after("news_bursts_stream", news_messages=initial_headlines).count() == 2
    merged_df = run_after(
        "news_bursts_stream", news_messages=[headline(3, "$A $A", hours=23)]
    )
    assert_rows_equal(
        merged_df,
        [("A", to_naive_datetime(at(hours=17)), to_naive_datetime(at(hours=29)), 3, 2)],
    )


def test_price_reaction_window_spans_midnight(run_after):
    job = "news_price_reaction_stream"
    unmatched_df = run_after(job, news_messages=[headline(1, "$A", hours=47.5)])
    assert_rows_equal(unmatched_df, [(0, 1, "A", 0, None, None)])
    prices = [price(1, 5, hours=48.5), price(2, 6, hours=48.5, milliseconds=1)]
    assert_rows_equal(run_after(job, price_messages=prices), [(0, 1, "A", 1, 5.0, 5.0)])
    prices = [price(3, 7, hours=47.5), price(4, 8, hours=47.75)]
    assert_rows_equal(run_after(job, price_messages=prices), [(0, 1, "A", 2, 8.0, 5.0)])


def test_late_message_removes_inactivity_gap(run_after):
    job = "topic_silence_stream"
    gaps_df = run_after(
        job, price_messages=[price(1, 1, hours=0), price(2, 1, hours=4)]
    )
    assert_rows_equal(gaps_df.select("silent_seconds"), [(4 * 3600,)])
    assert run_after(job, price_messages=[price(3, 1, hours=2)]).isEmpty()


def test_in_order_message_does_not_rewrite_earlier_inactivity_gaps(
    spark, run_after, tmp_path
):
    job = "topic_silence_stream"
    daily_prices = [price(day, 1, days=day) for day in range(50)]
    assert run_after(job, price_messages=daily_prices).count() == 49
    existing_load_dirs = set((tmp_path / "work").rglob("load_id=*"))
    assert run_after(job, price_messages=[price(50, 1, days=49, hours=1)]).count() == 49
    (new_load_dir,) = set((tmp_path / "work").rglob("load_id=*")) - existing_load_dirs
    assert spark.read.parquet(str(new_load_dir)).count() == 1


def test_late_message_with_earliest_timestamp_creates_inactivity_gap(run_after):
    job = "topic_silence_stream"
    assert run_after(job, price_messages=[price(1, 1, hours=5)]).isEmpty()
    gaps_df = run_after(
        job, price_messages=[price(2, 1, hours=0), price(3, 1, hours=5)]
    )
    assert_rows_equal(
        gaps_df,
        [
            (
                PRICE_TOPIC,
                to_naive_datetime(at(hours=0)),
                to_naive_datetime(at(hours=5)),
                5 * 3600,
            )
        ],
    )


def test_trending_symbols_deduplicate_texts_per_day(run_after):
    job = "trending_symbols_stream"
    run_after(
        job, news_messages=[headline(1, "$A $B", hours=1), headline(2, "$A", hours=1)]
    )
    same_day_headlines = [
        headline(3, "$A", hours=2),
        headline(4, "$B up", hours=2),
        headline(5, "$B", hours=2),
    ]
    rankings_df = run_after(
        job, news_messages=[*same_day_headlines, headline(6, "$A", hours=25)]
    )
    assert_rows_equal(
        rankings_df.select(dayofmonth("msg_date"), "place", "symbol", "news_texts"),
        [(9, 1, "B", 3), (9, 2, "A", 2), (10, 1, "A", 1)],
    )


def test_late_row_makes_earlier_poll_the_closing_listing(run_after):
    def make_listing_row(listing_id: int, rank: int, hours: int) -> tuple:
        return listing_id, "stocks", rank, f"rank {rank}", 0, "u", 0.0, at(hours=hours)

    initial_rows = [
        *(make_listing_row(1, rank, 1) for rank in range(2, 9)),
        make_listing_row(2, 1, 2),
    ]
    assert run_after("hot_posts_stream", post_listings=initial_rows).count() == 1
    closing_df = run_after(
        "hot_posts_stream",
        post_listings=[make_listing_row(1, 1, 1), make_listing_row(1, 9, 3)],
    )
    assert_rows_equal(
        closing_df.select("listing_id", "title"),
        [(1, f"rank {n}") for n in range(1, 6)],
    )


def test_shorter_closing_listing_replaces_longer_one(run_after):
    earlier_rows = [
        (1, "stocks", rank, "t", 0, "u", 0.0, at(hours=1)) for rank in range(1, 8)
    ]
    assert run_after("hot_posts_stream", post_listings=earlier_rows).count() == 5
    later_rows = [(2, "stocks", 9, "t", 0, "u", 0.0, at(hours=2))]
    closing_df = run_after("hot_posts_stream", post_listings=later_rows)
    assert_rows_equal(closing_df.select("place", "listing_id"), [(1, 2)])


def test_heavy_hitters_meet_error_bound_with_limited_counters(spark, tmp_path, folder):
    num_counters = 20
    min_share = 0.1
    exact_counts = Counter()
    heavy_hitters = HeavyHitterSymbols(folder / "summary", min_share, num_counters)
    for batch in range(4):
        # STEADY is the most frequent overall but not in any batch; each batch has its own long tail.
        tail_symbols = [f"{batch}-{n % 60}" for n in range(180)]
        symbols = ["STEADY"] * 30 + [f"SPIKE{batch}"] * 40 + tail_symbols
        exact_counts.update(symbols)
        land(
            tmp_path,
            "price_messages",
            [message(0, {"symbol": symbol}) for symbol in symbols],
        )
    messages_df = get_captured_topic(
        spark, str(tmp_path), PRICE_TOPIC, files_per_batch=1
    ).stream()
    await_termination(
        heavy_hitters.start(messages_df, StreamRunner(folder / "progress"))
    )

    ((symbol, estimate, total),) = heavy_hitters.read().collect()
    assert (symbol, total) == ("STEADY", exact_counts.total())
    assert 0 <= exact_counts[symbol] - estimate <= total / num_counters
    assert heavy_hitters.summary.read().count() <= num_counters + 1
