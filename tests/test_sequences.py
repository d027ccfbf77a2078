"""Test the blockwise operators against plain Python reference implementations."""

import random
import statistics
from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapewire.folders import cached
from tapewire.functions.numbers import floor_div
from tapewire.operators import bars, sequences
from tests.builders import at, make_df, to_naive_datetime
from tests.compare import assert_rows_equal


def test_running_aggregates_span_blocks_and_ignore_nulls(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "", None]),
            position,
            rng.choice([None, *range(-5, 50)]),
        )
        for position in rng.sample(range(-300, 300), 150)
    ]
    value_col = col("value")
    result = sequences.add_running_aggregates(
        make_df(spark, "key STRING, place BIGINT, value BIGINT", rows),
        ["key"],
        ["place"],
        floor_div(col("place"), 16),
        highest=sequences.max_before(value_col),
        lowest=sequences.min_after(value_col),
        before=sequences.sum_before(value_col),
        after=sequences.sum_after(value_col),
    )

    def expected_row(key, position, value):
        group = [(p, v) for k, p, v in rows if k == key and v is not None]
        before = [v for p, v in group if p < position]
        after = [v for p, v in group if p > position]
        extrema = max(before, default=None), min(after, default=None)
        return key, position, value, *extrema, sum(before), sum(after)

    assert_rows_equal(result, [expected_row(*row) for row in rows])


def test_even_blocks_split_skewed_rows_with_same_key_and_timestamp(spark, configured):
    configured(
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_rows = [("hot", 5, row_id) for row_id in range(1000)]
    other_rows = [(["hot", "a", None][n % 3], n % 11, n) for n in range(1000, 3000)]
    df = make_df(spark, "key STRING, instant INT, id INT", skewed_rows + other_rows)
    keys, order_by = ["key"], ["instant", "id"]
    with cached(sequences.with_even_blocks(df, keys, order_by)) as blocked_df:
        assert blocked_df.groupBy("block").count().agg(F.max("count")).first()[0] < 300
        preceding_count = sequences.sum_before(lit(1))
        result = sequences.add_running_aggregates(
            blocked_df, keys, order_by, col("block"), place=preceding_count
        )
        expected = [
            (*row, position)
            for key in ("hot", "a", None)
            for position, row in enumerate(
                sorted(r for r in skewed_rows + other_rows if r[0] == key)
            )
        ]
        assert_rows_equal(result.drop("block"), expected)


def test_join_nearest_events_matches_across_any_time_gap(spark):
    rng = random.Random(2)

    def random_timestamp():
        return at(minutes=rng.choice([30, 30, 10_000]) * rng.randrange(-12, 12))

    events = [
        (rng.choice("AAB"), random_timestamp(), event_id) for event_id in range(40)
    ]
    probes = [
        (rng.choice("AABC"), random_timestamp(), probe_id) for probe_id in range(60)
    ]
    result = sequences.join_nearest_events(
        make_df(spark, "key STRING, asked_at TIMESTAMP, probe INT", probes),
        make_df(spark, "key STRING, time TIMESTAMP, event INT", events),
        "key",
        "asked_at",
        ["time", "event"],
    )

    def expected_row(key, probe_time, probe_id):
        key_events = sorted((time, event) for k, time, event in events if k == key)
        before = [None, *(event for time, event in key_events if time <= probe_time)]
        return (
            probe_id,
            before[-1],
            next((event for time, event in key_events if time > probe_time), None),
        )

    actual_df = result.select("probe", "before.event", col("after.event").alias("next"))
    assert_rows_equal(actual_df, [expected_row(*probe) for probe in probes])


def test_join_nearest_events_handles_ties_duplicates_and_nulls(spark):
    events = [
        ("A", at(hours=1), 2, 10.0),
        ("A", at(hours=1), 2, 11.0),
        ("A", at(hours=1), 1, 20.0),
        ("A", at(hours=1), 1, 20.0),
        ("A", None, 3, 30.0),
        (None, at(hours=2), 4, None),
    ]
    early = ("A", at(days=-20_000), "early")
    on_time = ("A", at(hours=1), "on time")
    probes = [
        early,
        early,
        on_time,
        ("A", None, "no time"),
        (None, at(), "no key"),
        ("", at(), ""),
    ]

    def join_nearest(probes, events):
        return sequences.join_nearest_events(
            make_df(spark, "key STRING, asked_at TIMESTAMP, probe STRING", probes),
            make_df(spark, "key STRING, time TIMESTAMP, id INT, price DOUBLE", events),
            "key",
            "asked_at",
            ["time", "id"],
            omit=["id"],
        ).select("probe", "before.*", "after.*")

    expected = [
        *[("early", None, 30.0, to_naive_datetime(at(hours=1)), 20.0)] * 2,
        ("on time", to_naive_datetime(at(hours=1)), 11.0, None, None),
        ("no time", None, None, None, None),
        ("no key", None, None, to_naive_datetime(at(hours=2)), None),
        ("", None, None, None, None),
    ]
    assert_rows_equal(join_nearest(probes, events), expected)
    assert_rows_equal(
        join_nearest([on_time], []), [("on time", None, None, None, None)]
    )
    assert_rows_equal(join_nearest([], events), [])


def test_exact_medians(spark):
    rng = random.Random(3)
    groups = {
        "one": [7],
        "even": [-100, 1, 2, 100],
        "tied": [1, 5, 5, 9],
        "halves": [1, 1, 9, 9],
    }
    groups[None] = [rng.randrange(-40, 40) for _ in range(201)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key STRING, value BIGINT", [*rows, ("only nulls", None)])
    expected = [(key, float(statistics.median(group))) for key, group in groups.items()]
    assert_rows_equal(sequences.compute_exact_medians(df, ["key"], "value"), expected)


def test_ema_stays_accurate_over_long_series_with_outliers(spark):
    rng = random.Random(4)
    closes = [rng.uniform(1, 100) for _ in range(9000)]
    closes[70] = 1e40
    rows = [
        ("A", date(1990, 1, 1) + timedelta(n), close) for n, close in enumerate(closes)
    ]
    expected, ema = [], closes[0]
    for _, trade_date, close in rows:
        ema += (close - ema) * 2 / 21
        expected.append((trade_date, ema))
    schema = "symbol STRING, trade_date DATE, close_price DOUBLE"
    stats_df = bars.compute_trend_stats(make_df(spark, schema, rows))
    assert_rows_equal(stats_df.select("trade_date", "ema_20"), expected)


def test_volume_spike_threshold_is_inclusive_and_exact_for_large_volumes(spark):
    baseline = 2**61 + 1
    rows = [
        (
            symbol,
            date(2024, 1, 1) + timedelta(day),
            baseline if day < 20 else last_volume,
        )
        for symbol, last_volume in (("at", 3 * baseline), ("below", 3 * baseline - 1))
        for day in range(21)
    ]
    spikes_df = bars.detect_volume_spikes(
        make_df(spark, "symbol STRING, trade_date DATE, volume BIGINT", rows)
    )
    assert_rows_equal(spikes_df.select("symbol", "volume_ratio"), [("at", 3.0)])
