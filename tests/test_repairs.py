"""Hand-written test cases for price outliers, splits, source mismatches and spelling variants."""

from datetime import date, timedelta

from tapewire.operators import adjustments, quote_upkeep, spellings
from tests.builders import START, at, make_df
from tests.compare import assert_rows_equal

BAR_SCHEMA = "symbol STRING, trade_date DATE, close_price DOUBLE"


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_bars_df(spark, **closes: list):
    rows = [
        (s, day(n), close)
        for s, series in closes.items()
        for n, close in enumerate(series)
    ]
    return make_df(spark, BAR_SCHEMA, rows)


def test_flags_outliers_even_at_series_edges_but_not_level_shifts(spark):
    closes = make_bars_df(
        spark,
        FIRST=[1000, 10, 11, 12],
        MIDDLE=[10, 11, 0.1, 12, 13],
        LASTING=[100, 100, 100, 1, 1, 1],
        PAIR=[1, 100],
    )
    outliers = adjustments.flag_price_outliers(closes).where("is_misprint")
    assert_rows_equal(
        outliers.select("symbol", "trade_date", "usual_close"),
        [("FIRST", day(0), 11.0), ("MIDDLE", day(2), 11.0)],
    )


def run_split_adjustment(spark, announcements: list[tuple], **closes: list):
    splits = adjustments.get_announced_splits(
        make_df(spark, "split_announcements", announcements)
    )
    return adjustments.adjust_for_splits(make_bars_df(spark, **closes), splits)


def test_adjusts_for_splits_but_not_for_outliers_or_ordinary_declines(spark):
    adjusted_df = run_split_adjustment(
        spark, [], A=[120, 12_000, 120, 61, 60, 20, 14, 70], LONE=[5]
    )
    assert_rows_equal(
        adjusted_df.where("symbol = 'A'").select(
            "trade_date", "split_ratio", "adjusted_close", "finding"
        ),
        [
            (day(0), None, 100.0, None),
            (day(1), None, None, "misprint"),
            (day(2), None, 100.0, None),
            (day(3), 2.0, 61 * 5 / 3, "presumed_split"),
            (day(4), None, 100.0, None),
            (day(5), 3.0, 100.0, "presumed_split"),
            (day(6), None, 70.0, None),
            (day(7), 0.2, 70.0, "presumed_split"),
        ],
    )
    assert_rows_equal(
        adjusted_df.where("symbol = 'LONE'"), [("LONE", day(0), 5.0, None, 5.0, None)]
    )


def test_classifies_price_crashes_small_splits_and_announced_splits(spark):
    announcements = [
        (1, "NEWEST", day(3), 10.0, START),
        (2, "UNSEEN", day(2), 2.0, START),
    ]
    announcements += [
        (3, "OFF", day(2), 7.0, START),
        (4, "OFF", day(2), 1.0, at(days=1)),
    ]
    crash_closes = [100, 100, 14, 14]
    closes = {
        "NEWEST": [100, 100, 100, 10],
        "THIRD": [90, 90, 60, 60],
        "UNSEEN": [9, 9, 9, 9],
    }
    adjusted_df = run_split_adjustment(
        spark, announcements, CRASH=crash_closes, OFF=crash_closes, **closes
    )
    assert adjusted_df.count() == 20
    assert_rows_equal(
        adjusted_df.where("finding IS NOT NULL").select(
            "symbol", "split_ratio", "finding"
        ),
        [
            ("CRASH", None, "doubtful"),
            ("NEWEST", 10.0, "announced_split"),
            ("OFF", None, "doubtful"),
            ("THIRD", 1.5, "presumed_split"),
        ],
    )
    assert_rows_equal(
        adjusted_df.where("symbol = 'NEWEST'").select("adjusted_close"), [(10.0,)] * 4
    )


def test_reports_mismatches_only_for_valid_closes_beyond_tolerance(spark):
    sources = {
        "one": make_bars_df(spark, A=[100, 100, 100, 100, 100]),
        "other": make_bars_df(spark, A=[100.5, 150, 0, float("nan")]),
    }
    assert_rows_equal(
        quote_upkeep.find_close_mismatches(sources), [("A", day(1), 100.0, 150.0, 0.5)]
    )


def test_standard_spelling_is_most_frequent_across_distinct_records(spark):
    names = [
        (1, "A B"),
        (2, "A B"),
        *[(3, "a\t b ")] * 3,
        (4, "AB"),
        (5, "x"),
        (6, "X"),
        (7, None),
    ]
    records = make_df(spark, "record_id BIGINT, name STRING", names)
    assert_rows_equal(
        spellings.find_nonstandard_spellings(records, "name"),
        [("a\t b ", 1, "A B", 2), ("x", 1, "X", 1)],
    )


def test_null_label_is_not_a_conflict(spark):
    rows = [
        ("Up", "POSITIVE"),
        ("up ", "NEGATIVE"),
        ("", None),
        (" ", "POSITIVE"),
        ("a", None),
    ]
    variants = spellings.find_headline_variants(
        make_df(spark, "stored_sentiments", rows)
    )
    assert_rows_equal(
        variants.select("headline", "variant_count", "labels_differ"),
        [("Up", 2, True), ("up ", 2, True), ("", 2, False), (" ", 2, False)],
    )
