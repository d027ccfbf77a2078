"""Test that the approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tapewire.plans import discover_jobs
from tapewire.plans.statements import prepend_shared_ctes
from tests.awkward import generate_edge_case_tables
from tests.builders import create_data_dir
from tests.compare import to_sorted_rows, run_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "supplied":
        return str(data_root / "sf0.1")
    return create_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def run_exact_query(query: str, data_dir: str) -> list[tuple]:
    return to_sorted_rows(run_sql(prepend_shared_ctes(query), data_dir))


def test_distinct_headline_counts_are_within_five_percent(spark, data_dir):
    headlines_by_period = defaultdict(list)
    for headline, msg_time in run_exact_query(
        "SELECT headline, msg_time FROM streamed_headlines", data_dir
    ):
        for period in (
            ("day", msg_time.date()),
            ("month", msg_time.date().replace(day=1)),
            ("all", None),
        ):
            headlines_by_period[period].append(headline)

    rows = to_sorted_rows(JOBS["distinct_headlines_approx"](spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(headlines_by_period.keys())
    for grain, start, message_count, estimate in rows:
        headlines = headlines_by_period[grain, start]
        assert message_count == len(headlines)
        assert estimate == pytest.approx(len(set(headlines)), rel=0.05, abs=2)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_source = defaultdict(list)
    query = "SELECT source_name, published_at, fetched_at FROM distinct_news"
    for source, published_at, fetched_at in run_exact_query(query, data_dir):
        if published_at:
            delays_by_source[source].append(
                (fetched_at - published_at).total_seconds() // 1
            )

    rows = to_sorted_rows(JOBS["news_delay_quantiles_approx"](spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        name: len(values) for name, values in delays_by_source.items()
    }
    for source, count, *estimates in rows:
        delays = sorted(delays_by_source[source])
        tolerance = 0.005 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_busiest_symbols_include_heavy_hitters_and_exclude_rare_symbols(
    spark, data_dir
):
    query = "SELECT symbol, count(*) FROM decoded_prices WHERE symbol IS NOT NULL GROUP BY symbol"
    exact_counts = dict(run_exact_query(query, data_dir))
    total = sum(exact_counts.values())

    rows = to_sorted_rows(JOBS["busiest_symbols_approx"](spark, data_dir))
    assert {row[0] for row in rows} >= {
        name for name, n in exact_counts.items() if n >= 0.01 * total
    }
    for symbol, estimate, total_count in rows:
        assert total_count == total
        assert exact_counts[symbol] >= 0.005 * total
        assert abs(estimate - exact_counts[symbol]) <= 0.002 * total
