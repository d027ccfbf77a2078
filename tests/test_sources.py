"""Test listing file ingestion and the quote provider. No test opens a network connection."""

import io
import json
import re
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

from tapewire.operators import quotes
from tapewire.plans.ingest.publish import provider_fetch_and_land
from tapewire.schemas import LANDED_TABLE_SCHEMAS, TOPIC_MESSAGE_SCHEMA
from tapewire.sinks.tables import AppendTable
from tapewire.sources import provider
from tapewire.sources.landed import stream_parquet, get_table_path
from tapewire.sources.listing_files import ListingImporter
from tapewire.streaming.runner import StreamRunner, await_termination
from tests.builders import (
    at,
    bar,
    create_data_dir,
    make_df,
    land,
    message,
    to_naive_datetime,
    make_quote_body,
)
from tests.compare import assert_rows_equal, to_sorted_rows


def line(rank: int, title: str | None = "title") -> str:
    fields = {"listing_id": 1, "subreddit": "stocks", "hot_rank": rank, "title": title}
    return json.dumps(
        {**fields, "fetched_at": "2024-03-09T00:00:00.000001Z"}, ensure_ascii=False
    )


def test_malformed_lines_are_quarantined_and_restart_reads_only_new_files(folder):
    landing = folder / "landing"
    importer = ListingImporter(folder / "tables")
    title = 'a "quoted"\nline 😀'
    # Synthetic, deliberately malformed lines: truncated, concatenated and missing fields.
    malformed_lines = [line(3)[:-1], line(4) + line(5), '{"title": "no position"}']
    files = {
        "a.json": [line(1, title), line(1, title), *malformed_lines],
        "b.json": [line(1, title), line(2, None)],
    }
    for name, lines in files.items():
        landing.write_file(name, "\n".join(lines).encode())
        await_termination(importer.start(landing, StreamRunner(folder / "progress")))

    fetched_at = to_naive_datetime(at(microseconds=1))
    listings_df = importer.listings.read().select("hot_rank", "title", "fetched_at")
    assert_rows_equal(listings_df, [(1, title, fetched_at), (2, None, fetched_at)])
    quarantined = [
        (text, Path(file).name)
        for text, file in to_sorted_rows(importer.quarantine.read())
    ]
    assert sorted(quarantined) == sorted((text, "a.json") for text in malformed_lines)


def test_provider_calls_are_landed_rate_limited_and_retried(spark, folder):
    call_counts = {}
    valid_body = make_quote_body({"2024-03-08": bar()})

    def fetch(symbol: str) -> str:
        call_counts[symbol] = call_counts.get(symbol, 0) + 1
        if symbol == "DOWN":
            raise TimeoutError
        if symbol == "UNKNOWN":
            return '{"Error Message": "No such symbol."}'
        return (
            '{"Note": "Slow down."}'
            if symbol == "BUSY" and call_counts[symbol] == 1
            else valid_body
        )

    symbols = ["A", "A", "", "B", "BUSY", "DOWN", "UNKNOWN"]
    symbols_df = provider.get_known_symbols(
        make_df(spark, "symbol STRING", [(symbol,) for symbol in symbols])
    )
    landing_table = AppendTable(folder, LANDED_TABLE_SCHEMAS["quote_responses"])
    rate_limit = provider.RateLimit(
        calls_per_minute=1200, connections=1, attempts=3, retry_seconds=0
    )
    for load_id in ("monday", "monday", "tuesday"):
        provider.land_daily_series(
            symbols_df, fetch, rate_limit, landing_table, load_id
        )

    expected_per_load = [
        ("A", None),
        ("B", None),
        ("BUSY", "missing_key"),
        ("BUSY", None),
    ]
    expected_per_load += [("DOWN", "malformed")] * 3 + [("UNKNOWN", "missing_key")]
    assert_rows_equal(
        quotes.judge_responses(landing_table.read()).select("symbol", "reason"),
        expected_per_load * 2,
    )
    ids, times = zip(
        *sorted(
            to_sorted_rows(landing_table.read().select("response_id", "fetched_at"))
        )
    )
    assert len(set(ids)) == len(ids)
    assert min((b - a).total_seconds() for a, b in zip(times, times[1:])) >= 60 / 1200


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, folder):
    for offset in range(3):
        land(tmp_path, "price_messages", [message(offset, b"")])
    path = get_table_path(str(tmp_path), "price_messages")
    messages_df = stream_parquet(spark, path, TOPIC_MESSAGE_SCHEMA, bytes_per_batch=1)
    batch_sizes = []
    await_termination(
        StreamRunner(folder).start(
            messages_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert batch_sizes == [1, 1, 1]


def test_rate_limit_is_shared_across_connections():
    assert (
        provider.RateLimit(calls_per_minute=120, connections=4).seconds_between_calls
        == 2
    )


def test_http_provider_requests_daily_series_and_returns_error_body(monkeypatch):
    request_params = []

    def fake_urlopen(url, timeout):
        request_params.append(parse_qs(urlparse(url).query))
        raise HTTPError(url, 502, "Bad Gateway", {}, io.BytesIO(b"<html>"))

    monkeypatch.setattr(provider, "urlopen", fake_urlopen)
    # Dummy API key for this test.
    fetch = provider.HttpProvider("https://quotes.example/query", api_key="made-up")
    assert fetch("A&B") == "<html>"
    assert request_params == [
        {"function": ["TIME_SERIES_DAILY"], "symbol": ["A&B"], "apikey": ["made-up"]}
    ]
    assert "made-up" not in repr(fetch)


RECORDED_RESPONSES = [
    (7, "A", '{"Note": "Slow down."}', None),
    (8, "A", '{"Time Series', "reset"),
    (9, "A", '{"Note": null}', None),
    (20, "A", '{"Note": "x", "Time Series (Daily)": null}', None),
    (21, "A", "never asked for", None),
    (1, "B", "<html>", None),
    (2, "B", make_quote_body({}), None),
    (3, "C", None, "timeout"),
    (4, "UNKNOWN", make_quote_body({}), None),
]


def recorded_calls(spark, tmp_path, **kwargs):
    symbols = [(n, symbol) for n, symbol in enumerate(["A", "A", "B", "C", "a", ""])]
    data_dir = create_data_dir(
        tmp_path / "data", quote_records=symbols, provider_replies=RECORDED_RESPONSES
    )
    return provider_fetch_and_land(spark, data_dir, str(tmp_path / "work"), **kwargs)


def test_recorded_calls_are_retried_to_completion_within_rate_limit(
    spark, tmp_path, configured
):
    configured({"spark.tapewire.calls_per_minute": "2"})
    calls_df = recorded_calls(spark, tmp_path).select(
        "symbol", "attempt", "status", "call_second"
    )
    first_attempts = [
        ("A", 1, "throttled", 0),
        ("B", 1, "invalid", 30),
        ("C", 1, "failed", 60),
    ]
    retries = [
        ("A", 2, "failed", 180),
        ("A", 3, "throttled", 270),
        ("A", 4, "answered", 360),
    ]
    assert_rows_equal(calls_df, [*first_attempts, ("a", 1, "no_reply", 90), *retries])
    unanswered_df = spark.read.parquet(f"{tmp_path}/work/tables/unanswered_symbols")
    assert_rows_equal(unanswered_df.select("symbol"), [("B",), ("C",), ("a",)])


def test_max_attempts_and_provider_are_configurable(spark, tmp_path, configured):
    configured(
        {"spark.tapewire.call_attempts": "1", "spark.tapewire.calls_per_minute": "6000"}
    )
    assert recorded_calls(spark, tmp_path).count() == 4
    live_calls_df = recorded_calls(
        spark, tmp_path, fetch=lambda symbol: json.dumps({"Note": symbol})
    )
    assert_rows_equal(
        live_calls_df.select("symbol", "status"),
        [(symbol, "throttled") for symbol in "ABCa"],
    )


def test_replay_plan_has_no_python_udfs_or_single_partition_stages(spark, folder):
    responses_df = make_df(spark, "provider_replies", RECORDED_RESPONSES)
    calls_df = provider.replay_recorded_calls(
        provider.get_known_symbols(responses_df),
        responses_df,
        provider.RateLimit(5),
        folder,
    )
    plan = calls_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_rate_limit_staggers_calls_across_connections():
    rate_limit = provider.RateLimit(calls_per_minute=5, connections=8)
    call_times = sorted(
        {
            rate_limit.next_turn(connection, now)
            for connection in range(8)
            for now in range(900)
        }
    )
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[5:])) > 60
    )
