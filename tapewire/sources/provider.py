"""Calling the quote provider for many symbols from the executors, within its rate limit."""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    floor,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewire.folders import Folder, materialize, temporary_folder
from tapewire.functions import strict_json
from tapewire.operators.grouping import get_latest_per_key, join_lookup_table, union_all
from tapewire.operators.quotes import SERIES_KEY
from tapewire.operators.sequences import (
    RunningAggregate,
    sum_before,
    with_even_blocks,
    add_running_aggregates,
)
from tapewire.sinks.tables import AppendTable

log = logging.getLogger(__name__)

# Takes a symbol and returns the raw reply. It runs on executors, so it has to be picklable.
FetchFn = Callable[[str], str]

# The provider's name for its daily series call, and the key of its "slow down" replies.
DAILY_SERIES_CALL = "TIME_SERIES_DAILY"
THROTTLE_KEY = "Note"

# A call failed if the network says so. Otherwise its reply has a series, asks to slow down, or is
# anything else. There is no reply if a symbol is missing from the recordings.
FAILED = "failed"
ANSWERED = "answered"
THROTTLED = "throttled"
INVALID = "invalid"
NO_REPLY = "no_reply"
RETRYABLE_STATUSES = (FAILED, THROTTLED)

_CALL_SCHEMA = (
    "symbol STRING, fetched_at TIMESTAMP, body STRING, error_text STRING, status STRING, "
    "attempt INT, call_second BIGINT, reply_id BIGINT"
)
# A landed reply with how its call went, when in the run it was made and which recording it is.
LANDED_CALLS_SCHEMA = f"response_id BIGINT, {_CALL_SCHEMA}"

_CALLS_PER_BATCH = 256


@dataclass(frozen=True)
class HttpProvider:
    """The provider's HTTP interface. An error page is a reply like any other."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30

    def __call__(self, symbol: str) -> str:
        query = urlencode(
            {"function": DAILY_SERIES_CALL, "symbol": symbol, "apikey": self.api_key}
        )
        try:
            reply = urlopen(f"{self.url}?{query}", timeout=self.timeout_seconds)
        except HTTPError as error_page:
            reply = error_page
        with reply:
            return reply.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class RateLimit:
    """The calls that the provider allows, shared equally by a fixed number of tasks.

    A symbol is called again ``retry_seconds`` later at the earliest, and ``attempts`` times at
    most. Without that limit, a provider that never answers is called until the job is stopped.
    """

    calls_per_minute: float
    connections: int = 8
    attempts: int | None = None
    retry_seconds: float = 60

    def __post_init__(self):
        if self.calls_per_minute <= 0 or (
            self.attempts is not None and self.attempts < 1
        ):
            raise ValueError("The calls per minute and the attempts must be positive.")

    @property
    def seconds_between_calls(self) -> float:
        return 60 * self.connections / self.calls_per_minute

    def next_turn(self, connection: int, earliest: float) -> float:
        """Connections take turns by the clock, so they keep to the limit without talking."""
        # The extra fiftieth leaves room for a call that starts a little after its turn.
        period = self.seconds_between_calls * 1.02
        own_offset = period * connection / self.connections
        return own_offset + period * math.ceil((earliest - own_offset) / period)


def get_known_symbols(quote_records: DataFrame) -> DataFrame:
    return quote_records.where(col("symbol") != "").select("symbol").distinct()


def land_daily_series(
    symbols: DataFrame,
    fetch: FetchFn,
    limit: RateLimit,
    responses: AppendTable,
    load_id: str | None = None,
) -> None:
    """Ask for each symbol's series and append every call's raw reply to ``responses``.

    A call that failed or was throttled is landed too, and is repeated after the task's other
    symbols have had their turn. A lost task only makes its calls again: a reply is landed once.
    """
    started = time.time()
    schema = to_arrow_schema(StructType.fromDDL(_CALL_SCHEMA))

    def calls(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        connection = TaskContext.get().partitionId()
        free_at = 0.0
        for batch in batches:
            due = dict.fromkeys(batch["symbol"].to_pylist(), 0.0)
            for attempt in count(1):
                for symbol in list(due):
                    turn = limit.next_turn(
                        connection, max(time.time(), free_at, due.pop(symbol))
                    )
                    time.sleep(max(turn - time.time(), 0))
                    now = time.time()
                    free_at = now + limit.seconds_between_calls
                    call = _call_provider(fetch, symbol, now)
                    if call["status"] in RETRYABLE_STATUSES:
                        due[symbol] = now + limit.retry_seconds
                    yield {
                        **call,
                        "attempt": attempt,
                        "call_second": int(now - started),
                    }
                if not due or attempt == limit.attempts:
                    break

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = calls(batches)
        while some := list(islice(made, _CALLS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, schema)

    dealt = symbols.select("symbol").repartition(limit.connections, "symbol")
    _land_calls(dealt.mapInArrow(call_all, _CALL_SCHEMA), responses, load_id)


def land_recorded_series(
    symbols: DataFrame,
    recordings: DataFrame,
    limit: RateLimit,
    responses: AppendTable,
    load_id: str | None = None,
) -> None:
    """The same from recorded calls, which a symbol gets in the order of their ``reply_id``."""
    with temporary_folder(symbols.sparkSession) as scratch:
        _land_calls(
            replay_recorded_calls(symbols, recordings, limit, scratch),
            responses,
            load_id,
        )


def replay_recorded_calls(
    symbols: DataFrame, recordings: DataFrame, limit: RateLimit, scratch: Folder
) -> DataFrame:
    """The calls that the recordings answer, each at a second that keeps to the limit.

    All first attempts come first, evenly spaced, then after a pause all second ones, and so on.
    Only symbols and ids are sorted, in blocks, and the bodies are joined on at the end.
    """

    def counted(
        rows: DataFrame, key: str, order: list[str], **columns: RunningAggregate
    ) -> DataFrame:
        blocked = materialize(with_even_blocks(rows, [key], order), scratch)
        return add_running_aggregates(blocked, [key], order, col("block"), **columns)

    shape = strict_json.object_schema(SERIES_KEY, THROTTLE_KEY)
    replies = strict_json.parse(recordings, "body", "reply", shape)
    status = (
        when(col("error_text").isNotNull(), FAILED)
        .when(col("reply")[SERIES_KEY].isNotNull(), ANSWERED)
        .when(col("reply")[THROTTLE_KEY].isNotNull(), THROTTLED)
        .otherwise(INVALID)
    )
    replies = replies.select("symbol", "reply_id", status.alias("status"))
    symbols = materialize(symbols.select("symbol"), scratch)
    replies = counted(
        join_lookup_table(replies, symbols, ["symbol"], "left_semi"),
        "symbol",
        ["reply_id"],
        earlier=sum_before(lit(1)),
        final=sum_before((~col("status").isin(*RETRYABLE_STATUSES)).cast("int")),
    )
    made = replies.where("final = 0").withColumn(
        "attempt", (col("earlier") + 1).cast("int")
    )
    if limit.attempts:
        made = made.where(col("attempt") <= limit.attempts)
    unheard = symbols.join(made.where("attempt = 1"), "symbol", "left_anti")
    unheard = unheard.withColumns({"attempt": lit(1), "status": lit(NO_REPLY)})

    calls = union_all([made.select("symbol", "attempt", "status", "reply_id"), unheard])
    calls = calls.withColumn("run", lit(0))
    calls = counted(calls, "run", ["attempt", "symbol"], place=sum_before(lit(1)))
    pauses = (col("attempt") - 1) * math.ceil(limit.retry_seconds)
    second = floor(col("place") * 60 / limit.calls_per_minute) + pauses
    calls = calls.withColumns(
        {"call_second": second, "fetched_at": current_timestamp()}
    )
    recorded = calls.join(recordings.drop("symbol"), "reply_id")
    return union_all([recorded, calls.where(col("status") == NO_REPLY)])


def find_unanswered_symbols(calls: DataFrame) -> DataFrame:
    """The symbols whose last call was not answered, with its attempt, status and error."""
    last = get_latest_per_key(
        calls.select("symbol", "attempt", "status", "error_text"),
        ["symbol"],
        ["attempt"],
    )
    return last.where(col("status") != ANSWERED)


def _land_calls(calls: DataFrame, responses: AppendTable, load_id: str | None) -> None:
    last_id = responses.read().agg(F.max("response_id")).first()[0] or 0
    response_id = monotonically_increasing_id() + (last_id + 1)
    responses.append(calls.withColumn("response_id", response_id), load_id)


def _call_provider(fetch: FetchFn, symbol: str, now: float) -> dict:
    call = {"symbol": symbol, "fetched_at": datetime.fromtimestamp(now, timezone.utc)}
    try:
        body = fetch(symbol)
    except (OSError, HTTPException) as error:
        log.warning("No reply for %r: %s", symbol, type(error).__name__)
        return {
            **call,
            "status": FAILED,
            "error_text": f"{type(error).__name__}: {error}",
        }
    return {**call, "status": _classify_response(body), "body": body}


def _classify_response(body: str | None) -> str:
    try:
        reply = json.loads(body or "")
    except (ValueError, RecursionError):
        return INVALID
    keys = reply if isinstance(reply, dict) else ()
    return (
        ANSWERED
        if SERIES_KEY in keys
        else THROTTLED if THROTTLE_KEY in keys else INVALID
    )
