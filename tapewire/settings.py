"""What a deployment can change, given as Spark settings under ``spark.tapewire.``."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import SparkSession

from tapewire.operators.articles import MAX_ARTICLES
from tapewire.operators.posts import COMMUNITIES, POST_COUNT
from tapewire.schemas import TOPICS
from tapewire.sources.topics import EARLIEST, LATEST, StartPosition

CONFIG_PREFIX = "spark.tapewire."


@dataclass(frozen=True)
class Settings:
    """By default, jobs read captured topics, write Parquet and stop once all input is consumed."""

    kafka_servers: str | None = None
    database_url: str | None = None
    database_user: str | None = None
    database_password: str | None = field(default=None, repr=False)
    database_connections: int = 8
    database_class: str | None = None
    start: StartPosition | None = None
    topics: tuple[str, ...] = TOPICS
    parse_tasks: int | None = None
    every: str | None = None
    files_per_batch: int | None = None
    messages_per_batch: int | None = None
    keep_failed_batches: bool = False
    communities: tuple[str, ...] = COMMUNITIES
    post_count: int = POST_COUNT
    article_count: int = MAX_ARTICLES
    model_dir: str | None = None
    keep_prices_from: datetime | None = None
    keep_price_days: int | None = None
    reclaim_after_seconds: float | None = None
    poll_wait_seconds: float = 60
    fetched_from: date | None = None
    fetched_until: date | None = None
    consumed_dir: str | None = None
    calls_per_minute: int = 5
    call_attempts: int | None = None
    searches: tuple[str, ...] = ("stocks", "profit warning", "dividend outlook")
    search_hits: int = 20

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Read settings from the session. Unknown keys raise an error so typos are not ignored."""
        raw_settings = {
            key.removeprefix(CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(CONFIG_PREFIX)
        }
        unknown_keys = sorted(raw_settings.keys() - cls.__dataclass_fields__.keys())
        if unknown_keys:
            raise ValueError(
                f"Unknown settings under {CONFIG_PREFIX}: {', '.join(unknown_keys)}"
            )
        return cls(
            **{
                name: _PARSERS.get(name, str)(value)
                for name, value in raw_settings.items()
            }
        )


def parse_start(text: str) -> StartPosition:
    """Parse ``earliest``, ``latest``, offsets like ``{"0": 17}``, or a zoned ISO timestamp."""
    if text in (EARLIEST, LATEST):
        return text
    if text.startswith("{"):
        return {
            int(partition): int(offset)
            for partition, offset in json.loads(text).items()
        }
    return _parse_timestamp(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise ValueError(f"The moment {text!r} has no time zone.")
    return timestamp


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {text!r}.")
    return text.lower() == "true"


_PARSERS = {
    "database_connections": int,
    "start": parse_start,
    "files_per_batch": int,
    "messages_per_batch": int,
    "keep_failed_batches": _parse_bool,
    "communities": _parse_names,
    "topics": _parse_names,
    "parse_tasks": int,
    "keep_prices_from": _parse_timestamp,
    "keep_price_days": int,
    "reclaim_after_seconds": float,
    "poll_wait_seconds": float,
    "fetched_from": date.fromisoformat,
    "fetched_until": date.fromisoformat,
    "calls_per_minute": int,
    "call_attempts": int,
    "searches": _parse_names,
    "search_hits": int,
    "post_count": int,
    "article_count": int,
}
