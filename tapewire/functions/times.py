"""UTC date and time expressions that are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from tapewire.functions.numbers import floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_WITH_ZONE_PATTERN = r"\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone.")
    return lit(dt.isoformat()).cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def slot(time: Column | str, interval: timedelta) -> Column:
    """Return the index of the time bucket that contains ``time``, counted from the Unix epoch."""
    return floor_div(unix_micros(time), to_micros(interval))


def floor_to_interval(time: Column | str, interval: timedelta) -> Column:
    return timestamp_micros(slot(time, interval) * to_micros(interval))


def epoch_day(time: Column | str) -> Column:
    return slot(time, DAY).cast("int")


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(epoch_day(time))


def is_weekday(day: Column | str) -> Column:
    return weekday(day) < 5


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or does not exist."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a zone offset, returning null otherwise."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_WITH_ZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def format_instant(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
    return concat(translate(utc_string, " ", "T"), lit("Z"))
