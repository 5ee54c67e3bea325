"""UTC dates, windows and ISO timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z\z"
)


def _to_utc_wall_time(time: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch)


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_wall_time(time).cast("date")


def window_start(time: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of the given duration."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return window_start(time, SECONDS_PER_HOUR)


def add_seconds(time: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of clock changes such as DST."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def parse_iso_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z`` timestamp. Return null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_time(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``."""
    as_json = to_json(
        array(_to_utc_wall_time(time)),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"},
    )
    # date_format would convert through the session time zone and shift times in a DST gap.
    return btrim(as_json, lit('["]'))
