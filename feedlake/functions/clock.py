"""Timestamp helpers for hours, two-hour windows and their batch tags.

Timestamps are timezone-naive and represent UTC. `date_trunc` and `date_format` are avoided because
they convert through the session time zone, which shifts times that fall in a daylight-saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    minute,
    replace,
    substring,
    timestamp_seconds,
    to_date,
    to_timestamp_ntz,
    unix_date,
)

HOUR = timedelta(hours=1)
WINDOW_HOURS = 2
WINDOW = WINDOW_HOURS * HOUR
# A window is processed this long after it ends; rows that arrive after that are late data.
ALLOWED_LATENESS = timedelta(minutes=45)
# Engagement on a cast is considered final after this long.
ENGAGEMENT_WAIT = timedelta(hours=72)

TAG_FORMAT = "%Y-%m-%d-%H"
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def floor_to_hour(ts: Column | str) -> Column:
    return _floor_hours(ts, 1)


def floor_to_window(ts: Column | str) -> Column:
    """Return the start of the two-hour window containing `ts`. Windows start on even hours."""
    return _floor_hours(ts, WINDOW_HOURS)


def floor_minutes(ts: Column | str, step: timedelta) -> Column:
    """Floor `ts` to a multiple of `step`, a whole number of minutes that divides an hour."""
    num_steps = (minute(ts) / (step // timedelta(minutes=1))).cast("int")
    return floor_to_hour(ts) + num_steps * lit(step)


def format_hour_tag(ts: Column | str) -> Column:
    """Format `ts` as yyyy-MM-dd-HH."""
    return replace(substring(_to_column(ts).cast("string"), 1, 13), lit(" "), lit("-"))


def format_window_tag(ts: Column | str) -> Column:
    return format_hour_tag(floor_to_window(ts))


def parse_hour_tag(tag: Column | str) -> Column:
    return to_timestamp_ntz(tag, lit("yyyy-MM-dd-HH"))


def hours_since_epoch(ts: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for hour arithmetic."""
    return unix_date(to_date(ts)) * 24 + F.hour(ts)


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return exact_seconds_between(start, end).cast("double")


def is_late(
    ts: Column | str = "ts", received_at: Column | str = "received_at"
) -> Column:
    """Return whether a row arrived after the run for its window had started."""
    return _to_column(received_at) >= floor_to_window(ts) + lit(
        WINDOW + ALLOWED_LATENESS
    )


def to_zoned(ts: Column | str) -> Column:
    """Convert a naive UTC timestamp to a timezone-aware one, as watermarks require."""
    return timestamp_seconds(exact_seconds_between(timestamp_literal(EPOCH), ts))


def _floor_hours(ts: Column | str, hours: int) -> Column:
    hour = F.hour(ts) if hours == 1 else F.hour(ts) - F.hour(ts) % hours
    return to_date(ts).cast("timestamp_ntz") + hour * lit(HOUR)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
