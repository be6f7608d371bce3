"""Date and time helpers for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``date_format`` convert these timestamps through the session time zone, which shifts times that
fall in a daylight saving gap. The expressions here are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def day_of(ts_col: str) -> Column:
    return F.col(ts_col).cast("date")


def floor_month(ts_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(ts_col), "month")


def floor_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(ts_col).cast("timestamp_ntz") + F.hour(ts_col) * F.expr(
        "INTERVAL 1 HOUR"
    )


def floor_minute(ts_col: str) -> Column:
    """Truncate a timestamp to the minute."""
    return day_of(ts_col).cast("timestamp_ntz") + (
        F.hour(ts_col) * 60 + F.minute(ts_col)
    ) * F.expr("INTERVAL 1 MINUTE")


def epoch_hours(ts_col: str) -> Column:
    """Return whole hours since the Unix epoch, for use in hourly window range frames."""
    return F.unix_date(day_of(ts_col)).cast("bigint") * 24 + F.hour(ts_col)


def format_hour(ts_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH``."""
    return F.format_string("%s %02d", day_of(ts_col).cast("string"), F.hour(ts_col))


def format_minute(ts_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.format_string("%s:%02d", format_hour(ts_col), F.minute(ts_col))


def format_microsecond(ts_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, preserving nulls."""
    return F.concat(
        format_minute(ts_col),
        F.lit(":"),
        F.lpad(F.date_part(F.lit("SECOND"), ts_col).cast("string"), 9, "0"),
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(20, 6)").cast("double")
