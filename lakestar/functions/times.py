"""Timestamp and calendar helpers.

All warehouse timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session or
system time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def to_naive_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def time_literal(value: datetime) -> Column:
    """Convert a Python datetime to a UTC ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'")


def date_literal(value: date) -> Column:
    """Convert a Python date to a date literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, which can be collected even for years after 9999."""
    return ((timestamp - time_literal(_EPOCH)).cast("decimal(20,6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_epoch_micros``."""
    return F.timestamp_add("MICROSECOND", F.lit(micros), time_literal(_EPOCH))


def micros_to_clamped_datetime(micros: int) -> datetime | None:
    """Convert epoch microseconds to a datetime capped at ``datetime.max``; ``None`` if before ``datetime.min``."""
    if micros < (datetime.min - _EPOCH) // MICROSECOND:
        return None
    return _EPOCH + min(micros * MICROSECOND, datetime.max - _EPOCH)


def utc_now() -> Column:
    """Return the UTC start time of the current query or streaming micro-batch."""
    return from_epoch_micros(F.unix_micros(F.current_timestamp()))


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def midnight_after(day: Column | str) -> Column:
    """Return midnight at the start of the day after ``day``."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Format a date as a month label, such as ``2025-01``."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, such as ``Q1-2025``."""
    return F.format_string("Q%s-%s", F.quarter(day), F.year(day))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def format_timestamp_millis(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.mmm``, truncated to milliseconds.

    ``date_format`` is avoided because it converts through the session time zone and would shift timestamps that
    fall in a daylight-saving gap.
    """
    text = timestamp.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")
    )
