"""Business date and timestamp helpers. Timestamps are timezone-naive and unaffected by the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence

Day = date | str
Days = Collection[date | None]

SECONDS_PER_DAY = 24 * 3600

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_date(day: Day) -> date:
    """Normalize a scheduler's run date (a date, a datetime or a ``YYYY-MM-DD`` string) to a date."""
    if isinstance(day, datetime):
        return day.date()
    return date.fromisoformat(day) if isinstance(day, str) else day


def day_range(start_date: Day, end_date: Day | None = None) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date`` inclusive. ``end_date`` defaults to ``start_date``."""
    start = as_date(start_date)
    end = as_date(end_date or start_date)
    if end < start:
        raise ValueError(f"The last day, {end}, is before the first, {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def is_in_days(date_col: Column, days: Days) -> Column:
    """Check whether ``date_col`` is in ``days``, where ``None`` matches null dates."""
    dates = sorted(set(days) - {None})
    if dates and (dates[-1] - dates[0]).days < len(dates):
        predicate = date_col.between(date_literal(dates[0]), date_literal(dates[-1]))
    else:
        predicate = date_col.isin([date_literal(day) for day in dates])
    return predicate | date_col.isNull() if None in days else predicate


def explode_date_range(start_date: Day, end_date: Day) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date`` inclusive."""
    return explode(sequence(date_literal(start_date), date_literal(end_date)))


def date_literal(day: Day) -> Column:
    return expr(f"DATE '{as_date(day)}'")


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would interpret the datetime in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def interval_seconds(seconds: int) -> Column:
    return expr(f"INTERVAL {seconds} SECONDS")


def to_whole_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to truncated seconds since a fixed origin. Only differences are meaningful."""
    return (col(timestamp_col) - expr(_ORIGIN)).cast("bigint")


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since the same origin as ``to_whole_seconds``."""
    return (
        (col(timestamp_col) - expr(_ORIGIN)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the bucket index of a timestamp, using fixed-width buckets of ``bucket_seconds``."""
    return floor(to_whole_seconds(timestamp_col) / bucket_seconds)
