"""Date and time arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and `unix_micros` first convert such timestamps using the session time zone, which
shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    trunc,
    unix_date,
    year,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return `duration` as an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def date_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def week_start(column: str) -> Column:
    """Return the Monday of the week."""
    return trunc(date_of(column), "week")


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(column), "month")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(column).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(column)
    )


def day_of_week(column: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_of(column)) - 1


def calendar_fields(column: str) -> dict[str, Column]:
    """Return the calendar columns of the event dimension."""
    date = date_of(column)
    fields = {
        "year": year(date),
        "month": month(date),
        "day": day(date),
        "day_of_week": day_of_week(column),
    }
    return {name: field.cast("bigint") for name, field in fields.items()}


def time_bucket(column: str, minutes: int = 60) -> Column:
    """Return the timestamp's bucket index, using buckets of `minutes` minutes counted from the epoch."""
    epoch_minutes = (
        unix_date(date_of(column)).cast("bigint") * 1440
        + hour(column) * 60
        + minute(column)
    )
    return floor(epoch_minutes / minutes)


def epoch_micros(column: str) -> Column:
    """Return the microseconds since the epoch."""
    seconds = (col(column) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (col(end) - col(start)).cast("bigint")
