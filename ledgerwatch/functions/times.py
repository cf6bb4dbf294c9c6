"""Date and time arithmetic on UTC ``TIMESTAMP_NTZ`` values.

Spark's ``date_trunc``, ``unix_seconds`` and ``date_format`` depend on the session time zone.
These expressions don't, so results are the same on any cluster. A naive ``datetime`` means UTC.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    make_dt_interval,
    unix_date,
    unix_millis,
    when,
)

EPOCH = datetime(1970, 1, 1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return as_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def format_file_timestamp(timestamp: datetime) -> str:
    """A time as it appears in file names, such as ``20250331T180000Z``."""
    return as_utc(timestamp).strftime("%Y%m%dT%H%M%SZ")


def at(timestamp: datetime | Column | str) -> Column:
    """Return a timestamp column from a ``datetime`` literal, a column or a column name."""
    if isinstance(timestamp, datetime):
        return expr(f"TIMESTAMP_NTZ '{as_utc(timestamp)}'")
    return col(timestamp) if isinstance(timestamp, str) else timestamp


def query_time() -> Column:
    """Return the query start time in UTC, for views relative to the current time."""
    return from_epoch_millis(unix_millis(current_timestamp()))


def interval(
    days: int | Column = 0, hours: int = 0, seconds: int | Column = 0
) -> Column:
    """Build a day-time interval for timestamp arithmetic."""
    if isinstance(days, int) and isinstance(seconds, int):
        return expr(f"make_dt_interval({days}, {hours}, 0, {seconds})")
    return make_dt_interval(lit(days), lit(hours), lit(0), lit(seconds))


def in_lookback_window(
    timestamp: Column | str,
    end: datetime | Column | str,
    days: int | Column = 0,
    hours: int = 0,
) -> Column:
    """Check whether ``timestamp`` is in the lookback window ending at ``end``, bounds inclusive."""
    window_end = at(end)
    return at(timestamp).between(window_end - interval(days, hours), window_end)


def to_utc_date(timestamp: datetime | Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return at(timestamp).cast("date")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return day.cast("timestamp_ntz")


def closing_day(timestamp: Column | str) -> Column:
    """Return the date of the first midnight at or after ``timestamp``."""
    day = to_utc_date(timestamp)
    return when(at(timestamp) == start_of_day(day), day).otherwise(date_add(day, 1))


def min_lookback_days(timestamp: Column | str, end: datetime) -> Column:
    """Return the fewest whole days for which ``in_lookback_window(timestamp, end, days)`` holds."""
    since_midnight = at(end) - start_of_day(to_utc_date(end))
    return datediff(to_utc_date(end), to_utc_date(at(timestamp) - since_midnight))


def get_trailing_dates(as_of: datetime, num_days: int) -> list[date]:
    """Return the last ``num_days`` dates up to and including ``as_of``, oldest first."""
    return [
        as_utc(as_of).date() - timedelta(days=offset)
        for offset in reversed(range(num_days))
    ]


def second_of_day(timestamp: datetime | Column | str) -> Column:
    """Return the number of whole seconds since midnight."""
    return (at(timestamp) - start_of_day(to_utc_date(timestamp))).cast("bigint")


def epoch_seconds(timestamp: datetime | Column | str) -> Column:
    """Return Unix time floored to seconds, so that differences count second boundaries."""
    return unix_date(to_utc_date(timestamp)).cast("bigint") * 86400 + second_of_day(
        timestamp
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Floor ``timestamp`` to a bucket of ``seconds``, which must divide a day evenly."""
    elapsed = second_of_day(timestamp)
    return start_of_day(to_utc_date(timestamp)) + interval(
        seconds=elapsed - elapsed % seconds
    )


def count_minute_boundaries(start: Column | str, end: datetime | Column) -> Column:
    """Count minute boundaries between ``start`` and ``end``, e.g. 1 from 17:59:59 to 18:00:00."""
    return floor(epoch_seconds(end) / 60) - floor(epoch_seconds(start) / 60)


def count_day_boundaries(start: Column | str, end: datetime | Column) -> Column:
    """Count day boundaries between ``start`` and ``end``."""
    return datediff(to_utc_date(end), to_utc_date(start)).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return (at(end) - at(start)).cast("decimal(18,6)").cast("double")


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a UTC timestamp."""
    return at(EPOCH) + expr("INTERVAL '0.001' SECOND") * millis
