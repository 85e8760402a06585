"""Date and time arithmetic in UTC, independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return F.lit(to_utc(dt))


def time_bucket_index(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``time``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def time_bucket_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return F.timestamp_seconds(as_column(bucket_index) * bucket_seconds)


def floor_time(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Truncate a timestamp to the start of its time bucket."""
    return time_bucket_start(time_bucket_index(time, bucket_seconds), bucket_seconds)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time, SECONDS_PER_DAY))


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return time_bucket_start(F.unix_date(day).cast("bigint"), SECONDS_PER_DAY)


def is_in_dates(day: ColumnOrName, dates: Collection[date]) -> Column:
    """Check whether ``day`` is in ``dates``. Compares epoch days because very old dates fail as literals."""
    return F.unix_date(day).isin(sorted(map(day_number, dates)))


def day_number(day: date) -> int:
    """Return the number of days since the Unix epoch."""
    return (day - date(1970, 1, 1)).days


def date_from_day_number(epoch_day: int) -> date:
    """Convert days since the Unix epoch to a date. Inverse of :func:`day_number`."""
    return date(1970, 1, 1) + timedelta(days=epoch_day)


def add_days_clamped(day: date, days: int) -> date:
    """Add days to a date, clamping the result to ``[date.min, date.max]``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
