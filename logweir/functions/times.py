"""UTC timestamp arithmetic that is independent of the Spark session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return to_micros(aware_dt - _EPOCH)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def in_period(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open range ``[start, end)``."""
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, or return null if it is invalid."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def count_whole_intervals(duration_micros: Column, interval: timedelta) -> Column:
    """Floor-divide a duration by an interval, rounding toward negative infinity."""
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div",
        duration_micros - F.pmod(duration_micros, interval_micros),
        interval_micros,
    )


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, rounded down."""
    return count_whole_intervals(F.unix_micros(end) - F.unix_micros(start), unit)


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc(timestamp: Column, millis: bool = False) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC.

    Precision is truncated to seconds, or to milliseconds if ``millis`` is set.
    """

    def zero_pad(number: Column, width: int) -> Column:
        return F.lpad(number.cast("int").cast("string"), width, "0")

    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    time_text = F.concat_ws(
        ":",
        zero_pad(second_of_day / 3600, 2),
        zero_pad(second_of_day % 3600 / 60, 2),
        zero_pad(second_of_day % 60, 2),
    )
    if millis:
        time_text = F.concat_ws(
            ".", time_text, zero_pad(F.pmod(F.unix_millis(timestamp), F.lit(1000)), 3)
        )
    return F.concat(
        utc_day(timestamp).cast("string"), F.lit("T"), time_text, F.lit("Z")
    )
