"""Timestamp and UTC date helpers. All results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    octet_length,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
MAX_EPOCH_MILLIS = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Return null for invalid input."""
    text_with_zone = (
        when(octet_length(text) == 10, concat(text, lit("T00:00:00Z")))
        .when(text.endswith("Z") | substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(text.rlike(ISO_TIME), text_with_zone.try_cast("timestamp"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null if negative or beyond the year 9999."""
    return timestamp_millis(when(millis.between(0, MAX_EPOCH_MILLIS), millis))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def periods_since(start: datetime, timestamp: Column, period: timedelta) -> Column:
    """Count the periods from `start` to the timestamp, rounding down. The period just before `start` is -1."""
    elapsed = micros_between(lit(start), timestamp)
    return call_function(
        "div", elapsed - pmod(elapsed, to_micros(period)), lit(to_micros(period))
    )


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return periods_since(EPOCH, timestamp, width)


def add_hours(start: datetime, hours: Column) -> Column:
    """Add a whole number of hours to `start`."""
    return timestamp_micros(unix_micros(lit(start)) + hours * to_micros(HOUR))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return add_hours(EPOCH, time_bucket_index(timestamp, HOUR))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def date_parts(timestamp: Column) -> dict[str, Column]:
    """Return `year`, `month` and `day` columns for the timestamp's UTC date."""
    date = utc_date(timestamp)
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def format_utc(
    timestamp: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
) -> Column:
    """Format a timestamp in UTC, by default as ISO text with microsecond precision and no offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return date_format(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch), pattern
    )
