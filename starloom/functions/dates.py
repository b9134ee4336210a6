"""Date and timestamp expressions. Results are independent of the session time zone; invalid strings parse to null."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_date,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

# The producer accepts unpadded fields and microseconds; the consumer only accepts zero-padded fields and milliseconds.
_PRODUCER_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}Z\z"
)
_CONSUMER_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z\z"


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text.try_cast("timestamp_ltz"))


def producer_instant(text: Column) -> Column:
    """Parse a UTC timestamp in the producer's format, which determines whether a profile is published."""
    return _parse_timestamp(text, _PRODUCER_TIMESTAMP_PATTERN)


def consumer_instant(text: Column) -> Column:
    """Parse a UTC timestamp in the consumer's stricter format, which determines what the warehouse stores."""
    return _parse_timestamp(text, _CONSUMER_TIMESTAMP_PATTERN)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return a timestamp's bucket index since the Unix epoch, for buckets of size `interval` (whole seconds)."""
    return floor(unix_seconds(timestamp) / interval.total_seconds())


def time_bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the start of a timestamp's `time_bucket`."""
    return timestamp_seconds(
        time_bucket(timestamp, interval) * int(interval.total_seconds())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)))


def stored_day(text: Column) -> Column:
    """Extract the date, as written, from a timestamp string in the consumer's format."""
    return utc_date(consumer_instant(text))


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds elapsed from `start` to `end`."""
    return call_function("div", _micros_between(start, end), lit(1000))


def is_within(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Check whether `end` is at most `max_gap` after `start`."""
    return _micros_between(start, end) <= max_gap // timedelta(microseconds=1)


def calendar_years_since(start_date: Column | str, as_of: date | None = None) -> Column:
    """Count calendar years from `start_date` to `as_of` (default today). 31 December to 1 January counts as one."""
    return (as_of.year if as_of else year(current_date())) - year(start_date)


def age_on(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in completed years on `as_of`, which is negative for a future birth date."""
    birth_month_day = month(birth_date) * 100 + dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return calendar_years_since(birth_date, as_of) - is_before_birthday.cast("int")
