"""Arithmetic on wall-clock timestamps.

Trip timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert
them through the session time zone, which shifts those that fall in a daylight-saving gap. These
expressions use only the date and time fields, so they are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(F.to_date(timestamp))


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return to_epoch_day(timestamp).cast("bigint") * 24 + F.hour(timestamp)


def to_epoch_minute(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since 1970-01-01 00:00."""
    return to_epoch_hour(timestamp) * 60 + F.minute(timestamp)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Convert a :func:`to_epoch_hour` value to the timestamp at the start of that hour."""
    return F.timestamp_add("HOUR", epoch_hour, timestamp_ntz_literal(date(1970, 1, 1)))


def start_of_hour(date_col: str, hour_col: str) -> Column:
    """Return the timestamp at the start of the given hour on the given date."""
    return F.timestamp_add("HOUR", hour_col, F.col(date_col).cast("timestamp_ntz"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed: 10:00:50 to 10:01:10 is 1, and 10:00:05 to 10:00:55 is 0."""
    return to_epoch_minute(end) - to_epoch_minute(start)


def month_label(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def weekday_name(weekday: Column | str) -> Column:
    """Return the full English name for a weekday number, where Monday is 0."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)
