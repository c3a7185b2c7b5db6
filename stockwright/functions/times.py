"""Timestamp and UTC date helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.text import matches

# The store's latest cutoff time, used as the default "now" by jobs that need one.
AS_OF = datetime(2026, 9, 24, tzinfo=UTC)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_WITH_OFFSET = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][+-](0[0-9]|1[0-5])"


def epoch_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (aware - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(timestamp)))


def on_days(column: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp's UTC date is between `start_date` and `end_date`, inclusive.

    The raw column is compared to a half-open range to allow predicate pushdown to the Parquet scan.
    """
    start, end = (
        (day - EPOCH.date()).days * MICROS_PER_DAY for day in (start_date, end_date)
    )
    on_or_after_start = F.col(column) >= F.timestamp_micros(F.lit(start))
    return on_or_after_start & (
        F.col(column) < F.timestamp_micros(F.lit(end + MICROS_PER_DAY))
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(column: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(column), MICROS_PER_DAY).cast("int")
    )


def utc_week(column: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.trunc(utc_date(column), "week")


def utc_month(column: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(column), "month")


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format. Return null if invalid."""
    return F.when(matches(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict YYYY-MM-DD HH:MM:SS[+-]HH format.

    Return null if it is invalid or its UTC offset exceeds 15 hours.
    """
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    offset = text.substr(20, 3).try_cast("int")
    epoch_day = F.unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    seconds = (
        epoch_day * SECONDS_PER_DAY + (hour - offset) * 3600 + minute * 60 + second
    )
    return F.when(
        matches(text, f"{_DATE} {_TIME_WITH_OFFSET}"), F.timestamp_seconds(seconds)
    )
