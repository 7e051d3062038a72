"""Date and time arithmetic in UTC.

All calculations use epoch offsets, so results do not depend on the session time zone or on
daylight saving time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_TIME = _DATE + "T[0-9]{2}:[0-9]{2}:[0-9]{2}"
UTC_INSTANT_PATTERN = _DATE_TIME + r"Z\z"
OFFSET_INSTANT_PATTERN = _DATE_TIME + r"[+-][0-9]{2}:[0-9]{2}\z"
HOUR_KEY_PATTERN = _DATE + r" [0-9]{2}\z"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Count whole periods of `duration` from the epoch to `timestamp`; negative before 1970."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of length `duration`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date `day`."""
    return F.date_sub(day, F.weekday(day))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def hour_bucket(timestamp: Column | str) -> Column:
    """The key of the hour that holds `time`, like `2024-03-01 09`."""
    hour = F.lpad(hour_of_day(timestamp).cast("string"), 2, "0")
    return F.concat(utc_day(timestamp).cast("string"), F.lit(" "), hour)


def hour_to_timestamp(key: Column) -> Column:
    """Convert an hourly bucket `key` to its start timestamp, or null if the key is invalid."""
    return F.when(
        key.rlike(HOUR_KEY_PATTERN),
        F.concat(key, F.lit(":00:00Z")).try_cast("timestamp"),
    )


def parse_instant(text: Column, pattern: str = UTC_INSTANT_PATTERN) -> Column:
    """Parse `text` as a timestamp, returning null if it is invalid or does not match `pattern`."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def calendar_periods(day: Column | str, *grains: str) -> Column:
    """Explode the date `day` into one (`grain`, `period_start`) row for each of `grains`."""
    start_by_grain = {
        "day": F.to_date(day),
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), start_by_grain[grain].alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
