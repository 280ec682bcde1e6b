"""Date and time helpers. POS terminals report JST as strings; the warehouse stores timezone-naive UTC.

Nothing here depends on the session's time zone or on ANSI mode.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_add,
    expr,
    lit,
    lpad,
    pmod,
    substring,
    when,
)

JAPAN_OFFSET_HOURS = 9

# Patterns for valid yyyyMMdd dates (year 1 onward) and HHmmss times, in ASCII digits only.
_NON_LEAP_DAY_PATTERN = (
    "[0-9]{4}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])(?:29|30)"
    "|(?:0[13578]|1[02])31)"
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)0229"
)
_VALID_DATE_PATTERN = rf"\A(?!0000)(?:{_NON_LEAP_DAY_PATTERN}|{_LEAP_DAY_PATTERN})\z"
_VALID_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def to_japan_datetime(dt: datetime) -> datetime:
    """Convert a datetime to naive JST. Naive input is treated as UTC."""
    utc = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return utc + timedelta(hours=JAPAN_OFFSET_HOURS)


def month_start_before(as_of: datetime, months: int) -> date:
    """Return the first day of the month that is ``months`` months before ``as_of`` in JST."""
    today = to_japan_datetime(as_of)
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return date(year, month + 1, 1)


def format_date(day: date) -> str:
    """Format a date as yyyyMMdd, the POS format, which sorts chronologically."""
    return day.isoformat().replace("-", "")


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret ``dt`` in the system time zone."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def is_valid_date(date_str: Column) -> Column:
    """Check whether the entire string is a valid yyyyMMdd date."""
    return date_str.rlike(_VALID_DATE_PATTERN)


def is_valid_time(time_str: Column) -> Column:
    """Check whether the entire string is a valid HHmmss time from 000000 to 235959."""
    return time_str.rlike(_VALID_TIME_PATTERN)


def parse_date(date_str: Column) -> Column:
    """Parse a yyyyMMdd string validated by :func:`is_valid_date`.

    Integer arithmetic is several times faster than a date parser. It also cannot raise on invalid
    input, so the optimizer can safely evaluate it before the validation.
    """
    number = date_str.try_cast("int")
    epoch_months = (
        _int_divide(number, 10000) * 12
        + _int_divide(number, 100) % 100
        - (1970 * 12 + 1)
    )
    return date_add(
        add_months(lit("1970-01-01").cast("date"), epoch_months), number % 100 - 1
    )


def parse_day(value: Column) -> Column:
    """Parse a yyyyMMdd string or number as a date, returning null if it is invalid."""
    date_str = value.cast("string")
    return when(is_valid_date(date_str), parse_date(date_str))


def parse_jst_to_utc(jst_date: Column, jst_time_str: Column) -> Column:
    """Build a UTC timestamp from a JST date and an HHmmss string validated by :func:`is_valid_time`."""
    number = jst_time_str.try_cast("int")
    hours = _int_divide(number, 10000) - JAPAN_OFFSET_HOURS
    seconds = hours * 3600 + _int_divide(number, 100) % 100 * 60 + number % 100
    return jst_date.cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds


def utc_to_jst(utc: Column) -> Column:
    """Convert a UTC timestamp to JST. The offset is fixed because Japan has no daylight saving time."""
    return utc + expr(f"INTERVAL {JAPAN_OFFSET_HOURS} HOURS")


def format_utc_time(jst_time_str: Column) -> Column:
    """Format a JST HHmmss string validated by :func:`is_valid_time` as UTC HH:mm:ss. Only the hour changes."""
    hour, minute, second = (substring(jst_time_str, start, 2) for start in (1, 3, 5))
    utc_hour = pmod(hour.try_cast("int") - JAPAN_OFFSET_HOURS, 24)
    return concat_ws(":", lpad(utc_hour.cast("string"), 2, "0"), minute, second)


def to_month_index(day: Column) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def _int_divide(number: Column, divisor: int) -> Column:
    return (number / divisor).cast("int")
