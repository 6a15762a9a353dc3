"""Business date parsing and date range selection for pipeline runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_ZERO_PADDED = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LENIENT_DATE = r"\A *([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2})([ T][0-9:.]+)? *\z"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_biz_date(date_str: Column) -> Column:
    """Parse a year-month-day string, with or without zero padding. Return null for any other input."""
    return F.when(date_str.rlike(_YEAR_MONTH_DAY), date_str.try_cast("date"))


def is_canonical_date(date_str: Column) -> Column:
    """Check whether the string is a valid date in strict YYYY-MM-DD format, the only format that cleaning accepts.

    The regex is checked first because a failed cast costs as much as hundreds of successful ones.
    """
    return date_str.rlike(_ZERO_PADDED) & date_str.try_cast("date").isNotNull()


def normalize_date_string(date_str: Column) -> Column:
    """Normalize a date string to YYYY-MM-DD, or return null if it can't be parsed.

    Accepts slashes, missing zero padding, surrounding spaces and a trailing time.
    """
    return parse_biz_date(
        F.translate(F.regexp_extract(date_str, _LENIENT_DATE, 1), "/", "-")
    ).cast("string")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def ntz_to_utc_timestamp(ntz_timestamp: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC regardless of the session time zone, since watermarks require TIMESTAMP."""
    return F.timestamp_seconds(
        (ntz_timestamp - F.expr(_NTZ_EPOCH)).cast("decimal(18,6)")
    )


def utc_timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, the inverse of `ntz_to_utc_timestamp`."""
    return F.expr(_NTZ_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`. It is empty if `start` is after `end`."""

    start: date
    end: date

    @property
    def is_empty(self) -> bool:
        return self.start > self.end

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end


ALL_DATES = DateRange(date.min, date.max)


def process_date(as_of: date | None = None, days: int = 1) -> date:
    """Return the processing date for a daily run: `days` before `as_of`, which defaults to today."""
    return (as_of or date.today()) - timedelta(days=days)


def select_dates(
    start: date | None = None,
    end: date | None = None,
    *,
    as_of: date | None = None,
    days: int = 1,
) -> DateRange:
    """Resolve a run's date range. Without `start`, use only the processing date; `end` defaults to `start`."""
    if start is None:
        day = process_date(as_of, days)
        return DateRange(day, day)
    return DateRange(start, end or start)
