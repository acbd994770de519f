"""Helpers for reporting periods and timezone-naive timestamps.

The site's timestamps are timezone-naive and are never cast to a timezone-aware type here, so results
do not depend on the session or system time zone, even during a daylight-saving gap.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    date_format,
    datediff,
    expr,
    format_string,
    lit,
    raise_error,
    to_date,
    translate,
    trunc,
    when,
)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def label(self) -> str:
        """The month in which the period starts, such as ``April 2024``."""
        return self.start.strftime("%B %Y")

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days)
        ]

    def contains(self, date_col: str) -> Column:
        return (col(date_col) >= self.start) & (col(date_col) < self.end)

    def split(self, n_splits: int) -> list["Period"]:
        """Split into at most ``n_splits`` contiguous periods of roughly equal length, returning at least one."""
        n_days = (self.end - self.start).days
        n_splits = max(1, min(n_splits, n_days))
        boundaries = [
            self.start + timedelta(days=n_days * i // n_splits)
            for i in range(n_splits + 1)
        ]
        return [Period(start, end) for start, end in pairwise(boundaries)]


def month_to_date(as_of: date) -> Period:
    """Return the month-to-date period, excluding ``as_of``. It is empty on the first of the month."""
    return Period(as_of.replace(day=1), as_of)


def previous_month(as_of: date) -> Period:
    end = as_of.replace(day=1)
    return Period((end - timedelta(days=1)).replace(day=1), end)


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date column as month and year, matching `Period.label`."""
    return date_format(date_col, "MMMM yyyy")


def age_in_days(moment: Column | str, as_of: date) -> Column:
    """Count calendar days (not 24-hour intervals) from a timestamp to the reporting date."""
    return datediff(lit(as_of), to_date(moment))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def combine_date_time(date_col: Column, time_of_day: time) -> Column:
    """Combine a date column and a time of day into a naive timestamp."""
    return date_col.cast("timestamp_ntz") + expr(
        f"INTERVAL '{time_of_day.isoformat()}' HOUR TO SECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def day_text(moment: Column) -> Column:
    return _format_iso(moment, "yyyy-MM-dd")


def format_to_minute(moment: Column) -> Column:
    return _format_iso(moment, "yyyy-MM-dd HH:mm")


def second_text(moment: Column) -> Column:
    return _format_iso(moment, "yyyy-MM-dd HH:mm:ss")


def _format_iso(moment: Column, pattern: str) -> Column:
    return moment.cast("string").substr(1, len(pattern))


def parse_second_text(text: Column) -> Column:
    """Parse a timestamp formatted by `second_text`. Any other input, including null, fails the query."""
    matches_format = text.rlike(
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    error_message = format_string(
        "'%s' is not a time of the form yyyy-MM-dd HH:mm:ss", text
    )
    return coalesce(
        when(matches_format, text.try_cast("timestamp_ntz")), raise_error(error_message)
    )


def utc_to_local(utc_timestamp: Column | str, time_zone: str) -> Column:
    """Convert a naive UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def format_compact_timestamp(moment: Column) -> Column:
    """Format a naive timestamp as ``yyyyMMdd_HHmm``."""
    return translate(format_to_minute(moment), " -:", "_")


def run_stamp(moment: datetime, time_zone: str) -> str:
    """Format a run's local time as ``yyyyMMdd_HHmm``. A naive datetime is assumed to be local."""
    local_time = moment.astimezone(ZoneInfo(time_zone)) if moment.tzinfo else moment
    return local_time.strftime("%Y%m%d_%H%M")


def to_naive_utc(moment: datetime, time_zone: str) -> datetime:
    """Convert a datetime to naive UTC. Naive input is interpreted in ``time_zone``."""
    aware_time = moment if moment.tzinfo else moment.replace(tzinfo=ZoneInfo(time_zone))
    return aware_time.astimezone(UTC).replace(tzinfo=None)
