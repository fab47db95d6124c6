"""Date and ``TIMESTAMP_NTZ`` arithmetic, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, treating a date as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def calendar_day(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports any year that may occur in the data."""
    return lit(day and day.isoformat()).cast("date")


def is_in_dates(day: Column | str, dates: Iterable[date]) -> Column:
    return as_column(day).isin(*map(calendar_day, dates))


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def start_of_day(day: Column | str) -> Column:
    return as_column(day).cast("timestamp_ntz")


def cast_to_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def count_whole_units(duration: Column, unit: timedelta) -> Column:
    """Return the number of whole units in an interval."""
    return call_function("div", duration, interval(unit))


def slot_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, midnight-aligned time bucket for a timestamp."""
    return count_whole_units(as_column(timestamp) - timestamp_literal(date.min), width)


def slot_start(slot: Column | str, width: timedelta) -> Column:
    return timestamp_literal(date.min) + interval(width) * as_column(slot)


def to_microseconds(timestamp: Column | str) -> Column:
    """Convert to microseconds since ``date.min``, for range frames and exact differences."""
    return slot_index(timestamp, MICROSECOND)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + DAY * offset for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds."""

    first: datetime
    last: datetime

    @classmethod
    def of_days(cls, start_date: date, end_date: date) -> TimeRange:
        return cls(
            datetime.combine(start_date, time.min), datetime.combine(end_date, time.max)
        )

    @classmethod
    def covering(cls, df: DataFrame, timestamp_col: str) -> TimeRange:
        """Return the range from the minimum to the maximum timestamp in a column."""
        first, last = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
        return cls(first, last) if first else NO_TIME

    @property
    def start(self) -> Column:
        return timestamp_literal(self.first)

    @property
    def end(self) -> Column:
        """The first instant after the span."""
        return timestamp_literal(self.last) + interval(MICROSECOND)

    def widened(self, before: timedelta, after: timedelta) -> TimeRange:
        """Return the range extended in both directions, clamped to the ``datetime`` limits."""
        first = self.first - min(before, self.first - datetime.min)
        return TimeRange(first, self.last + min(after, datetime.max - self.last))

    def contains(self, timestamp: Column | str) -> Column:
        return as_column(timestamp).between(
            timestamp_literal(self.first), timestamp_literal(self.last)
        )

    def days(self) -> list[date]:
        return date_range(self.first.date(), self.last.date())


ALL_TIME = TimeRange(datetime.min, datetime.max)
# Sentinel range for an empty table.
NO_TIME = TimeRange(datetime.min, datetime.min)
