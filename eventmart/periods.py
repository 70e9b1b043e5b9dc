"""Run dates and inclusive date ranges used by refreshes and checks. All dates are UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from eventmart.functions.dates import date_literal

# The daily feed is revised for 72 hours; server-side imports are backdated by up to two months.
LOOKBACK_DAYS = 3
BACKFILL_LOOKBACK_DAYS = 60
MODEL_LOOKBACK_DAYS = 1

# Default as-of time for the predefined queries, fixed so their results are reproducible.
# Scheduled runs take their date from the settings instead.
REPORT_TIME = datetime(2024, 1, 30, 12, tzinfo=UTC)
REPORT_DATE = REPORT_TIME.date()

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of ``day`` in UTC."""
    return datetime.combine(day, time.max, UTC)


def datetime_from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def ending(cls, run_date: date, lookback_days: int) -> DateWindow:
        """Create a window covering ``run_date`` and the ``lookback_days`` days before it."""
        if lookback_days < 0:
            raise ValueError(f"a lookback cannot be negative, got {lookback_days}")
        return cls(days_before(run_date, lookback_days), run_date)

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def covers(self, day: Column | str = "event_date") -> Column:
        """Build the column equivalent of ``in``, using literal bounds for predicate pushdown."""
        day = col(day) if isinstance(day, str) else day
        in_window = day.isNotNull()
        if self.start:
            in_window &= day >= date_literal(self.start)
        if self.end:
            in_window &= day <= date_literal(self.end)
        return in_window


ALL_DATES = DateWindow()
