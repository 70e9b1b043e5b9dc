"""Lookback windows and thresholds for the checks."""

from dataclasses import dataclass
from datetime import date

from eventmart.periods import DateWindow, days_before
from eventmart.schema import MART_LABEL


@dataclass(frozen=True)
class Thresholds:
    """Check thresholds. A value equal to a threshold passes. Shares are 0-1, percentages 0-100."""

    recent_days: int = 3

    row_count_days: int = 8
    min_row_count_ratio: float = 0.5
    max_row_count_ratio: float = 2.0

    event_count_days: int = 7
    min_event_count_ratio: float = 0.3

    # Whether volume checks treat a date or event name with no rows as a count of 0.
    include_missing: bool = False

    max_null_visitor_share: float = 0.01
    max_null_timestamp_share: float = 0.0
    max_null_session_share: float = 0.05

    max_copies: int = 2
    max_direct_pct: float = 80.0
    max_denied_pct: float = 30.0
    max_registrations: int = 10

    job_pattern: str = f"%{MART_LABEL}%"
    job_hours: float = 1.0
    job_count: int = 10
    usd_per_terabyte: float = 6.25
    max_job_bytes: int = 500 * 1024**3
    cost_days: int = 7
    max_cost_ratio: float = 10.0

    def recent_dates(self, run_date: date) -> DateWindow:
        """Return the window that per-date checks validate. It includes future-dated rows."""
        return DateWindow(days_before(run_date, self.recent_days))

    @property
    def days_needed(self) -> int:
        """Number of days before the run date that the suite reads."""
        return max(self.recent_days, self.row_count_days, self.event_count_days)


DEFAULT_THRESHOLDS = Thresholds()
