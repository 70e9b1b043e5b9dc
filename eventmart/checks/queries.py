"""Predefined queries that run each check on a data directory's export tables and job history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart.checks import cost, history, quality, volume
from eventmart.checks.thresholds import DEFAULT_THRESHOLDS
from eventmart.models.sessions import SESSION_INPUTS, session_facts
from eventmart.operators.flatten import flatten
from eventmart.operators.queries import mart_view
from eventmart.periods import REPORT_DATE, REPORT_TIME, DateWindow
from eventmart.schema import CHANNEL_COLUMNS
from eventmart.sources.feeds import FeedTables
from eventmart.sources.logs import read_jobs


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events by date and event name."""
    return volume.daily_counts(mart_view(spark, data_dir))


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event name's daily count with its mean over the previous seven days."""
    return volume.trailing_baseline(mart_view(spark, data_dir))


def check_row_count(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag the run date if its event count is below half or above twice the baseline."""
    dates = DateWindow.ending(run_date, DEFAULT_THRESHOLDS.row_count_days)
    return volume.row_count(mart_view(spark, data_dir, dates=dates), run_date)


def check_event_distribution(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag event names whose volume dropped by more than 70% relative to the previous week."""
    dates = DateWindow.ending(run_date, DEFAULT_THRESHOLDS.event_count_days)
    return volume.event_distribution(mart_view(spark, data_dir, dates=dates), run_date)


def check_silent_outage(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag dates with no rows for an event name or for the entire mart."""
    return volume.find_silent_outages(mart_view(spark, data_dir), run_date)


def check_null_rates(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag recent dates with too many null visitor ids, timestamps or session ids."""
    mart = _recent_events(spark, data_dir, run_date, "ga_session_id", "session_source")
    return quality.null_rates(mart, run_date)


def check_duplicates(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag recent events that the feeds delivered more than twice."""
    events = flatten(
        FeedTables(spark, data_dir).both(), DEFAULT_THRESHOLDS.recent_dates(run_date)
    )
    return quality.duplicates(events, run_date)


def check_direct_share(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag recent dates on which over 80% of sessions start as direct traffic."""
    mart = _recent_events(spark, data_dir, run_date, "ga_session_id", *CHANNEL_COLUMNS)
    return quality.direct_share(mart, run_date)


def check_consent(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag recent dates on which over 30% of events have analytics storage denied."""
    mart = _recent_events(spark, data_dir, run_date, "analytics_storage_consent")
    return quality.consent(mart, run_date)


def check_registration(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Flag recent dates with more than ten mid-session registrations."""
    mart = _recent_events(spark, data_dir, run_date, *SESSION_INPUTS)
    return quality.registration(session_facts(mart), run_date)


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which checks would have fired on each historical date."""
    columns = (
        "user_id",
        "ga_session_id",
        "analytics_storage_consent",
        *CHANNEL_COLUMNS,
    )
    return history.quality_history(mart_view(spark, data_dir, *columns))


def check_job_cost(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report billed bytes and cost for the ten latest queries on the mart in the last hour."""
    return cost.job_cost(read_jobs(spark, data_dir), now)


def check_cost_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag refresh queries that billed over ten times their destination table's baseline."""
    return cost.cost_overruns(read_jobs(spark, data_dir))


def refresh_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and month-to-date query cost for each maintained table."""
    return cost.cost_report(read_jobs(spark, data_dir))


def _recent_events(
    spark: SparkSession, data_dir: str, run_date: date, *columns: str
) -> DataFrame:
    return mart_view(
        spark, data_dir, *columns, dates=DEFAULT_THRESHOLDS.recent_dates(run_date)
    )
