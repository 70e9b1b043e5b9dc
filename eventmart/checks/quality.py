"""Data quality checks on recent dates: null ids, duplicates, attribution loss, denied consent."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.functions.events import is_denied, is_direct, is_granted
from eventmart.functions.ratios import ratio_above, rounded_percent
from eventmart.models.sessions import first_events
from eventmart.schema import EVENT_KEY


def count_nulls(column: str) -> Column:
    """Return an aggregate that counts the rows where ``column`` is null."""
    return count_if(isnull(column))


def null_rate_violations(thresholds: Thresholds) -> dict[str, Column]:
    """Map each critical column to an aggregate that checks whether its null rate is too high."""
    max_rates = {
        "user_pseudo_id": thresholds.max_null_visitor_share,
        "event_timestamp": thresholds.max_null_timestamp_share,
        "ga_session_id": thresholds.max_null_session_share,
    }
    return {
        name: ratio_above(count_nulls(name), count("*"), max_rates[name])
        for name in max_rates
    }


def null_rate_exceeded(thresholds: Thresholds) -> Column:
    """Return an aggregate that is true if any critical column exceeds its null rate threshold."""
    return reduce(operator.or_, null_rate_violations(thresholds).values())


def percent_denied() -> Column:
    """Return an aggregate for the rounded percentage of rows with analytics storage denied."""
    return rounded_percent(count_if(is_denied()), count("*"))


def denial_rate_exceeded(thresholds: Thresholds) -> Column:
    return percent_denied() > thresholds.max_denied_pct


def null_rates(
    mart: DataFrame, run_date: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recent dates with too many null visitor ids, timestamps or session ids.

    The ``pct_`` columns are fractions. Null sources are reported but never trigger an alert,
    because the intraday feed does not populate them.
    """
    rate_columns = {
        "pct_null_user_pseudo_id": "user_pseudo_id",
        "pct_null_timestamp": "event_timestamp",
        "pct_null_session_id": "ga_session_id",
        "pct_null_session_source": "session_source",
    }
    by_date = _filter_recent_dates(mart, run_date, thresholds).groupBy("event_date")
    rates = by_date.agg(
        *(
            (count_nulls(column) / count("*")).alias(name)
            for name, column in rate_columns.items()
        ),
        null_rate_exceeded(thresholds).alias("alert"),
    )
    return rates.filter("alert").drop("alert")


def duplicates(
    events: DataFrame, run_date: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recent events with more duplicates than expected from the two feeds overlapping."""
    grouped = _filter_recent_dates(events, run_date, thresholds).groupBy(
        "event_date", *EVENT_KEY
    )
    duplicate_counts = grouped.agg(count("*").alias("duplicate_count"))
    return duplicate_counts.filter(col("duplicate_count") > thresholds.max_copies)


def direct_share(
    mart: DataFrame, run_date: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recent dates on which the share of sessions starting as direct traffic is too high."""
    by_date = first_events(_filter_recent_dates(mart, run_date, thresholds)).groupBy(
        "event_date"
    )
    direct_count = count_if(is_direct())
    total_count = count("*")
    shares = by_date.agg(
        direct_count.alias("direct_sessions"),
        total_count.alias("total_sessions"),
        rounded_percent(direct_count, total_count).alias("pct_direct"),
    )
    return shares.filter(col("pct_direct") > thresholds.max_direct_pct)


def consent(
    mart: DataFrame, run_date: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recent dates with a high denial rate, which may indicate a broken consent banner."""
    by_date = _filter_recent_dates(mart, run_date, thresholds).groupBy("event_date")
    consent_stats = by_date.agg(
        count_if(is_granted()).alias("granted"),
        count_if(is_denied()).alias("denied"),
        count_nulls("analytics_storage_consent").alias("unknown"),
        percent_denied().alias("pct_denied"),
    )
    return consent_stats.filter(col("pct_denied") > thresholds.max_denied_pct)


def registration(
    session_rows: DataFrame, run_date: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recent dates with too many mid-session registrations, and how many became direct."""
    registrations = _filter_recent_dates(session_rows, run_date, thresholds).filter(
        "has_registration_mid_session"
    )
    daily_counts = registrations.groupBy("event_date").agg(
        count("*").alias("registration_sessions"),
        count_if(is_direct()).alias("direct_after_registration"),
    )
    return daily_counts.filter(
        col("registration_sessions") > thresholds.max_registrations
    )


def _filter_recent_dates(
    df: DataFrame, run_date: date, thresholds: Thresholds
) -> DataFrame:
    return df.filter(thresholds.recent_dates(run_date).covers())
