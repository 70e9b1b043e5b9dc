"""Backtest the checks on all historical dates to find past incidents and tune thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct, unix_date

from eventmart.checks import quality, volume
from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.functions.events import is_direct
from eventmart.functions.ratios import rounded_percent
from eventmart.models.sessions import SESSION_ROW_KEY, mixes_anonymous_and_identified
from eventmart.schema import EVENT_ORDER, SESSION_KEY


def quality_history(
    mart: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report which checks would have flagged each date if they had run on that date."""
    daily_stats = mart.groupBy("event_date").agg(
        count("*").alias("event_count"),
        quality.null_rate_exceeded(thresholds).alias("null_rates_alert"),
        quality.denial_rate_exceeded(thresholds).alias("consent_alert"),
    )
    volume_drops = (
        volume.with_baseline(volume.daily_counts(mart), thresholds.event_count_days)
        .filter("event_count > 0")
        .groupBy("event_date")
        .agg(count_if(volume.event_count_dropped(thresholds)).alias("dropped_events"))
    )
    baselines = volume.with_baseline(
        daily_stats, thresholds.row_count_days, by=()
    ).drop("event_count")
    report = daily_stats
    for metrics in (baselines, volume_drops, _session_alerts(mart, thresholds)):
        report = report.join(metrics, "event_date", "left")
    return report.select(
        "event_date",
        col("event_count").alias("row_count"),
        volume.row_count_out_of_bounds(thresholds).alias("row_count_alert"),
        "null_rates_alert",
        "direct_share_alert",
        "consent_alert",
        "registration_alert",
        "dropped_events",
    ).fillna(False)


def _session_alerts(mart: DataFrame, thresholds: Thresholds) -> DataFrame:
    session_rows = mart.groupBy(*SESSION_ROW_KEY).agg(
        F.min(struct(*EVENT_ORDER)).alias("opening"),
        mixes_anonymous_and_identified().alias("registered"),
    )
    daily_sessions = session_rows.groupBy("event_date", *SESSION_KEY).agg(
        F.min("opening").alias("opening"),
        min_by(is_direct(), "opening").alias("opens_direct"),
        count_if("registered").alias("registrations"),
    )
    # A session counts toward a date only if it has no earlier event in the lookback window.
    lookback_window = (
        Window.partitionBy(*SESSION_KEY)
        .orderBy(unix_date("event_date"))
        .rangeBetween(-thresholds.recent_days, 0)
    )
    daily_sessions = daily_sessions.withColumn(
        "starts", col("opening") == F.min("opening").over(lookback_window)
    )
    pct_direct = rounded_percent(
        expr("count_if(starts AND opens_direct)"), count_if("starts")
    )
    return daily_sessions.groupBy("event_date").agg(
        (pct_direct > thresholds.max_direct_pct).alias("direct_share_alert"),
        (F.sum("registrations") > thresholds.max_registrations).alias(
            "registration_alert"
        ),
    )
