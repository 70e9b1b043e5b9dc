"""Ready-made queries that fit and apply each model to the export tables in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmart.learning import cookieless, propensity, segments, value, volume
from eventmart.operators.queries import mart_view


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 23),
    end_date: date = date(2024, 1, 29),
) -> DataFrame:
    """Return actual and forecast hourly counts per event name, forecasting from prior days."""
    return volume.forecast_hourly_volume(
        mart_view(spark, data_dir), start_date, end_date
    )


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 21)
) -> DataFrame:
    """Return the purchase probability and actual outcome of each session from the cutoff on."""
    mart = mart_view(spark, data_dir, "ga_session_id", *propensity.OPENING_FEATURES)
    return propensity.purchase_propensity(mart, cutoff)


def lifetime_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 16)
) -> DataFrame:
    """Return each known visitor's predicted and actual revenue for two weeks from the cutoff."""
    return value.forecast_lifetime_value(
        mart_view(spark, data_dir, "purchase_revenue"), cutoff
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consenting visitors into five segments by activity, engagement and purchases."""
    mart = mart_view(
        spark, data_dir, "analytics_storage_consent", "engagement_time_msec"
    )
    return segments.segment_visitors(mart)


def cookieless_visitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors and sessions from consent-denied hits with no ID, per date and device."""
    required_cols = ("analytics_storage_consent", "ga_session_id", "device_category")
    return cookieless.model_cookieless_traffic(
        mart_view(spark, data_dir, *required_cols)
    )
