"""Predefined queries that run each business model on the export tables in a directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmart.models import (
    attribution,
    consent,
    funnel,
    identity,
    pages,
    revenue,
    sessions,
    sketches,
    visitors,
)
from eventmart.operators.flatten import flatten
from eventmart.operators.queries import mart_view
from eventmart.runtime import new_scratch_path
from eventmart.schema import CHANNEL_COLUMNS, SESSION_KEY
from eventmart.sources.feeds import FeedTables
from eventmart.tables.dated import DateTable


def session_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consent-aware session facts directly from the feeds, without persisting them."""
    return sessions.session_facts(mart_view(spark, data_dir, *sessions.SESSION_INPUTS))


def session_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first event with its page and attribution."""
    detail_cols = ("page_location", "page_referrer", *CHANNEL_COLUMNS)
    first_events = sessions.first_events(
        mart_view(spark, data_dir, "ga_session_id", *detail_cols)
    )
    return first_events.select(
        *SESSION_KEY, "event_date", "event_timestamp", "event_name", *detail_cols
    )


def session_source_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose traffic source changed mid-session."""
    return sessions.source_changes(
        mart_view(spark, data_dir, "ga_session_id", "session_source")
    )


def whole_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session across dates and channels, with its landing and exit pages."""
    mart = mart_view(
        spark, data_dir, "ga_session_id", "page_location", *CHANNEL_COLUMNS
    )
    return sessions.whole_sessions(mart)


def registration_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribution before and after each mid-session sign-in."""
    mart = mart_view(spark, data_dir, "user_id", "ga_session_id", *CHANNEL_COLUMNS)
    return attribution.registration_attribution(mart)


def offline_conversion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match server-side conversions to the visitor's last attributed session."""
    mart = mart_view(
        spark, data_dir, "ga_session_id", "purchase_revenue", *CHANNEL_COLUMNS
    )
    return attribution.attribute_offline_conversions(mart)


def infer_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer session ids for events that are missing one."""
    return attribution.infer_missing_sessions(
        mart_view(spark, data_dir, "ga_session_id")
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sessions, visitors and conversions by source, medium and campaign, with subtotals."""
    return attribution.channel_performance(session_view(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that reach each shopping step in order."""
    mart = mart_view(spark, data_dir, "ga_session_id", "analytics_storage_consent")
    return funnel.conversion_funnel(mart)


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per visitor and day, with running totals."""
    return revenue.lifetime_value(mart_view(spark, data_dir, "purchase_revenue"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue per day, deduplicated by transaction id."""
    return revenue.daily_revenue(
        mart_view(spark, data_dir, "transaction_id", "purchase_revenue")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor retention by cohort date and days since the first visit."""
    return visitors.cohort_retention(mart_view(spark, data_dir))


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and 28-day active visitor counts."""
    return visitors.active_visitors(mart_view(spark, data_dir, "is_active_user"))


def visitor_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_end_dates: Sequence[date] = (date(2023, 12, 31), date(2024, 1, 23)),
) -> DataFrame:
    """Upsert visitor profiles from the daily feed in batches and return the stored profiles."""
    table = visitors.visitor_table(spark, new_scratch_path(spark, "profiles"))
    for batch in FeedTables(spark, data_dir).split(*batch_end_dates):
        visitors.merge_profiles(table, flatten(batch.daily()))
    return visitors.read_profiles(table)


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the validity periods of each visitor's analytics consent."""
    table = visitors.visitor_table(spark, new_scratch_path(spark, "consent"))
    consent.store_consent_history(
        table, mart_view(spark, data_dir, "analytics_storage_consent")
    )
    return table.read_all().drop(table.partition_by)


def consent_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consented and total events and revenue by week, country and device."""
    consent_cols = ("analytics_storage_consent", "ads_storage_consent")
    segment_cols = ("geo_country", "device_category")
    mart = mart_view(spark, data_dir, *consent_cols, *segment_cols, "purchase_revenue")
    return consent.consent_reconciliation(mart)


def page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consented views, visitors, entrances, exits and engagement per page."""
    mart = mart_view(spark, data_dir, "page_location", *sessions.SESSION_INPUTS)
    return pages.page_performance(mart)


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit to each page eventually leads to a purchase."""
    return pages.page_purchase_chance(
        mart_view(spark, data_dir, "ga_session_id", "page_location")
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each visitor to a person using all sign-ins from both feeds."""
    return identity.stitch_identities(FeedTables(spark, data_dir).both())


def person_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-device lifetime value per person."""
    mart = mart_view(
        spark, data_dir, "user_id", "analytics_storage_consent", "purchase_revenue"
    )
    return identity.person_lifetime_value(mart)


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 28-day visitors per country from stored daily sketches."""
    table = DateTable(spark, new_scratch_path(spark, "sketches"), "shard_date")
    table.replace(sketches.visitor_sketches(FeedTables(spark, data_dir).daily()))
    return sketches.estimate_active_visitors(table.read_all())


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per feed and event name."""
    return sketches.lateness_quantiles(FeedTables(spark, data_dir).both())


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and 90th percentile engagement time per traffic source."""
    return sketches.engagement_quantiles(session_view(spark, data_dir))


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: visitor ids with an unusually large share of a daily shard's rows."""
    return sketches.heavy_visitors(FeedTables(spark, data_dir).daily())
