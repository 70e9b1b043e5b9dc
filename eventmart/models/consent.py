"""Consent history and reconciliation of consented metrics against totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    max_by,
    struct,
    when,
)

from eventmart.functions.dates import week_start
from eventmart.functions.events import is_denied, is_granted, all_not_null, revenue
from eventmart.models.visitors import lookup_visitor, visitor_bucket
from eventmart.operators.timeline import RunningAggregate, with_running_aggregates
from eventmart.tables.partitioned import PartitionedTable


def consent_periods(mart: DataFrame) -> DataFrame:
    """Build each visitor's SCD Type 2 consent history, with each row valid until the next change.

    If states share a timestamp, the lexicographically smallest is used, so denied overrides granted.
    """
    partition_by = ["user_pseudo_id"]
    order_by = ["event_timestamp"]
    previous_state = RunningAggregate(F.max, struct(*order_by, "consent"))
    changes = (
        with_running_aggregates(
            _deduplicate_consent_states(mart),
            partition_by,
            order_by,
            {"previous": previous_state},
        )
        .filter("consent IS DISTINCT FROM previous.consent")
        .drop("previous")
    )
    next_change = RunningAggregate(F.min, col("event_timestamp"), after=True)
    return with_running_aggregates(
        changes, partition_by, order_by, {"valid_to": next_change}
    ).select(
        "user_pseudo_id",
        col("event_timestamp").alias("valid_from"),
        "valid_to",
        "consent",
        isnull("valid_to").alias("is_current"),
    )


def withdrawn_visitors(mart: DataFrame) -> DataFrame:
    """Return visitors who previously granted consent and currently deny it. Requires no sort."""
    by_visitor = _deduplicate_consent_states(mart).groupBy("user_pseudo_id")
    consent_flags = by_visitor.agg(
        bool_or(is_granted("consent")).alias("ever_granted"),
        max_by(is_denied("consent"), "event_timestamp").alias("now_denied"),
    )
    return consent_flags.filter("ever_granted AND now_denied").select("user_pseudo_id")


def store_consent_history(table: PartitionedTable, mart: DataFrame) -> None:
    """Overwrite a visitor table with the mart's consent periods."""
    periods = consent_periods(mart).withColumn("visitor_bucket", visitor_bucket())
    table.replace(periods, table.partitions())


def consent_at(
    table: PartitionedTable, visitor_id: str, as_of_micros: int
) -> str | None:
    """Return a visitor's stored consent state as of a timestamp, or ``None`` if not yet known."""
    is_effective = (col("valid_from") <= as_of_micros) & (
        col("is_current") | (col("valid_to") > as_of_micros)
    )
    period = lookup_visitor(table, visitor_id).filter(is_effective).first()
    return period["consent"] if period else None


def consent_reconciliation(mart: DataFrame) -> DataFrame:
    """Compare consented and total events and revenue by week, country and device."""
    has_consent = is_granted()
    grouped = mart.groupBy(
        week_start("event_date").alias("week_start"), "geo_country", "device_category"
    )
    return grouped.agg(
        count("*").alias("events_total"),
        count_if(has_consent).alias("events_granted"),
        count_if(has_consent & is_granted("ads_storage_consent")).alias(
            "events_ads_granted"
        ),
        F.sum(revenue()).alias("revenue_total"),
        F.sum(when(has_consent, revenue()).otherwise(0.0)).alias("revenue_granted"),
        (count_if(~has_consent) / count("*")).alias("hidden_share"),
    )


def _deduplicate_consent_states(mart: DataFrame) -> DataFrame:
    key_cols = ("event_timestamp", "user_pseudo_id")
    valid_events = mart.filter(all_not_null(*key_cols, "analytics_storage_consent"))
    return valid_events.groupBy(*key_cols).agg(
        F.min("analytics_storage_consent").alias("consent")
    )
