"""Audits for tracking errors that remain after deduplication: retried hits and missing hits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, struct, when

from eventmart.functions.events import all_not_null


def find_retried_events(mart: DataFrame) -> DataFrame:
    """Find events that are duplicated in the mart because each retry got a new bundle id."""
    event_key = ("user_pseudo_id", "event_timestamp", "event_name")
    # Wrap the page in a struct so that min and max do not skip nulls.
    page = struct("page_location")
    aggregates = {
        "copies": count("*"),
        "min_bundle_id": F.min("event_bundle_sequence_id"),
        "max_bundle_id": F.max("event_bundle_sequence_id"),
        "first_date": F.min("event_date"),
        "same_page": F.min(page) == F.max(page),
    }
    grouped = mart.filter(all_not_null(*event_key)).groupBy(
        "event_timestamp", "user_pseudo_id", "event_name"
    )
    event_stats = grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return event_stats.filter("copies > 1").select(*event_key, *aggregates)


def lost_hits(mart: DataFrame) -> DataFrame:
    """Count events whose previous hit is missing from the mart, by date and device.

    Each row is exploded into its own timestamp and a reference to the previous one. These are
    aggregated and then matched by visitor and timestamp, so the mart is scanned only once.
    """
    current_hit = F.expr(
        "struct(event_timestamp AS time, date(NULL) AS event_date, string(NULL) AS device_category)"
    )
    previous_hit = F.expr(
        "struct(event_previous_timestamp AS time, event_date, device_category)"
    )
    timestamp_counts = (
        mart.filter(all_not_null("user_pseudo_id"))
        .select("user_pseudo_id", inline(array(current_hit, previous_hit)))
        .filter(all_not_null("time"))
        .groupBy("time", "user_pseudo_id", "event_date", "device_category")
        .agg(count("*").alias("events"))
    )
    is_lost = F.min(all_not_null("event_date")).over(
        Window.partitionBy("time", "user_pseudo_id")
    )
    links = timestamp_counts.withColumn("is_lost", is_lost).filter(
        all_not_null("event_date")
    )
    linked_count = F.sum("events")
    broken_count = F.sum(when(col("is_lost"), col("events")).otherwise(0))
    return links.groupBy("event_date", "device_category").agg(
        linked_count.alias("linked_events"),
        broken_count.alias("broken_events"),
        count_if("is_lost").alias("lost_hits"),
        (broken_count / linked_count).alias("broken_share"),
    )
