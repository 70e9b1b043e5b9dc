"""Revenue per visitor and per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from eventmart.functions.events import all_not_null, revenue

# Placeholder values that the tracker sends when the shop provides no transaction id.
PLACEHOLDER_TRANSACTION_IDS = ("", "(not set)")


def lifetime_value(mart: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Aggregate purchases and revenue per visitor and date, with running totals per visitor.

    ``history`` holds this model's output for the dates before those in ``mart``. Running totals
    continue from it, so incremental runs do not need to reprocess old events.
    """
    purchases = mart.filter(
        (col("event_name") == "purchase") & all_not_null("user_pseudo_id")
    )
    visitor_days = purchases.groupBy("user_pseudo_id", "event_date").agg(
        count("*").alias("purchases"), F.sum(revenue()).alias("revenue")
    )
    cumulative_window = Window.partitionBy("user_pseudo_id").orderBy("event_date")
    running_totals = {
        f"lifetime_{name}": F.sum(name).over(cumulative_window)
        for name in ("purchases", "revenue")
    }
    visitor_days = visitor_days.withColumns(running_totals)
    if history is None:
        return visitor_days
    buyer_history = history.join(
        visitor_days.select("user_pseudo_id"), "user_pseudo_id", "semi"
    )
    opening_totals = buyer_history.groupBy("user_pseudo_id").agg(
        struct(
            *(max_by(name, "event_date").alias(name) for name in running_totals)
        ).alias("opening")
    )
    updated_totals = {
        name: coalesce(f"opening.{name}", lit(0)) + col(name) for name in running_totals
    }
    return (
        visitor_days.join(opening_totals, "user_pseudo_id", "left")
        .withColumns(updated_totals)
        .drop("opening")
    )


def daily_revenue(mart: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per date, counting each transaction once, on its first date."""
    has_transaction_id = ~col("transaction_id").isin(*PLACEHOLDER_TRANSACTION_IDS)
    sort_key = struct("event_timestamp", "event_bundle_sequence_id", "user_pseudo_id")
    order_id = when(has_transaction_id, col("transaction_id"))
    fallback_key = when(order_id.isNull(), struct("event_date", sort_key))
    dedup_keys = {"order_id": order_id, "lone_event": fallback_key}
    order_days = (
        mart.filter(col("event_name") == "purchase")
        .withColumns(dedup_keys)
        .groupBy(*dedup_keys, "event_date")
        .agg(count("*").alias("events"), min_by(revenue(), sort_key).alias("amount"))
    )
    is_first_date = col("event_date") == F.min("event_date").over(
        Window.partitionBy(*dedup_keys)
    )
    by_date = order_days.withColumn("is_first", is_first_date).groupBy("event_date")
    return by_date.agg(
        F.sum("events").alias("purchase_events"),
        count_if("is_first").alias("orders"),
        F.sum(when(col("is_first"), col("amount")).otherwise(0.0)).alias("revenue"),
    ).withColumn("avg_order_value", try_divide("revenue", "orders"))
