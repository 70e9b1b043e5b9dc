"""Forecast each known visitor's revenue over a fixed horizon."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    percentile_approx,
    when,
)

from eventmart.functions.dates import date_literal
from eventmart.functions.events import is_event, all_not_null, revenue
from eventmart.learning.classifier import with_probability
from eventmart.runtime import materialize


def forecast_lifetime_value(
    mart: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return predicted and actual revenue per known visitor for ``horizon_days`` from ``cutoff``.

    The forecast is the purchase probability times the expected spend given a purchase. Both are
    fitted with the cutoff shifted back one horizon, where outcomes are known, to avoid leakage.
    """
    features = {
        **{
            f"log_{name}": log1p(name)
            for name in (
                "active_days",
                "recent_days",
                "idle_days",
                "cart_days",
                "purchase_days",
            )
        },
        "has_bought": col("purchase_days") > 0,
    }
    visitors = materialize(
        _build_visitor_features(mart, cutoff, horizon_days).withColumns(features)
    )
    train_df = visitors.filter("days_back > 0").withColumn(
        "buys", col("actual_revenue") > 0
    )
    (median_spend,) = (
        train_df.filter("buys").agg(percentile_approx("actual_revenue", 0.5)).first()
    )

    scored = with_probability(
        train_df, visitors.filter("days_back = 0"), list(features), "buys"
    )
    # Smooth short purchase histories by adding one extra purchase day at the median spend.
    smoothed_total = greatest("past_revenue", lit(0)) + (median_spend or 0)
    avg_spend = smoothed_total / (col("purchase_days") + 1)
    # Assume a buyer keeps their historical purchase frequency, with at least one purchase day.
    frequency = col("purchase_days") * horizon_days / (col("known_days") + horizon_days)
    prediction = col("probability") * greatest(frequency, lit(1)) * avg_spend
    return scored.select(
        "user_pseudo_id",
        "past_revenue",
        "actual_revenue",
        prediction.alias("predicted_revenue"),
    )


def _build_visitor_features(
    mart: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build visitor features and target revenue as of the cutoff and one horizon earlier."""
    visitor_days = (
        mart.filter(all_not_null("user_pseudo_id"))
        .groupBy("user_pseudo_id", "event_date")
        .agg(
            F.sum(revenue()).alias("revenue"),
            bool_or(is_event("purchase")).alias("bought"),
            bool_or(is_event("add_to_cart")).alias("carted"),
        )
        .withColumn("days_back", explode(lit([0, horizon_days])))
    )
    age_days = datediff(date_literal(cutoff), "event_date") - col("days_back")
    in_history = age_days > 0
    in_horizon = age_days.between(1 - horizon_days, 0)
    features_df = visitor_days.groupBy("user_pseudo_id", "days_back").agg(
        count_if(in_history).alias("active_days"),
        F.sum(when(in_history, exp(-age_days / horizon_days))).alias("recent_days"),
        F.min(when(in_history, age_days)).alias("idle_days"),
        F.max(age_days).alias("known_days"),
        count_if(in_history & col("carted")).alias("cart_days"),
        count_if(in_history & col("bought")).alias("purchase_days"),
        F.sum(when(in_history, col("revenue")).otherwise(0.0)).alias("past_revenue"),
        F.sum(when(in_horizon, col("revenue")).otherwise(0.0)).alias("actual_revenue"),
    )
    return features_df.filter("active_days > 0")
