"""Estimate visitors and sessions from cookieless hits, which have denied consent and no ID.

Each consented hit represents 1/n of a visitor, where n is that visitor's daily hit count. The
model learns the mean fraction per event type and device category, then sums it over the
cookieless hits. A session start, for example, has a much higher weight than a scroll.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from eventmart.functions.events import is_denied, is_granted, all_not_null
from eventmart.operators.joins import join_null_safe
from eventmart.runtime import materialize

# Events that are predictive of visitor counts. The rest are grouped as "other".
PREDICTOR_EVENTS = ("first_visit", "session_start", "page_view")

# Smoothing strength: at this many hits, a device's rates and the global rates have equal weight.
DEVICE_PRIOR_HITS = 200


def model_cookieless_traffic(mart: DataFrame, heavy_daily_hits: int = 100) -> DataFrame:
    """Return consented and estimated cookieless visitors and sessions per date and device.

    All consented hits are used for training. An ID with many daily hits is less likely to be a
    single person, so its sample weight decays smoothly, reaching 0.5 at ``heavy_daily_hits``.
    """
    strata = materialize(_aggregate_strata(mart, heavy_daily_hits))
    train_cols = ("taught_hits", "taught_visitors", "taught_sessions")
    device_totals = strata.groupBy("kind", "device_category").agg(
        *(F.sum(c).alias(c) for c in train_cols)
    )
    global_totals = strata.groupBy("kind").agg(
        *(F.sum(c).alias(f"all_{c}") for c in train_cols)
    )

    def smoothed_rate(metric: str):
        prior = DEVICE_PRIOR_HITS * try_divide(
            f"all_taught_{metric}", "all_taught_hits"
        )
        rate = (col(f"taught_{metric}") + prior) / (
            col("taught_hits") + DEVICE_PRIOR_HITS
        )
        # Without training data, count each hit as a separate visitor and session.
        return coalesce(rate, lit(1.0)).alias(f"{metric}_per_hit")

    # Broadcast the global totals, which have only one row per event type.
    rates = device_totals.join(broadcast(global_totals), "kind").select(
        "kind", "device_category", smoothed_rate("visitors"), smoothed_rate("sessions")
    )
    # Every visitor has at least one session, even if the session ID is missing.
    rates = rates.withColumn(
        "sessions_per_hit", greatest("sessions_per_hit", "visitors_per_hit")
    )
    strata_with_rates = join_null_safe(strata, rates, ["kind", "device_category"])
    metrics = ("visitors", "sessions")
    return strata_with_rates.groupBy("event_date", "device_category").agg(
        *(
            F.round(F.sum(name)).cast("long").alias(f"consented_{name}")
            for name in metrics
        ),
        F.sum("cookieless_hits").alias("cookieless_hits"),
        *(
            expr(f"sum(cookieless_hits * {name}_per_hit) AS modelled_{name}")
            for name in metrics
        ),
    )


def _aggregate_strata(mart: DataFrame, heavy_daily_hits: int) -> DataFrame:
    """Aggregate hits and fractional visitor and session counts by date, device and event type."""
    has_id = all_not_null("user_pseudo_id")
    event_name = col("event_name")
    event_type = when(event_name.isin(*PREDICTOR_EVENTS), event_name).otherwise("other")
    visitor_days = (
        mart.filter(when(has_id, is_granted()).otherwise(is_denied()))
        .groupBy("event_date", "device_category", "user_pseudo_id")
        .agg(
            count("*").alias("day_hits"),
            count_distinct("ga_session_id").alias("day_sessions"),
            map_from_arrays(
                lit([*PREDICTOR_EVENTS, "other"]),
                array(
                    *(
                        count_if(event_type == name)
                        for name in (*PREDICTOR_EVENTS, "other")
                    )
                ),
            ).alias("hits_by_kind"),
        )
        .select("*", explode("hits_by_kind").alias("kind", "hits"))
    )
    hits = col("hits")
    visitors = hits / col("day_hits")
    sessions = visitors * col("day_sessions")
    sample_weight = 1 / (1 + (col("day_hits") / heavy_daily_hits) ** 2)
    measures = {
        "cookieless_hits": (~has_id, hits),
        "visitors": (has_id, visitors),
        "sessions": (has_id, sessions),
        "taught_hits": (has_id, sample_weight * hits),
        "taught_visitors": (has_id, sample_weight * visitors),
        "taught_sessions": (has_id, sample_weight * sessions),
    }
    return visitor_days.groupBy("event_date", "device_category", "kind").agg(
        *(
            F.sum(when(*measure).otherwise(0)).alias(alias)
            for alias, measure in measures.items()
        )
    )
