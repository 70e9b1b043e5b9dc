"""Hourly event volume forecasts per event name, for evaluating a day that is still in progress.

Each forecast is the site's daily level times the event name's share of traffic times its hourly
seasonality. The level is exponentially smoothed, using the decay with the lowest historical
forecast error. The forecast for a date is fitted on all preceding dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from eventmart.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, period_number
from eventmart.functions.events import all_not_null
from eventmart.runtime import materialize

# Daily discount on history for traffic shares, seasonality and the errors used to select a decay.
FORGETTING_FACTOR = 0.95

# Daily decay factors for smoothing the level; one is selected per forecast date.
CANDIDATE_DECAYS = (0.1, 0.3, 0.5, 0.7, 0.9)

# Event count at which an event name's own seasonality has the same weight as the site-wide prior.
SEASONALITY_PRIOR_EVENTS = 2_000


def forecast_hourly_volume(
    mart: DataFrame,
    first_date: date,
    last_date: date,
    forgetting_factor: float = FORGETTING_FACTOR,
) -> DataFrame:
    """Return actual and expected hourly counts for each event name seen before ``first_date``."""
    first_day, last_day = (
        (day - date(1970, 1, 1)).days for day in (first_date, last_date)
    )
    event_ts = col("event_timestamp")
    hourly_counts = materialize(
        mart.filter(
            all_not_null("event_name") & (event_ts < (last_day + 1) * MICROS_PER_DAY)
        )
        .groupBy(
            "event_name",
            period_number(event_ts, MICROS_PER_DAY).alias("day"),
            pmod(period_number(event_ts, MICROS_PER_HOUR), lit(24)).alias("hour"),
        )
        .agg(count("*").alias("events"))
    )
    forecast_days = sequence(lit(first_day), lit(last_day))
    decayed = when(col("age") > 0, col("events") * F.pow(lit(forgetting_factor), "age"))
    actual = when(col("age") == 0, col("events"))
    event_stats = (
        _expand_history_by_day(forecast_days, hourly_counts)
        .groupBy("day", "hour", "event_name")
        .agg(F.sum(decayed).alias("past"), F.sum(actual).alias("actual_events"))
    )
    site_stats = (
        event_stats.groupBy("day", "hour")
        .agg(F.sum("past").alias("site_hour"))
        .withColumn("site_total", F.sum("site_hour").over(Window.partitionBy("day")))
        .join(
            _estimate_daily_levels(hourly_counts, forecast_days, forgetting_factor),
            "day",
        )
    )
    grid = (
        hourly_counts.filter(col("day") < first_day)
        .select("event_name")
        .distinct()
        .withColumn("day", explode(forecast_days))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(event_stats, ["day", "hour", "event_name"], "left")
        # Site statistics are small enough to broadcast: 24 rows per forecast date.
        .join(broadcast(site_stats), ["day", "hour"], "left")
        .fillna(0)
        .withColumn(
            "name_total", F.sum("past").over(Window.partitionBy("day", "event_name"))
        )
    )
    prior = SEASONALITY_PRIOR_EVENTS * try_divide("site_hour", "site_total")
    seasonality = (col("past") + prior) / (col("name_total") + SEASONALITY_PRIOR_EVENTS)
    expected = col("level") * try_divide("name_total", "site_total") * seasonality
    epoch_hour = col("day").cast("long") * 24 + col("hour")
    return grid.select(
        "event_name",
        timestamp_micros(epoch_hour * MICROS_PER_HOUR).alias("hour_start"),
        "actual_events",
        coalesce(expected, lit(0.0)).alias("expected_events"),
    )


def _expand_history_by_day(days: Column, counts: DataFrame) -> DataFrame:
    """Repeat each count for every one of ``days`` on or after its own, with its ``age`` in days."""
    expanded = counts.withColumn("seen_on", explode(days)).filter("seen_on >= day")
    return expanded.withColumns(
        {"age": col("seen_on") - col("day"), "day": col("seen_on")}
    )


def _estimate_daily_levels(
    hourly_counts: DataFrame, forecast_days: Column, forgetting_factor: float
) -> DataFrame:
    """Forecast site-wide events per day, using the decay with the lowest error before that day."""

    def make_state(*values: Column) -> Column:
        fields = "age: long, total: double, days: double, error: double"
        return struct(*values).cast(f"struct<{fields}>")

    def update_state(acc: Column, day: Column) -> Column:
        gap = acc["age"] - day["age"]
        discount = coalesce(F.pow("decay", gap), lit(0.0))
        # Whole events are precise enough, and stop floating-point noise from breaking ties.
        abs_error = F.round(
            F.abs(day["events"] - try_divide(acc["total"], acc["days"]))
        )
        error = coalesce(
            acc["error"] * F.pow(lit(forgetting_factor), gap) + abs_error, lit(0.0)
        )
        total = acc["total"] * discount + day["events"]
        days = acc["days"] * discount + 1
        return make_state(day["age"], total, days, error)

    daily_counts = hourly_counts.groupBy("day").agg(F.sum("events").alias("events"))
    # The collected list has only one element per preceding day.
    oldest_first = sort_array(collect_list(struct("age", "events")), asc=False)
    fits = (
        _expand_history_by_day(forecast_days, daily_counts)
        .filter("age > 0")
        .groupBy("day")
        .agg(oldest_first.alias("history"))
        .withColumn("decay", explode(lit(list(CANDIDATE_DECAYS))))
        .withColumn(
            "fit",
            aggregate("history", make_state(*map(lit, (None, 0, 0, 0))), update_state),
        )
    )
    best_level = min_by(
        col("fit.total") / col("fit.days"), struct("fit.error", "decay")
    )
    return fits.groupBy("day").agg(best_level.alias("level"))
