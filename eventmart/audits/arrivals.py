"""Audits of data arrival times and refresh schedule coverage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    isnull,
    least,
    sequence,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from eventmart.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    date_literal,
    delivery_lag_days,
    micros_between,
    utc_date,
)
from eventmart.functions.events import is_event, all_not_null
from eventmart.operators.dedup import SORTABLE_EVENT_KEY
from eventmart.periods import BACKFILL_LOOKBACK_DAYS, LOOKBACK_DAYS, DateWindow
from eventmart.runtime import materialize
from eventmart.schema import DAILY
from eventmart.sources.logs import filter_successful_runs


def late_arrival_profile(
    daily: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    backfill_lookback_days: int = BACKFILL_LOOKBACK_DAYS,
) -> DataFrame:
    """Count rows and purchases by lag in days, with the cumulative share each lookback covers."""
    lag = col("lag_days")
    counts_by_lag = daily.groupBy(delivery_lag_days().alias("lag_days")).agg(
        count("*").alias("row_count"), count_if(is_event("purchase")).alias("purchases")
    )
    # The aggregation leaves one row per lag value, so unpartitioned windows are safe.
    cumulative_window = Window.orderBy(lag)
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(column: str):
        return try_divide(
            F.sum(column).over(cumulative_window), F.sum(column).over(total_window)
        )

    return counts_by_lag.withColumns(
        {
            "share_within": cumulative_share("row_count"),
            "purchase_share_within": cumulative_share("purchases"),
            "caught_by": when(lag <= lookback_days, "overwrite")
            .when(lag <= backfill_lookback_days, "backfill")
            .otherwise("none"),
        }
    )


def match_rows_to_runs(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Count rows by shard and the run that first loaded them. Rows never loaded have a null run.

    The runs covering a shard define disjoint time intervals, so a delivery matches at most one run.
    """
    deliveries = materialize(
        daily.groupBy("shard_date", "exported_at").agg(
            count("*").alias("row_count"),
            count_if(is_event("purchase")).alias("purchases"),
        )
    )
    # Cap the lookback at the oldest shard so that a very large value cannot blow up the explode.
    (min_shard_day,) = deliveries.agg(F.min(unix_date("shard_date"))).first()
    run_date = utc_date("started_at")
    lookback = least("lookback_days", unix_date(run_date) - (min_shard_day or 0))
    covered_day = explode(sequence(unix_date(run_date) - lookback, unix_date(run_date)))
    run_order_window = Window.partitionBy("day").orderBy("started_at", "run_id")
    run_intervals = (
        filter_successful_runs(runs)
        .filter(lookback >= 0)
        .withColumn("day", covered_day)
        .withColumn("previous_start", F.lag("started_at").over(run_order_window))
    )
    is_first_load = expr(
        "day = unix_date(shard_date) AND exported_at <= started_at "
        "AND (previous_start IS NULL OR exported_at > previous_start)"
    )
    wait_micros = micros_between(unix_micros("exported_at"), unix_micros("started_at"))
    return (
        deliveries.join(run_intervals, is_first_load, "left")
        .groupBy("shard_date", "run_id", "run_kind")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("purchases").alias("purchases"),
            (F.max(wait_micros) / MICROS_PER_HOUR).alias("max_wait_hours"),
        )
    )


def feed_reconciliation(deliveries: DataFrame) -> DataFrame:
    """Count events per shard date that are in both feeds, in only one, or gained attribution."""
    is_daily = col("export_type") == DAILY
    has_source = all_not_null("session_traffic_source_last_click.source")
    # Each flag is null if the feed lacks the event; otherwise it marks whether a source is set.
    events = deliveries.groupBy(*SORTABLE_EVENT_KEY, "shard_date").agg(
        bool_or(when(is_daily, has_source)).alias("daily"),
        bool_or(when(~is_daily, has_source)).alias("intraday"),
    )
    return events.groupBy("shard_date").agg(
        count_if(all_not_null("daily", "intraday")).alias("in_both"),
        count_if(isnull("intraday")).alias("daily_only"),
        count_if(isnull("daily")).alias("intraday_only"),
        count_if(col("daily") & ~col("intraday")).alias("attribution_gained"),
    )


def shard_freshness(
    deliveries: DataFrame, run_date: date, due_hours: int = 48
) -> DataFrame:
    """Report whether each daily shard up to the run date arrived within ``due_hours``."""
    is_daily = col("export_type") == DAILY
    daily_exported_at = when(is_daily, col("exported_at"))
    shard_stats = materialize(
        deliveries.filter(DateWindow(end=run_date).covers("shard_date"))
        .groupBy("shard_date")
        .agg(
            count_if(is_daily).alias("daily_rows"),
            count_if(~is_daily).alias("intraday_rows"),
            count_distinct(daily_exported_at).alias("deliveries"),
            F.min(daily_exported_at).alias("first_exported_at"),
            F.max(daily_exported_at).alias("last_exported_at"),
        )
    )
    days = sequence(unix_date(F.min("shard_date")), unix_date(date_literal(run_date)))
    date_spine = shard_stats.agg(explode(days).alias("day")).select(
        date_from_unix_date("day").alias("shard_date")
    )
    deadline = (
        unix_date("shard_date").cast("long") * MICROS_PER_DAY
        + due_hours * MICROS_PER_HOUR
    )
    status = (
        when(unix_micros("first_exported_at") > deadline, "late")
        .when(col("daily_rows") > 0, "on_time")
        .when(col("intraday_rows") > 0, "provisional")
        .otherwise("missing")
    )
    return (
        date_spine.join(shard_stats, "shard_date", "left")
        .fillna(0)
        .withColumn("status", status)
    )
