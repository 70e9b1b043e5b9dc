"""Volume checks that compare daily counts with a trailing baseline.

The baseline is the mean count over preceding dates. Dates with no rows are excluded rather
than counted as zero.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, explode, lit, sequence, when

from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.functions.dates import date_literal
from eventmart.functions.events import all_not_null
from eventmart.functions.ratios import ratio_above, ratio_below, rounded_percent
from eventmart.periods import DateWindow
from eventmart.runtime import materialize


def daily_counts(mart: DataFrame, by: Sequence[str] = ("event_name",)) -> DataFrame:
    return mart.groupBy("event_date", *by).agg(F.count("*").alias("event_count"))


def with_baseline(
    counts: DataFrame, days: int, by: Sequence[str] = ("event_name",)
) -> DataFrame:
    """Add baseline statistics over the preceding ``days`` days to the daily counts.

    Each count is exploded to every date whose baseline includes it. A date with a baseline but
    no rows gets an ``event_count`` of 0, which exposes outages without a calendar table.
    """
    day_offset = col("age")
    count = col("event_count")
    prior_count = when(day_offset > 0, count)
    scaled_count, baseline_total = _count_and_baseline()
    return (
        counts.withColumnRenamed("event_date", "seen_date")
        .withColumn("age", explode(sequence(lit(0), lit(days))))
        .groupBy(date_add("seen_date", day_offset).alias("event_date"), *by)
        .agg(
            F.sum(when(day_offset == 0, count).otherwise(0)).alias("event_count"),
            F.count(prior_count).alias("baseline_days"),
            avg(prior_count).alias("avg_count"),
            F.sum(prior_count).alias("baseline_total"),
            F.max(when(day_offset > 0, col("seen_date"))).alias("last_seen_date"),
        )
        .withColumn(
            "pct_change", rounded_percent(scaled_count - baseline_total, baseline_total)
        )
    )


def row_count_out_of_bounds(limits: Thresholds) -> Column:
    """Return whether the count is too low or too high. Requires the baseline columns."""
    too_low = ratio_below(*_count_and_baseline(), limits.min_row_count_ratio)
    return too_low | ratio_above(*_count_and_baseline(), limits.max_row_count_ratio)


def event_count_dropped(limits: Thresholds) -> Column:
    """Return whether a non-null event name's count is too low. Requires the baseline columns."""
    return all_not_null("event_name") & ratio_below(
        *_count_and_baseline(), limits.min_event_count_ratio
    )


def trailing_baseline(
    mart: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return daily counts per event name with their trailing mean (seven days by default)."""
    counts = with_baseline(daily_counts(mart), limits.event_count_days)
    return counts.filter("event_count > 0").drop("baseline_total", "last_seen_date")


def row_count(
    mart: DataFrame, run_date: date, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a violation if the run date's row count deviates too far from its baseline."""
    counts = _run_date_counts(
        mart, run_date, limits.row_count_days, (), limits.include_missing
    )
    return counts.filter(row_count_out_of_bounds(limits)).selectExpr(
        "event_date", "event_count AS row_count", "avg_count AS avg_rows", "pct_change"
    )


def event_distribution(
    mart: DataFrame, run_date: date, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return event names whose run-date volume fell below the threshold, largest drop first."""
    days, by = limits.event_count_days, ["event_name"]
    counts = _run_date_counts(mart, run_date, days, by, limits.include_missing)
    violations = counts.filter(event_count_dropped(limits))
    report = violations.select(
        "event_date", "event_name", "event_count", "avg_count", "pct_change"
    )
    return report.orderBy("pct_change", "event_name")


def find_silent_outages(
    mart: DataFrame, run_date: date, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find dates up to the run date on which an event name has a baseline but no rows."""
    in_window = DateWindow(end=run_date).covers()
    counts = materialize(daily_counts(mart.filter(in_window)))
    gaps = (
        with_baseline(
            counts.filter(all_not_null("event_name")), limits.event_count_days
        )
        .filter(in_window & (col("event_count") == 0))
        .select(
            "event_date", "event_name", "baseline_days", "avg_count", "last_seen_date"
        )
    )
    active_dates = counts.select(
        "event_date", lit(False).alias("whole_day_missing")
    ).distinct()
    return gaps.join(active_dates, "event_date", "left").fillna(
        True, ["whole_day_missing"]
    )


def _count_and_baseline() -> tuple[Column, Column]:
    """Return ``event_count / avg_count`` as an integer numerator and denominator."""
    return col("event_count") * col("baseline_days"), col("baseline_total")


def _run_date_counts(
    mart: DataFrame, run_date: date, days: int, by: Sequence[str], include_missing: bool
) -> DataFrame:
    counts = daily_counts(mart.filter(DateWindow.ending(run_date, days).covers()), by)
    current = with_baseline(counts, days, by).filter(
        col("event_date") == date_literal(run_date)
    )
    return current if include_missing else current.filter("event_count > 0")
