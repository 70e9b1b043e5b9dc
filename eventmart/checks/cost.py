"""Cost reports and checks based on job history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    trunc,
    unix_date,
)

from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.functions.dates import utc_date
from eventmart.functions.ratios import ratio_above

# Data volumes are reported in binary units but priced in decimal units.
BYTES_PER_GIB = 1024**3
BYTES_PER_TERABYTE = 10**12


def price_usd(
    billed_bytes: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    return (
        billed_bytes.cast("double") / BYTES_PER_TERABYTE * thresholds.usd_per_terabyte
    )


def job_cost(
    jobs: DataFrame, now: datetime, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report the cost of the latest queries matching the pattern, by default in the last hour."""
    billed_bytes = col("total_bytes_billed")
    recent_jobs = _filter_query_jobs(jobs).filter(
        (col("creation_time") >= now - timedelta(hours=thresholds.job_hours))
        & col("query").like(thresholds.job_pattern)
    )
    report = recent_jobs.select(
        "job_id",
        "creation_time",
        "query",
        (billed_bytes / BYTES_PER_GIB).alias("gib_billed"),
        price_usd(billed_bytes, thresholds).alias("estimated_cost_usd"),
    )
    return report.orderBy(desc("creation_time"), "job_id").limit(thresholds.job_count)


def cost_overruns(
    jobs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find queries that billed over ``max_cost_ratio`` times their destination's trailing mean."""
    keys = ["destination_table", "job_date"]
    billed_jobs = _filter_query_jobs(jobs).filter(
        "destination_table IS NOT NULL AND total_bytes_billed > 0"
    )
    daily_usage = billed_jobs.groupBy(*keys).agg(
        count("*").alias("jobs"),
        _total_bytes().alias("bytes"),
        F.max("total_bytes_billed").alias("largest"),
    )
    trailing_window = (
        Window.partitionBy("destination_table")
        .orderBy(unix_date("job_date"))
        .rangeBetween(-thresholds.cost_days, -1)
    )
    baselines = daily_usage.withColumns(
        {name: F.sum(name).over(trailing_window) for name in ("jobs", "bytes")}
    )

    def is_overrun(bytes_column: str) -> Column:
        scaled_bytes = col(bytes_column).cast("decimal(19)") * col("jobs")
        return ratio_above(scaled_bytes, col("bytes"), thresholds.max_cost_ratio)

    # Keep the join small by filtering to the days whose largest job exceeded the threshold.
    candidate_jobs = billed_jobs.join(baselines.filter(is_overrun("largest")), keys)
    expected_bytes = col("bytes").cast("double") / col("jobs")
    return candidate_jobs.filter(is_overrun("total_bytes_billed")).select(
        "job_id",
        "creation_time",
        "destination_table",
        "total_bytes_billed",
        expected_bytes.alias("expected_bytes"),
        (col("total_bytes_billed") / expected_bytes).alias("overrun_factor"),
    )


def cost_report(
    jobs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report daily and month-to-date query cost by destination table."""
    daily_usage = _filter_query_jobs(jobs).groupBy("job_date", "destination_table")
    daily_usage = daily_usage.agg(
        count("*").alias("jobs"),
        count_if(col("total_bytes_billed") > thresholds.max_job_bytes).alias(
            "jobs_over_cap"
        ),
        coalesce(_total_bytes(), lit(0)).alias("bytes"),
    )
    month_window = Window.partitionBy("destination_table", trunc("job_date", "month"))
    cost_columns = {
        "gib_billed": col("bytes").cast("double") / BYTES_PER_GIB,
        "cost_usd": price_usd(col("bytes"), thresholds),
        "month_to_date_usd": price_usd(
            F.sum("bytes").over(month_window.orderBy("job_date")), thresholds
        ),
    }
    return daily_usage.withColumns(cost_columns).drop("bytes")


def _filter_query_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.filter("job_type = 'QUERY'").withColumn(
        "job_date", utc_date("creation_time")
    )


def _total_bytes() -> Column:
    return F.sum(col("total_bytes_billed").cast("decimal(19)"))
