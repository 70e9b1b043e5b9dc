"""Approximate metrics from fixed-size, mergeable sketches, so hot keys cost no more than others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    unix_micros,
    xxhash64,
)

from eventmart.functions.dates import seconds_between
from eventmart.functions.events import all_not_null
from eventmart.models.visitors import ACTIVITY_WINDOWS

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Frequent-item counts have an error of at most 3.5 / MAX_TRACKED_VISITORS of the group's row count.
MAX_TRACKED_VISITORS = 3_000


def visitor_sketches(raw_events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of visitor ids per shard date and country."""
    grouped = raw_events.filter(all_not_null("user_pseudo_id")).groupBy(
        "shard_date", col("geo.country").alias("geo_country")
    )
    # Sketches ignore empty strings, so hash the ids to count an empty id like any other.
    sketch = hll_sketch_agg(xxhash64("user_pseudo_id"), SKETCH_PRECISION)
    return grouped.agg(sketch.alias("sketch"))


def estimate_active_visitors(
    sketches: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Merge daily sketches to estimate rolling visitor counts per shard date and country."""
    exploded = sketches.withColumn(
        "window_days", explode(lit(list(windows)))
    ).withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
    merged = exploded.groupBy(
        date_add("shard_date", "age").alias("shard_date"), "geo_country", "window_days"
    ).agg(
        F.min("age").alias("age"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors_estimate"),
    )
    return merged.filter("age = 0").drop("age")


def lateness_quantiles(raw_events: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of delivery latency per feed and event name."""
    latency_sec = seconds_between(col("event_timestamp"), unix_micros("exported_at"))
    grouped = raw_events.filter(all_not_null("event_timestamp")).groupBy(
        "export_type", "event_name"
    )
    return grouped.agg(
        count("*").alias("row_count"),
        *_percentiles(latency_sec, (50, 95, 99)),
        F.max(latency_sec).alias("max_sec"),
    )


def engagement_quantiles(session_facts: DataFrame) -> DataFrame:
    """Estimate p50 and p90 consented engagement time of engaged sessions per source and medium."""
    engagement_sec = col("engagement_time_sec")
    grouped = session_facts.filter(engagement_sec > 0).groupBy(
        "session_source", "session_medium"
    )
    return grouped.agg(
        count("*").alias("session_rows"), *_percentiles(engagement_sec, (50, 90))
    )


def heavy_visitors(raw_events: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find all visitors that account for at least ``min_share`` of a shard date's rows.

    The result may include false positives, but none with less than half of ``min_share``.
    """
    threshold = 0.75 * min_share
    if not 3.5 / MAX_TRACKED_VISITORS < min_share - threshold:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    top_visitors = call_function(
        "approx_top_k",
        col("user_pseudo_id"),
        lit(int(2 / min_share)),
        lit(MAX_TRACKED_VISITORS),
    )
    by_shard = raw_events.filter(all_not_null("user_pseudo_id")).groupBy("shard_date")
    candidates = by_shard.agg(
        top_visitors.alias("leaders"), count("*").alias("shard_rows")
    ).select(
        "shard_date",
        inline("leaders").alias("user_pseudo_id", "rows_estimate"),
        "shard_rows",
    )
    return candidates.filter(col("rows_estimate") >= col("shard_rows") * threshold)


def _percentiles(seconds: Column, percentiles: Sequence[int]) -> list[Column]:
    estimates = percentile_approx(
        seconds, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{pct}_sec") for index, pct in enumerate(percentiles)
    ]
