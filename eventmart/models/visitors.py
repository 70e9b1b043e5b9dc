"""Visitor models: retention, active counts and profiles.

Rows are first deduplicated by visitor and date, so each visitor's window partition holds at most
one row per calendar date, regardless of the visitor's hit count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventmart.functions.events import all_not_null
from eventmart.tables.deltas import add_delta, read_combined
from eventmart.tables.partitioned import PartitionedTable

ACTIVITY_WINDOWS = (1, 7, 28)

# Buckets enable partition pruning. Large ones span many files, so they do not limit parallelism.
VISITOR_BUCKETS = 16


def visitor_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table partitioned by visitor bucket for point lookups."""
    return PartitionedTable(spark, path, "visitor_bucket", ("user_pseudo_id",))


def visitor_bucket(visitor_col: Column | str = "user_pseudo_id") -> Column:
    return pmod(xxhash64(visitor_col), lit(VISITOR_BUCKETS))


def lookup_visitor(table: PartitionedTable, visitor_id: str) -> DataFrame:
    """Read one visitor's rows from a :func:`visitor_table`, scanning only that visitor's bucket."""
    in_bucket = col("visitor_bucket") == visitor_bucket(lit(visitor_id))
    return table.read_all().filter(in_bucket & (col("user_pseudo_id") == visitor_id))


def build_cohort_activity(
    mart: DataFrame, first_seen: DataFrame | None = None
) -> DataFrame:
    """Return each visitor's active dates, with their first-seen date as ``cohort_date``.

    ``first_seen`` holds the output of :func:`get_first_visits` for the dates before those in
    ``mart``, so incremental runs do not need to reprocess old events.
    """
    visitor_days = (
        mart.filter(all_not_null("user_pseudo_id"))
        .select("user_pseudo_id", "event_date")
        .distinct()
    )
    first_date = F.min("event_date").over(Window.partitionBy("user_pseudo_id"))
    visitor_days = visitor_days.withColumn("cohort_date", first_date)
    if first_seen is None:
        return visitor_days
    known_visitors = first_seen.select(
        "user_pseudo_id", col("event_date").alias("known_since")
    )
    joined = visitor_days.join(known_visitors, "user_pseudo_id", "left")
    return joined.withColumn("cohort_date", least("known_since", "cohort_date"))[
        visitor_days.columns
    ]


def get_first_visits(cohort_activity: DataFrame) -> DataFrame:
    """Return each new visitor's first visit from the output of :func:`build_cohort_activity`."""
    return cohort_activity.filter("event_date = cohort_date").drop("cohort_date")


def cohort_retention(mart: DataFrame) -> DataFrame:
    """Compute visitor retention by cohort date and days since the first visit."""
    return compute_retention(build_cohort_activity(mart))


def compute_retention(
    cohort_activity: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`cohort_retention` from the output of :func:`build_cohort_activity`.

    ``history`` holds this model's output for earlier dates and provides the sizes of older cohorts.
    """
    counts = (
        cohort_activity.groupBy(
            "cohort_date", datediff("event_date", "cohort_date").alias("days_since")
        )
        .agg(count("*").alias("active_visitors"))
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(Window.partitionBy("cohort_date")),
        )
    )
    if history is not None:
        known_sizes = history.filter("days_since = 0").selectExpr(
            "cohort_date", "cohort_size AS known"
        )
        cohort_size = coalesce("known", "cohort_size")
        counts = counts.join(known_sizes, "cohort_date", "left").withColumn(
            "cohort_size", cohort_size
        )
    retention = col("active_visitors") / col("cohort_size")
    return counts.drop("known").withColumn("retention", retention)


def active_visitors(
    mart: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Compute exact rolling active visitor counts per date, by default over 1, 7 and 28 days.

    A visitor is counted once, based on their latest active date. Each active date is labelled with
    the days until the visitor's next one and pre-aggregated by that label. Only these few counts,
    rather than individual visitors, are then exploded across the dates that they cover.
    """
    max_window_days = max(windows)
    active_visitor_id = when(col("is_active_user"), col("user_pseudo_id"))
    visitor_days = mart.select(
        "event_date", active_visitor_id.alias("visitor")
    ).distinct()
    visitor_window = Window.partitionBy("visitor").orderBy("event_date")
    days_until_next = datediff(lead("event_date").over(visitor_window), "event_date")
    label_cols = {
        "lasts": least(days_until_next, lit(max_window_days)),
        "is_new": lag("event_date").over(visitor_window).isNull(),
    }
    grouped = visitor_days.withColumns(label_cols).groupBy("event_date", *label_cols)
    exploded_counts = grouped.agg(count("visitor").alias("visitors")).withColumn(
        "age", explode(sequence(lit(0), col("lasts") - 1))
    )

    def sum_visitors_if(condition: str):
        return F.sum(when(expr(condition), col("visitors")).otherwise(0))

    daily_counts = exploded_counts.groupBy(
        date_add("event_date", "age").alias("event_date")
    ).agg(
        F.min("age").alias("age"),
        sum_visitors_if("is_new AND age = 0").alias("newly_active"),
        *(
            sum_visitors_if(f"age < {days}").alias(f"active_{days}d")
            for days in windows
        ),
    )
    return daily_counts.filter("age = 0").drop("age")


def merge_profiles(table: PartitionedTable, flat_events: DataFrame) -> None:
    """Upsert profiles from a batch of flattened events, writing only the visitors in the batch.

    A profile stores the timestamps of its first touch and latest sign-in, and every field is a min
    or max aggregate. The merge is therefore idempotent and independent of batch order.
    """
    timestamp = col("event_timestamp")
    profile_updates = flat_events.filter(all_not_null("user_pseudo_id")).select(
        "user_pseudo_id",
        col("event_date").alias("first_date"),
        col("event_date").alias("last_date"),
        when(
            all_not_null("event_timestamp", "session_source"),
            struct(timestamp, "session_source"),
        ).alias("first_touch"),
        when(
            all_not_null("event_timestamp", "user_id"),
            struct(bitwise_not(timestamp).alias("reversed_time"), "user_id"),
        ).alias("last_sign_in"),
    )
    add_delta(table, profile_updates, _combine_profiles)


def read_profiles(table: PartitionedTable, visitor_id: str | None = None) -> DataFrame:
    """Read all profiles, or a single visitor's profile by scanning only that visitor's bucket."""
    if visitor_id is None:
        profiles = read_combined(table, _combine_profiles)
    else:
        profiles = _combine_profiles(lookup_visitor(table, visitor_id))
    return profiles.select(
        "user_pseudo_id",
        "first_date",
        "last_date",
        col("first_touch.session_source").alias("first_source"),
        col("last_sign_in.user_id").alias("last_user_id"),
    )


def _combine_profiles(profiles: DataFrame) -> DataFrame:
    combined = profiles.groupBy("user_pseudo_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("first_touch").alias("first_touch"),
        F.min("last_sign_in").alias("last_sign_in"),
    )
    return combined.withColumn("visitor_bucket", visitor_bucket())
