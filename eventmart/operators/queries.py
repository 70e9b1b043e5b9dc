"""Predefined queries for each stage from the raw feeds to deduplicated events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, datediff, trunc

from eventmart.functions.dates import (
    date_literal,
    format_compact_date,
    parse_compact_date,
)
from eventmart.functions.params import integer_param, param_count, text_param
from eventmart.operators.dedup import (
    find_duplicate_events,
    in_time_span_of,
    deduplicate_events,
)
from eventmart.operators.flatten import PROVENANCE_COLUMNS, flatten, unnest
from eventmart.operators.spread import PartitionPlan
from eventmart.periods import (
    ALL_DATES,
    BACKFILL_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    REPORT_DATE,
    DateWindow,
)
from eventmart.schema import EVENT_KEY, FLAT_COLUMNS, INTEGER_PARAMS, TEXT_PARAMS
from eventmart.sources.feeds import FeedTables
from eventmart.tables.dated import DateTable


def mart_view(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    dates: DateWindow = ALL_DATES,
    spread: PartitionPlan | None = None,
) -> DataFrame:
    """Return the event date, event key and ``columns`` from the event mart.

    Reads the stored mart if ``data_dir`` is a warehouse, and otherwise computes it from the feeds
    there. Passing ``dates`` returns exactly the mart's rows for that range, at a proportional
    cost: for other dates, only the key and export metadata of potential duplicates are read.
    If ``spread`` is given, the result is partitioned according to that plan.
    """
    output_columns = list(dict.fromkeys(("event_date", *EVENT_KEY, *columns)))
    mart = DateTable(spark, f"{data_dir}/mart")
    if mart.exists():
        events = unnest(mart.read_partitions(mart.dates_in(dates))).select(
            *output_columns
        )
        return spread.gather(events) if spread else events
    deliveries = FeedTables(spark, data_dir).both()
    versions = flatten(deliveries, dates)
    if dates != ALL_DATES:
        candidates = flatten(deliveries.filter(in_time_span_of(versions))).filter(
            ~dates.covers()
        )
        # These columns are always sufficient to rank versions with different dates.
        candidates = candidates.select(
            "event_date", *EVENT_KEY, "export_type", "exported_at"
        )
        versions = versions.unionByName(candidates, allowMissingColumns=True)
    return deduplicate_events(versions, output_columns, spread=spread).filter(
        dates.covers()
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all rows with a valid date from both feeds, including their provenance columns."""
    return flatten(FeedTables(spark, data_dir).both()).select(
        *FLAT_COLUMNS, *PROVENANCE_COLUMNS
    )


def extract_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page, session and engagement parameters from every row, regardless of date."""
    params = col("event_params")
    deliveries = FeedTables(spark, data_dir).both()
    return deliveries.select(
        "export_type",
        *EVENT_KEY,
        *(text_param(params, key).alias(key) for key in TEXT_PARAMS),
        *(integer_param(params, key).alias(key) for key in INTEGER_PARAMS),
        param_count(params).alias("param_count"),
    )


def union_feeds(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the rows that a rolling refresh reads from both feeds, before deduplication."""
    window = DateWindow.ending(run_date, LOOKBACK_DAYS)
    deliveries = FeedTables(spark, data_dir).as_of(run_date).both(window)
    return flatten(deliveries, window).select(*FLAT_COLUMNS, "export_type")


def dedup_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated event with its count per feed and the retained version."""
    columns = (
        "event_date",
        "session_source",
        "engagement_time_msec",
        "purchase_revenue",
    )
    return find_duplicate_events(flatten(FeedTables(spark, data_dir).both()), columns)


def date_functions(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Parse each distinct date string in the daily feed and flag the refresh windows it is in."""
    day = col("event_date")
    grouped = FeedTables(spark, data_dir).daily().groupBy(day.alias("date_text"))
    parsed = grouped.agg(count("*").alias("row_count")).withColumn(
        "event_date", parse_compact_date(col("date_text"))
    )
    return parsed.withColumns(
        {
            "month_start": trunc(day, "month"),
            "year_start": trunc(day, "year"),
            "next_shard_suffix": format_compact_date(date_add(day, 1)),
            "age_days": datediff(date_literal(run_date), day),
            "in_overwrite_window": DateWindow.ending(run_date, LOOKBACK_DAYS).covers(),
            "in_backfill_window": DateWindow.ending(
                run_date, BACKFILL_LOOKBACK_DAYS
            ).covers(),
        }
    )
