"""Checks on data outside the stored tables: schema drift in the feeds, and cost overruns."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from eventmart.audits.exports import schema_drift_from_counts, param_counts
from eventmart.checks.cost import cost_overruns
from eventmart.checks.suite import SUMMARY, results_table
from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.functions.dates import date_literal, utc_date
from eventmart.periods import DateWindow, days_before, end_of_day
from eventmart.plans.overwrite import get_latest_run_date
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.feeds import Feeds
from eventmart.tables.dated import DateTable


def param_history(warehouse: Warehouse) -> DateTable:
    """Return the table of parameter counts per shard, key and slot, partitioned by export date."""
    return DateTable(warehouse.spark, f"{warehouse.root}/param_history", "exported_on")


def detect_new_drift(feeds: Feeds, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return parameters added, removed or moved on the run date, using deliveries up to that date.

    Only the first call scans the full history. Later calls recount from the last counted date,
    which may have been incomplete, and read earlier counts from :func:`param_history`.
    """
    history = param_history(warehouse)
    watermark = history.notes.get("counted_until")
    start = watermark and date.fromisoformat(watermark)
    if run_date in DateWindow(start):
        pending_feeds = (
            feeds.after(end_of_day(days_before(start, 1))) if start else feeds
        )
        # Cap at the run date: rows timestamped from their file can appear to arrive after the run.
        export_date = least(utc_date("exported_at"), date_literal(run_date))
        deliveries = (
            pending_feeds.as_of(run_date).both().withColumn("exported_on", export_date)
        )
        history.replace_window(param_counts(deliveries, "exported_on"), start)
        history.notes.update(counted_until=run_date.isoformat())
    return schema_drift_from_counts(history.read(date.min, run_date), run_date)


def detect_new_overruns(
    jobs: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return cost overruns since the last checked run, including days without a run.

    If no check has run yet, start after the mart's previous run or load. If there is none, check
    only the run date.
    """
    yesterday = days_before(run_date, 1)
    check_log = results_table(warehouse.spark, warehouse.check_results, SUMMARY)
    previous_date = (
        check_log.newest_date(yesterday)
        or get_latest_run_date(warehouse.mart, yesterday)
        or yesterday
    )
    in_lookback = col("creation_time") > end_of_day(
        days_before(previous_date, thresholds.cost_days)
    )
    check_window = DateWindow(previous_date + timedelta(days=1), run_date)
    return cost_overruns(jobs.filter(in_lookback), thresholds).filter(
        check_window.covers(utc_date("creation_time"))
    )
