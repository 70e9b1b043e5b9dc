"""Predefined queries that run each audit on the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmart.audits import arrivals, differences, exports, json_fields, tracking
from eventmart.operators.flatten import flatten
from eventmart.operators.queries import mart_view
from eventmart.operators.spread import plan_partitions
from eventmart.periods import REPORT_DATE
from eventmart.plans.overwrite import quarantine_of
from eventmart.plans.queries import source_mart
from eventmart.plans.rehearsal import MART_RUNS, replay_two_tier_runs
from eventmart.runtime import new_scratch_path, small_scans, store
from eventmart.schema import FLAT_COLUMNS
from eventmart.sources.feeds import FeedTables
from eventmart.sources.json_lines import read_lines
from eventmart.sources.logs import read_runs
from eventmart.tables.dated import DateTable


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily feed's arrival lag to help size the lookback windows."""
    return arrivals.late_arrival_profile(FeedTables(spark, data_dir).daily())


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered rows by the run that first loaded them, including rows never loaded."""
    daily = FeedTables(spark, data_dir).daily()
    return arrivals.match_rows_to_runs(daily, read_runs(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's intraday shard with its daily shard."""
    return arrivals.feed_reconciliation(FeedTables(spark, data_dir).both())


def shard_freshness(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Report each daily shard's arrival status and its first and last export times."""
    return arrivals.shard_freshness(FeedTables(spark, data_dir).both(), run_date)


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and count them by shard and reason."""
    quarantine = DateTable(spark, new_scratch_path(spark, "faulty-rows"), "shard_date")
    return exports.validate_exports(
        FeedTables(spark, data_dir).with_all_fields(), quarantine
    )


def schema_drift(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Find event parameters that appeared, disappeared or changed value slot on the run date."""
    return exports.schema_drift(FeedTables(spark, data_dir).both(), run_date)


def param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parameters of each event name in the daily feed."""
    return exports.param_catalog(FeedTables(spark, data_dir).daily())


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in the JSON dumps, with the first and last file containing each."""
    return json_fields.field_inventory(read_lines(spark, data_dir))


def retry_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events duplicated by a retry with a different bundle id."""
    return tracking.find_retried_events(mart_view(spark, data_dir, "page_location"))


def lost_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracking loss by date and device."""
    mart = mart_view(spark, data_dir, "event_previous_timestamp", "device_category")
    return tracking.lost_hits(mart)


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Find events that differ between a mart refreshed by rolling overwrites and a full rebuild."""
    partition_plan = plan_partitions(flatten(FeedTables(spark, data_dir).both()))
    rebuilt = mart_view(spark, data_dir, *FLAT_COLUMNS, spread=partition_plan)
    incremental = source_mart(spark, data_dir, run_dates)
    with small_scans(spark):
        return store(
            differences.drift(
                partition_plan.gather(incremental) if partition_plan else incremental,
                rebuilt,
            )
        )


def stale_sessions_audit(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Find dates on which one-day increments left the session table out of sync with the mart."""
    _, tables = replay_two_tier_runs(spark, data_dir, run_dates)
    return differences.find_stale_sessions(
        tables.sessions.read_all(), tables.mart.read_all()
    )


def quarantine_report(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Summarize the mart's quarantined rows by shard, reason and raw event date."""
    _, tables = replay_two_tier_runs(spark, data_dir, run_dates, models=())
    return exports.summarize_quarantine(quarantine_of(tables.mart).read_all())
