"""Predefined queries that replay each refresh plan against the export tables in a directory.

Each query creates an empty warehouse in the cluster's shared directory, simulates runs on the
given dates, and returns the resulting data.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit, when

from eventmart.audits.differences import TableSnapshot, diff_by_date
from eventmart.checks.suite import SUMMARY, results_table, run_checks
from eventmart.functions.dates import date_literal
from eventmart.functions.params import param_count
from eventmart.models.consent import withdrawn_visitors
from eventmart.operators.flatten import flatten, unnest
from eventmart.periods import (
    BACKFILL_LOOKBACK_DAYS,
    REPORT_DATE,
    REPORT_TIME,
    DateWindow,
    days_before,
)
from eventmart.plans import checkpoint, merging, overwrite, reports, two_tier
from eventmart.plans.actions import get_due_refreshes, run_actions, run_schedule
from eventmart.plans.comparison import compare_strategies
from eventmart.plans.erasure import erase_visitors
from eventmart.plans.publishing import publish_checked
from eventmart.plans.rehearsal import (
    BACKFILL_RUNS,
    CHECKPOINT_RUNS,
    MART_RUNS,
    OVERWRITE_RUNS,
    SCHEDULED_RUNS,
    create_scratch_environment,
    replay_two_tier_runs,
    settings_for_date,
)
from eventmart.plans.settings import Settings
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import (
    PRUNABLE_TIMESTAMPS,
    configured,
    described_as,
    materialize,
    new_scratch_path,
    small_scans,
    store,
)
from eventmart.schema import (
    CHECKPOINT_LAYOUT,
    FLAT_COLUMNS,
    MART_LAYOUT,
    OVERWRITE_LAYOUT,
)
from eventmart.sources.event_log import read_job_history, recording
from eventmart.sources.feeds import FeedTables, ShardFolders
from eventmart.sources.logs import read_jobs, read_runs
from eventmart.tables.dated import DateTable


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event mart rebuilt from the full history."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    overwrite.rebuild(feeds, warehouse.mart)
    return unnest(warehouse.mart.read_all())


def refresh_overwrite(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = OVERWRITE_RUNS
) -> DataFrame:
    """Return an event table maintained only by rolling overwrites, with no initial full load."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    for run_date in run_dates:
        overwrite.refresh_recent(
            feeds, warehouse.overwrite, run_date, layout=OVERWRITE_LAYOUT
        )
    return unnest(warehouse.overwrite.read_all())


def refresh_checkpoint(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = CHECKPOINT_RUNS
) -> DataFrame:
    """Return an event table maintained by appending new dates."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    for run_date in run_dates:
        checkpoint.append_new_days(feeds, warehouse.checkpoint, run_date)
    return warehouse.checkpoint.read_all()


def checkpoint_date(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the checkpoint before and after the first append, with loaded row and date counts."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    before = checkpoint.next_checkpoint(warehouse.checkpoint, run_date)
    checkpoint.append_new_days(feeds, warehouse.checkpoint, run_date)
    after = checkpoint.next_checkpoint(warehouse.checkpoint, run_date)
    return warehouse.checkpoint.read_all().agg(
        date_literal(before).alias("checkpoint_before"),
        date_literal(after).alias("checkpoint_after"),
        count_distinct("event_date").alias("dates_loaded"),
        F.count("*").alias("rows_loaded"),
    )


def deep_backfill(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BACKFILL_RUNS
) -> DataFrame:
    """Return an event table built by 60-day backfills, with ``event_params`` reduced to a count."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    for run_date in run_dates:
        overwrite.backfill(feeds, warehouse.backfill, run_date)
    events = unnest(warehouse.backfill.read_all())
    return events.withColumn("param_count", param_count(col("event_params"))).drop(
        "event_params"
    )


def source_mart(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Return the mart after a full load and rolling overwrites."""
    _, warehouse = replay_two_tier_runs(spark, data_dir, run_dates, models=())
    return unnest(warehouse.mart.read_all())


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table built from a full load of the mart."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    two_tier.load_history(feeds, warehouse)
    return warehouse.sessions.read_all()


def two_tier_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Return the session table after loading and refreshing both tiers."""
    _, warehouse = replay_two_tier_runs(spark, data_dir, run_dates)
    return warehouse.sessions.read_all()


def business_models_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Return the lifetime value table after loading and refreshing three models from one mart."""
    models = ("sessions", "funnel", "lifetime_value")
    _, warehouse = replay_two_tier_runs(spark, data_dir, run_dates, models)
    return warehouse.lifetime_value.read_all()


def cohort_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Return the cohort table after a full load and one-day incremental updates."""
    _, warehouse = replay_two_tier_runs(spark, data_dir, run_dates, ["cohorts"])
    return warehouse.cohorts.read_all().drop("event_date")


def scheduled_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = SCHEDULED_RUNS
) -> DataFrame:
    """Return daily totals of the mart and four models after each of the last two scheduled runs.

    By default the last run is a monthly backfill, so the two show the effect of backdated events.
    """
    models = tuple(two_tier.MODELS)
    _, warehouse = replay_two_tier_runs(spark, data_dir, run_dates[:1], models)
    snapshots = []
    for run_date in run_dates[1:]:
        settings = settings_for_date(run_date, data_dir, warehouse, models)
        run_actions(spark, settings, get_due_refreshes(settings))
        if run_date in run_dates[-2:]:
            totals = _model_totals(warehouse).select(
                date_literal(run_date).alias("run_date"), "*"
            )
            snapshots.append(materialize(totals))
    return reduce(DataFrame.union, snapshots)


def monitored_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Return the log of the ten checks that run after each two-tier refresh."""
    _, warehouse = replay_two_tier_runs(spark, data_dir, run_dates[:1])
    for run_date in run_dates[1:]:
        run_schedule(spark, settings_for_date(run_date, data_dir, warehouse))
    check_log = results_table(spark, warehouse.check_results, SUMMARY).read_all()
    return check_log.select("run_date", "check_name", "violations", "passed")


def mart_models_build(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Build and store the standard reports from the refreshed mart; return their control totals."""
    _, warehouse = replay_two_tier_runs(spark, data_dir, run_dates, models=())
    reports.build_reports(warehouse)
    totals = (
        reports.control_totals(warehouse, name) for name in reports.STANDARD_REPORTS
    )
    return reduce(DataFrame.union, totals)


def visitor_erasure(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = MART_RUNS[1],
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Return daily counts of rows erased for withdrawn consent and stored after the next run."""
    feeds, warehouse = replay_two_tier_runs(spark, data_dir, [loaded_on])
    loaded_dates = materialize(
        warehouse.mart.read_all().select("event_date").distinct()
    )
    deleted_counts = erase_visitors(
        warehouse, withdrawn_visitors(warehouse.mart.read_all())
    )
    two_tier.refresh_tiers(feeds, warehouse, run_date)

    def get_deleted_counts(table_name: str, column_name: str) -> DataFrame:
        counts = [
            (date.fromisoformat(day), count)
            for day, count in deleted_counts[table_name].items()
        ]
        return spark.createDataFrame(counts, f"event_date DATE, {column_name} BIGINT")

    return _join_daily_totals(
        loaded_dates,
        get_deleted_counts("mart", "events_erased"),
        get_deleted_counts("sessions", "sessions_erased"),
        _aggregate_by_date(warehouse.mart, events=F.count("*")),
        _aggregate_by_date(warehouse.sessions, session_rows=F.count("*")),
        _aggregate_by_date(warehouse.mart, visitors=count_distinct("user_pseudo_id")),
    )


def backfill_two_tier(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MART_RUNS
) -> DataFrame:
    """Return daily event, session and purchase counts before and after a two-tier backfill."""
    feeds, warehouse = replay_two_tier_runs(spark, data_dir, run_dates)

    def get_daily_totals(suffix: str) -> DataFrame:
        events = warehouse.mart.read_all().groupBy("event_date")
        sessions = warehouse.sessions.read_all().groupBy("event_date")
        return events.agg(F.count("*").alias(f"events_{suffix}")).join(
            sessions.agg(
                F.count("*").alias(f"sessions_{suffix}"),
                F.sum("purchases_total").alias(f"purchases_{suffix}"),
            ),
            "event_date",
            "full",
        )

    before_df = materialize(get_daily_totals("before"))
    lookback_days = BACKFILL_LOOKBACK_DAYS
    two_tier.refresh_tiers(
        feeds, warehouse, run_dates[-1], lookback_days, lookback_days
    )
    measures = [
        f"{measure}_{suffix}"
        for measure in ("events", "sessions", "purchases")
        for suffix in ("before", "after")
    ]
    joined_df = before_df.join(get_daily_totals("after"), "event_date", "full")
    return joined_df.select("event_date", *measures).fillna(0)


def catch_up_refresh(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Count events by date and name as of the last successful run and after a catch-up run."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    runs = read_runs(spark, data_dir)
    if last_success := overwrite.get_last_success_time(runs, run_date):
        overwrite.rebuild(feeds.until(last_success), warehouse.mart)
    else:
        warehouse.mart.declare(flatten(feeds.both()).select(*MART_LAYOUT).schema)

    def count_events(column_name: str) -> DataFrame:
        groups = warehouse.mart.read_all().groupBy("event_date", "event_name")
        return groups.agg(F.count("*").alias(column_name))

    before_df = materialize(count_events("events_before"))
    window = overwrite.catch_up(feeds, warehouse.mart, runs, run_date)
    combined_df = before_df.unionByName(
        count_events("events_after"), allowMissingColumns=True
    ).fillna(0)
    return combined_df.groupBy("event_date", "event_name").agg(
        F.sum("events_before").alias("events_before"),
        F.sum("events_after").alias("events_after"),
        DateWindow(window.start).covers().alias("in_window"),
    )


def merge_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[date] = (date(2024, 1, 24), date(2024, 1, 27)),
) -> DataFrame:
    """Return the mart after merging feeds in batches, with the batch that last wrote each row."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    for batch_no, batch in enumerate(feeds.split(*batch_ends)):
        merging.merge_batch(batch, warehouse.merged, batch_no)
    return unnest(warehouse.merged.read_all())


def changed_dates_refresh(
    spark: SparkSession, data_dir: str, loaded_until: date = date(2024, 1, 28)
) -> DataFrame:
    """Return the mart's per-date diff from merging deliveries received after ``loaded_until``."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    mart = warehouse.merged
    merging.apply_new_deliveries(feeds.as_of(loaded_until), mart)
    affected_dates = merging.find_affected_dates(feeds, mart)

    def get_snapshot() -> TableSnapshot:
        return TableSnapshot(
            counts=mart.read_all().groupBy("event_date").count(),
            rows=unnest(mart.read_partitions(affected_dates)).select(*FLAT_COLUMNS),
        )

    before = TableSnapshot(*map(store, get_snapshot()))
    merging.apply_new_deliveries(feeds, mart)
    with small_scans(spark):
        return store(diff_by_date(before, get_snapshot()))


def add_column_refresh(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = MART_RUNS[0],
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the mart after schema evolution: a narrow initial load, then a run adding columns."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    overwrite.rebuild(feeds.as_of(loaded_on), warehouse.mart, CHECKPOINT_LAYOUT)
    overwrite.refresh_recent(feeds, warehouse.mart, run_date)
    return unnest(warehouse.mart.read_all())


def today_overlay(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return yesterday's stored mart combined with today's live events."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    overwrite.rebuild(feeds.as_of(days_before(today, 1)), warehouse.mart)
    return unnest(two_tier.with_today(warehouse.mart, feeds, today))


def scan_window(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 8),
    end: date = date(2024, 1, 28),
    event_name: str = "purchase",
) -> DataFrame:
    """Return the stored mart filtered by date range and event name."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    overwrite.rebuild(feeds, warehouse.mart)
    return unnest(
        warehouse.mart.read(start, end).filter(col("event_name") == event_name)
    )


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results and the published and held row counts for each staged date."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    overwrite.rebuild(feeds, warehouse.mart)
    report = publish_checked(warehouse.mart, warehouse.published, warehouse.held)
    for name, table in {
        "published_rows": warehouse.published,
        "held_rows": warehouse.held,
    }.items():
        counts = table.read_all().groupBy("event_date").agg(F.count("*").alias(name))
        report = report.join(counts, "event_date", "left")
    return report.fillna(0)


def check_suite(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the summary of all eight checks after a full load of the mart and session table."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    two_tier.load_history(feeds, warehouse)
    jobs = read_jobs(spark, data_dir)
    return run_checks(
        warehouse.mart,
        warehouse.sessions,
        warehouse.check_results,
        now.date(),
        jobs=jobs,
        now=now,
    )


def run_all_actions(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return row and visitor counts by table and date after one scheduled run of every action."""
    settings = Settings(
        data_dir, new_scratch_path(spark, "warehouse"), job_history=data_dir, now=now
    )
    run_actions(spark, settings)
    warehouse = Warehouse(spark, settings.target)

    def read_visitor_ids(name: str) -> DataFrame:
        df = warehouse.table(name).read_all()
        return df.select(lit(name).alias("table_name"), "event_date", "user_pseudo_id")

    table_names = ("overwrite", "checkpoint", "mart", "sessions", "backfill")
    groups = reduce(DataFrame.union, map(read_visitor_ids, table_names)).groupBy(
        "table_name", "event_date"
    )
    return groups.agg(
        F.count("*").alias("row_count"),
        count_distinct("user_pseudo_id").alias("visitors"),
    )


def scan_job_history(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the logged job history, including bytes read, for a full load and a daily run."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    log_dir = new_scratch_path(spark, "event-log")
    with recording(spark, log_dir):
        with described_as(spark, "load history into mart and sessions"):
            two_tier.load_history(feeds.as_of(days_before(run_date, 1)), warehouse)
        with described_as(spark, f"refresh mart and sessions on {run_date}"):
            two_tier.refresh_tiers(feeds, warehouse, run_date)
    return read_job_history(spark, log_dir)


def strategy_cost_comparison(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Benchmark each strategy's one-day refresh cost on feeds stored as daily shards."""
    shards = ShardFolders(spark, new_scratch_path(spark, "shards"))
    with configured(spark, PRUNABLE_TIMESTAMPS):
        shards.write(FeedTables(spark, data_dir).both())
    return compare_strategies(shards, new_scratch_path(spark, "trial"), run_date)


def _model_totals(warehouse: Warehouse) -> DataFrame:
    def sum_where(column: str, condition: str) -> Column:
        return F.sum(when(expr(condition), col(column)))

    return _join_daily_totals(
        _aggregate_by_date(warehouse.mart, events=F.count("*")),
        _aggregate_by_date(warehouse.sessions, session_rows=F.count("*")),
        _aggregate_by_date(
            warehouse.funnel,
            funnel_purchases=sum_where("sessions_total", "step_name = 'purchase'"),
        ),
        _aggregate_by_date(
            warehouse.lifetime_value,
            revenue=F.sum("revenue"),
            lifetime_revenue=F.sum("lifetime_revenue"),
        ),
        _aggregate_by_date(
            warehouse.cohorts,
            new_visitors=sum_where("active_visitors", "days_since = 0"),
            returning_visitors=sum_where("active_visitors", "days_since > 0"),
        ),
    )


def _aggregate_by_date(table: DateTable, **measures: Column) -> DataFrame:
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return table.read_all().groupBy("event_date").agg(*agg_exprs)


def _join_daily_totals(*totals: DataFrame) -> DataFrame:
    """Combine the DataFrames into one row per date in any input, with 0 for missing measures."""
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), totals
    )
    measures = combined_df.drop("event_date").columns
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in measures)
    return combined_df.groupBy("event_date").agg(*sums)
