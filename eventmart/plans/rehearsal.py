"""Simulate refresh plans by replaying historical runs into a scratch warehouse."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from eventmart.periods import REPORT_DATE, REPORT_TIME
from eventmart.plans import two_tier
from eventmart.plans.settings import Settings
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import new_scratch_path
from eventmart.sources.feeds import Feeds, FeedTables

# Default run dates to replay.
OVERWRITE_RUNS = (date(2024, 1, 25), date(2024, 1, 28), REPORT_DATE)
CHECKPOINT_RUNS = (date(2024, 1, 15), date(2024, 1, 28), REPORT_DATE)
BACKFILL_RUNS = (date(2024, 1, 1), REPORT_DATE)
# The first run is a full load.
MART_RUNS = (date(2024, 1, 26), date(2024, 1, 28), REPORT_DATE)
SCHEDULED_RUNS = (*MART_RUNS, date(2024, 2, 1))


def create_scratch_environment(
    spark: SparkSession, data_dir: str
) -> tuple[Feeds, Warehouse]:
    """Return the feeds in ``data_dir`` and a new, empty warehouse."""
    feeds = FeedTables(spark, data_dir).with_all_fields()
    return feeds, Warehouse(spark, new_scratch_path(spark, "warehouse"))


def settings_for_date(
    run_date: date,
    data_dir: str,
    warehouse: Warehouse,
    models: Sequence[str] = two_tier.SESSIONS_ONLY,
) -> Settings:
    """Return the default settings with ``now`` set to noon on the given run date."""
    now = datetime.combine(run_date, REPORT_TIME.timetz())
    return Settings(
        data_dir, warehouse.root, job_history=data_dir, now=now, models=models
    )


def replay_two_tier_runs(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date],
    models: Sequence[str] = two_tier.SESSIONS_ONLY,
) -> tuple[Feeds, Warehouse]:
    """Run a full load on the first date and refreshes on the rest; return feeds and warehouse."""
    feeds, warehouse = create_scratch_environment(spark, data_dir)
    two_tier.load_history(feeds.as_of(run_dates[0]), warehouse, models)
    for run_date in run_dates[1:]:
        two_tier.refresh_tiers(feeds, warehouse, run_date, models=models)
    return feeds, warehouse
