"""Benchmark the cost of a daily refresh by running each strategy."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from eventmart.checks.cost import price_usd
from eventmart.periods import days_before
from eventmart.plans.checkpoint import append_new_days
from eventmart.plans.merging import apply_new_deliveries
from eventmart.plans.overwrite import rebuild, refresh_recent
from eventmart.runtime import described_as, run_concurrently
from eventmart.sources.event_log import TASK_METRICS, read_job_history, recording
from eventmart.sources.feeds import Feeds
from eventmart.tables.dated import DateTable


def compare_strategies(feeds: Feeds, benchmark_dir: str, run_date: date) -> DataFrame:
    """Measure each strategy's bytes, rows and task time for a one-day refresh to the run date.

    The benchmark tables and event log are written under ``benchmark_dir``. Metrics cover all of a
    strategy's work, including quarantine writes and backups.
    """
    spark = feeds.spark
    yesterday = days_before(run_date, 1)

    def get_table(name: str) -> DateTable:
        return DateTable(spark, f"{benchmark_dir}/{name}", cluster_by=("event_name",))

    # Full refresh and overwrite never read the target, so they need no initial load.
    run_concurrently(
        spark,
        partial(apply_new_deliveries, feeds.as_of(yesterday), get_table("merge")),
        partial(append_new_days, feeds, get_table("checkpoint"), yesterday),
    )
    strategies = {
        "full_refresh": partial(
            rebuild, feeds.as_of(run_date), get_table("full_refresh")
        ),
        "merge": partial(
            apply_new_deliveries, feeds.as_of(run_date), get_table("merge")
        ),
        "overwrite": partial(refresh_recent, feeds, get_table("overwrite"), run_date),
        "checkpoint": partial(
            append_new_days, feeds, get_table("checkpoint"), run_date
        ),
    }
    log_dir = f"{benchmark_dir}/event_log"
    with recording(spark, log_dir):
        for name, run_strategy in strategies.items():
            with described_as(spark, name):
                run_strategy()

    strategy = substring_index("query", ":", 1)
    jobs = read_job_history(spark, log_dir).filter(strategy.isin(*strategies))
    totals = jobs.groupBy(strategy.alias("strategy")).agg(
        *(F.sum(name).alias(name) for name in TASK_METRICS)
    )
    return totals.withColumn("scan_cost_usd", price_usd(col("bytes_read"))).orderBy(
        "bytes_read"
    )
