"""Run the eight post-refresh checks, save the results, and optionally fail on violations."""

from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructType

from eventmart.checks import cost, quality, volume
from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.functions.dates import date_literal
from eventmart.periods import days_before
from eventmart.runtime import empty_dataframe, run_concurrently
from eventmart.sources.logs import JOB_SCHEMA
from eventmart.tables.dated import DateTable

# This check's rows are informational and never fail the suite.
REPORT_ONLY_CHECK = "job_cost"
# Run history table, with one row per run date and check.
SUMMARY = "summary"


class ChecksFailed(Exception):
    """Raised when checks fail in assertion mode, after all results have been saved."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            ", ".join(f"{name}: {count} rows" for name, count in violations.items())
        )
        self.violations = violations


def results_table(spark: SparkSession, results_dir: str, name: str) -> DateTable:
    """Return the results table for a check or the ``summary``, partitioned by run date."""
    return DateTable(spark, f"{results_dir}/{name}", "run_date")


def save_result(
    results_dir: str, run_date: date, name: str, df: DataFrame
) -> DataFrame:
    """Overwrite the run date's partition with a check's results and read them back."""
    table = results_table(df.sparkSession, results_dir, name)
    table.replace(
        df.withColumn("run_date", date_literal(run_date)), [run_date.isoformat()]
    )
    return table.read(run_date, run_date).drop("run_date")


def run_and_save_checks(
    spark: SparkSession,
    results_dir: str,
    run_date: date,
    checks: Mapping[str, DataFrame],
) -> dict[str, int]:
    """Run checks concurrently, save their results, and return the row count for each."""

    def run_check(name: str) -> tuple[str, int]:
        return name, save_result(results_dir, run_date, name, checks[name]).count()

    return dict(run_concurrently(spark, *(partial(run_check, name) for name in checks)))


def require_passed(row_counts: Mapping[str, int]) -> None:
    if failed := {
        name: count for name, count in row_counts.items() if not _passed(name, count)
    }:
        raise ChecksFailed(failed)


def run_checks(
    mart: DateTable,
    sessions: DateTable,
    results_dir: str,
    run_date: date,
    *,
    jobs: DataFrame | None = None,
    now: datetime | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    assertion: bool = False,
    further: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate the tables' recent partitions, save each check's results, and return a summary.

    ``further`` maps additional check names to their violation rows. These checks are handled
    the same way as the eight built-in ones.
    """
    mart.require_finished()
    sessions.require_finished()
    spark = mart.spark
    start_date = days_before(run_date, limits.days_needed)
    events = mart.read(start_date)
    if jobs is None:
        jobs = empty_dataframe(spark, StructType.fromDDL(JOB_SCHEMA))
    checks = {
        REPORT_ONLY_CHECK: cost.job_cost(jobs, now or datetime.now(UTC), limits),
        "row_count": volume.row_count(events, run_date, limits),
        "null_rates": quality.null_rates(events, run_date, limits),
        "event_distribution": volume.event_distribution(events, run_date, limits),
        "duplicates": quality.duplicates(events, run_date, limits),
        "direct_share": quality.direct_share(events, run_date, limits),
        "consent": quality.consent(events, run_date, limits),
        "registration": quality.registration(
            sessions.read(start_date), run_date, limits
        ),
        **(further or {}),
    }
    row_counts = run_and_save_checks(spark, results_dir, run_date, checks)
    rows = [
        struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            lit(count).cast("long").alias("violations"),
            lit(_passed(name, count)).alias("passed"),
        )
        for check_no, (name, count) in enumerate(row_counts.items())
    ]
    summary = save_result(
        results_dir, run_date, SUMMARY, spark.tvf.inline(array(*rows))
    )
    if assertion:
        require_passed(row_counts)
    return summary


def _passed(check_name: str, row_count: int) -> bool:
    return row_count == 0 or check_name == REPORT_ONLY_CHECK
