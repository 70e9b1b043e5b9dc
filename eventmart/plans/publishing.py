"""Write-audit-publish: publish a date partition only after it passes the data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, broadcast, col, when

from eventmart.checks.quality import denial_rate_exceeded, null_rate_exceeded
from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.periods import ALL_DATES, DateWindow
from eventmart.runtime import materialize, run_concurrently
from eventmart.tables.dated import DateTable
from eventmart.tables.partitioned import mark_prepartitioned


def publish_checked(
    staging_table: DateTable,
    published_table: DateTable,
    held_table: DateTable,
    window: DateWindow = ALL_DATES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish or hold each staged partition in the window as a unit; return the check results.

    Held rows include a ``failed_checks`` column. A held partition that now passes is published and
    removed from ``held_table``. A published partition that now fails keeps its last good version.
    """
    staging_table.require_finished()
    dates = staging_table.dates_in(window)
    check_results = materialize(
        staging_table.read_partitions(dates)
        .groupBy("event_date")
        .agg(
            (~null_rate_exceeded(thresholds)).alias("null_rates_ok"),
            (~denial_rate_exceeded(thresholds)).alias("consent_ok"),
        )
    )
    failed_checks = [
        when(~col(f"{check}_ok"), check) for check in ("null_rates", "consent")
    ]
    failures = check_results.filter("NOT (null_rates_ok AND consent_ok)").select(
        "event_date", array_compact(array(*failed_checks)).alias("failed_checks")
    )
    failed_dates = staging_table.partitions_of(failures)
    passed_df = staging_table.read_partitions(set(dates).difference(failed_dates))
    # Safe to broadcast: there is only one row per failed date.
    failed_df = staging_table.read_partitions(failed_dates).join(
        broadcast(failures), "event_date"
    )
    run_concurrently(
        staging_table.spark,
        lambda: published_table.replace(mark_prepartitioned(passed_df)),
        lambda: held_table.replace(mark_prepartitioned(failed_df), dates),
    )
    return check_results
