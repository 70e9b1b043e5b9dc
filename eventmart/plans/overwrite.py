"""Refresh an event table by overwriting a window of date partitions from both feeds.

An overwrite is idempotent, never reads the target and needs no merge key. Its cost scales with
the window rather than the full history, which makes it the recommended starting strategy.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from eventmart.operators.dedup import deduplicate_events
from eventmart.operators.flatten import flatten, get_rejected_deliveries
from eventmart.operators.spread import plan_partitions
from eventmart.periods import (
    ALL_DATES,
    BACKFILL_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    DateWindow,
    days_before,
    end_of_day,
    datetime_from_micros,
)
from eventmart.plans.erased import exclude_erased_visitors
from eventmart.runtime import run_concurrently
from eventmart.schema import BACKFILL_LAYOUT, MART_LAYOUT
from eventmart.sources.feeds import Feeds
from eventmart.sources.logs import filter_successful_runs
from eventmart.tables.dated import DateTable


class OutOfOrderRun(ValueError):
    """Raised when a run date is earlier than the table's latest run date."""


def quarantine_of(table: DateTable) -> DateTable:
    """Return the quarantine table of rows rejected by the latest load of each shard."""
    return DateTable(table.spark, table.quarantine_path, "shard_date")


def overwrite_window(
    feeds: Feeds,
    table: DateTable,
    window: DateWindow,
    layout: Sequence[str] = MART_LAYOUT,
) -> None:
    """Overwrite all partitions from the window's start onward with its shards' deduplicated events.

    Rows in those shards with a missing or out-of-window date are quarantined.
    """
    validate_run_order(table, window)
    with table.loading_from(window.start) as start:
        window = DateWindow(start, window.end)
        deliveries = exclude_erased_visitors(feeds.both(window), table)

        def load_events() -> None:
            flat_df = flatten(deliveries, window)
            table.replace_window(
                deduplicate_events(flat_df, layout, spread=plan_partitions(flat_df)),
                start,
            )

        *_, run_date = run_concurrently(
            table.spark,
            load_events,
            lambda: quarantine_of(table).replace_window(
                get_rejected_deliveries(deliveries, window), start
            ),
            lambda: window.end or _get_load_date(feeds, deliveries),
        )
        previous_run_date = run_date and get_latest_run_date(
            table, days_before(run_date, 1)
        )
        table.notes.update(
            latest_run_date=run_date and run_date.isoformat(),
            previous_run_date=previous_run_date and previous_run_date.isoformat(),
        )


def rebuild(
    feeds: Feeds, table: DateTable, layout: Sequence[str] = MART_LAYOUT
) -> None:
    """Load the full history, replacing the table's existing contents."""
    overwrite_window(feeds, table, ALL_DATES, layout)


def refresh_recent(
    feeds: Feeds,
    table: DateTable,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    layout: Sequence[str] = MART_LAYOUT,
) -> None:
    """Run the daily refresh: reload the lookback window, in which exports may still be revised.

    New columns in ``layout`` are added to the schema without rewriting older partitions.
    """
    window = DateWindow.ending(run_date, lookback_days)
    overwrite_window(feeds.as_of(run_date), table, window, layout)


def backfill(
    feeds: Feeds,
    table: DateTable,
    run_date: date,
    lookback_days: int = BACKFILL_LOOKBACK_DAYS,
    *,
    start: date | None = None,
    layout: Sequence[str] = BACKFILL_LAYOUT,
) -> None:
    """Run the monthly backfill: reload far enough back to capture backdated server-side events."""
    window = (
        DateWindow(start, run_date)
        if start
        else DateWindow.ending(run_date, lookback_days)
    )
    overwrite_window(feeds.as_of(run_date), table, window, layout)


def get_last_success_time(runs: DataFrame, run_date: date) -> datetime | None:
    """Return the start time of the latest successful run on or before ``run_date``."""
    successful_runs = filter_successful_runs(runs).filter(
        col("started_at") <= end_of_day(run_date)
    )
    (micros,) = successful_runs.agg(unix_micros(F.max("started_at"))).first()
    return None if micros is None else datetime_from_micros(micros)


def catch_up(
    feeds: Feeds,
    table: DateTable,
    runs: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DateWindow:
    """Refresh all dates that may have changed since the last successful run; return that window."""
    last_success = get_last_success_time(runs, run_date)
    window = DateWindow(
        last_success and days_before(last_success.date(), lookback_days), run_date
    )
    overwrite_window(feeds.as_of(run_date), table, window)
    return window


def get_latest_run_date(table: DateTable, until: date = date.max) -> date | None:
    """Return the table's latest run or load date up to ``until``. Only the last two are tracked."""
    run_dates = filter(
        None, map(table.notes.get, ("latest_run_date", "previous_run_date"))
    )
    return next(
        (day for day in map(date.fromisoformat, run_dates) if day <= until), None
    )


def validate_run_order(table: DateTable, window: DateWindow) -> None:
    """Reject a run dated before the table's latest run.

    A run deletes all partitions after its own date, and later runs would not look back far enough
    to reload them.
    """
    latest_date = get_latest_run_date(table)
    if latest_date and window.end and window.end < latest_date:
        raise OutOfOrderRun(
            f"{table.path} was refreshed on {latest_date}; use a longer lookback to reload {window.end}"
        )


def _get_load_date(feeds: Feeds, deliveries: DataFrame) -> date | None:
    """Return the as-of date of a full load, falling back to its latest shard date."""
    if feeds.exported_until:
        return feeds.exported_until.astimezone(UTC).date()
    return deliveries.agg(F.max("shard_date")).first()[0]
