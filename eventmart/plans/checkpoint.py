"""Append-only incremental load of the daily feed, starting after the latest stored date.

This is the cheapest strategy. It does not deduplicate, and it misses rows that arrive after their
date was loaded, so it is only suitable for feeds that are never revised.
"""

from datetime import date, timedelta

from eventmart.operators.flatten import flatten, get_rejected_deliveries
from eventmart.periods import DateWindow, days_before
from eventmart.plans.erased import exclude_erased_visitors
from eventmart.plans.overwrite import quarantine_of
from eventmart.runtime import run_concurrently
from eventmart.schema import CHECKPOINT_LAYOUT
from eventmart.sources.feeds import Feeds
from eventmart.tables.dated import DateTable

TEST_MODE_DAYS = 5


def next_checkpoint(table: DateTable, run_date: date, test_mode: bool = False) -> date:
    """Return the start date of the next append. A partial write does not advance the checkpoint.

    An empty table starts on 1 January, or ``TEST_MODE_DAYS`` before the run date in ``test_mode``.
    """
    if resume_date := table.unfinished_from():
        return resume_date
    if latest_date := table.newest_date():
        return latest_date + timedelta(days=1)
    return (
        days_before(run_date, TEST_MODE_DAYS)
        if test_mode
        else date(run_date.year, 1, 1)
    )


def append_new_days(
    feeds: Feeds, table: DateTable, run_date: date, test_mode: bool = False
) -> None:
    """Append dates from the checkpoint to the run date, leaving completed runs' files unchanged."""
    table.recover()
    was_interrupted = table.unfinished_from() is not None
    with table.loading_from(next_checkpoint(table, run_date, test_mode)) as start:
        window = DateWindow(start, run_date)
        deliveries = exclude_erased_visitors(feeds.as_of(run_date).daily(window), table)
        events = table.in_place_if_grouped(
            flatten(deliveries, window).select(*CHECKPOINT_LAYOUT)
        )
        run_concurrently(
            table.spark,
            # An interrupted append only wrote dates from the checkpoint on, so overwrite those.
            lambda: (
                table.replace_window(events, start)
                if was_interrupted
                else table.append(events)
            ),
            lambda: quarantine_of(table).replace_window(
                get_rejected_deliveries(deliveries, window), start
            ),
        )
