"""Two-tier refresh: the mart ingests the feeds, and lightweight models read only the mart."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add

from eventmart.models.funnel import conversion_funnel
from eventmart.models.revenue import lifetime_value
from eventmart.models.sessions import session_facts
from eventmart.models.visitors import (
    build_cohort_activity,
    get_first_visits,
    compute_retention,
)
from eventmart.operators.dedup import deduplicate_events
from eventmart.operators.flatten import flatten, unnest
from eventmart.periods import (
    ALL_DATES,
    LOOKBACK_DAYS,
    MODEL_LOOKBACK_DAYS,
    DateWindow,
    days_before,
)
from eventmart.plans.overwrite import overwrite_window, validate_run_order
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import materialize, run_concurrently
from eventmart.schema import MART_LAYOUT
from eventmart.sources.feeds import Feeds
from eventmart.tables.dated import DateTable


def _rows_before(table: DateTable, start: date | None) -> DataFrame | None:
    has_history = start is not None and table.exists()
    return table.read(date.min, days_before(start, 1)) if has_history else None


def _lifetime_value(
    events: DataFrame, warehouse: Warehouse, start: date | None
) -> DataFrame:
    return lifetime_value(unnest(events), _rows_before(warehouse.lifetime_value, start))


def _cohorts(events: DataFrame, warehouse: Warehouse, start: date | None) -> DataFrame:
    """Return cohort retention by activity date, and write new visitors to ``first_seen``."""
    activity = materialize(
        build_cohort_activity(events, _rows_before(warehouse.first_seen, start))
    )
    warehouse.first_seen.replace_window(get_first_visits(activity), start)
    retention = compute_retention(activity, _rows_before(warehouse.cohorts, start))
    return retention.withColumn("event_date", date_add("cohort_date", "days_since"))


# Maps each model's table name to the transform that builds it from mart rows since a start date.
MODELS: dict[str, Callable[[DataFrame, Warehouse, date | None], DataFrame]] = {
    "sessions": lambda events, warehouse, start: session_facts(events),
    "funnel": lambda events, warehouse, start: conversion_funnel(events, stored=True),
    "lifetime_value": _lifetime_value,
    "cohorts": _cohorts,
}
SESSIONS_ONLY = ("sessions",)


def refresh_model(warehouse: Warehouse, model: str, start: date | None) -> None:
    """Rebuild a model from the stored mart for dates from ``start`` onward, or all if ``None``."""
    warehouse.mart.require_finished()
    with warehouse.table(model).loading_from(start) as effective_start:
        _write_model(warehouse, model, effective_start)


def load_history(
    feeds: Feeds, warehouse: Warehouse, models: Sequence[str] = SESSIONS_ONLY
) -> None:
    """Run the initial full load of the mart, then of each model."""
    _refresh_tiers(feeds, warehouse, ALL_DATES, None, models)


def refresh_tiers(
    feeds: Feeds,
    warehouse: Warehouse,
    run_date: date,
    mart_lookback_days: int = LOOKBACK_DAYS,
    model_lookback_days: int = MODEL_LOOKBACK_DAYS,
    models: Sequence[str] = SESSIONS_ONLY,
) -> None:
    """Incrementally refresh the mart, then the models, over their lookback windows.

    Corrections older than ``model_lookback_days`` only reach the mart; use the same lookback for
    both tiers to propagate them. To resume an interrupted run, call this again with the same or a
    later date: pending work is tracked in the table metadata.
    """
    window = DateWindow.ending(run_date, mart_lookback_days)
    model_start = DateWindow.ending(run_date, model_lookback_days).start
    _refresh_tiers(feeds.as_of(run_date), warehouse, window, model_start, models)


def with_today(
    mart: DateTable, feeds: Feeds, today: date, start: date = date.min
) -> DataFrame:
    """Union stored events before today with today's live intraday events, tagged by ``origin``."""
    stored = mart.read(start, days_before(today, 1)).selectExpr(
        *MART_LAYOUT, "'stored' AS origin"
    )
    live = deduplicate_events(
        flatten(feeds.intraday(DateWindow(today, today))), MART_LAYOUT
    )
    return stored.unionByName(
        live.selectExpr("*", "'live' AS origin"), allowMissingColumns=True
    )


def _refresh_tiers(
    feeds: Feeds,
    warehouse: Warehouse,
    mart_window: DateWindow,
    model_start: date | None,
    models: Sequence[str],
) -> None:
    mart = warehouse.mart
    validate_run_order(mart, mart_window)
    run_key = f"{mart_window.start} to {mart_window.end} as of {feeds.exported_until}"
    with ExitStack() as stack:
        # Mark the model loads as unfinished before modifying the mart.
        start_dates = {
            model: stack.enter_context(warehouse.table(model).loading_from(model_start))
            for model in models
        }
        if mart.unfinished_from() or mart.notes.get("awaiting_models") != run_key:
            overwrite_window(feeds, mart, mart_window)
            mart.notes.update(awaiting_models=run_key)
        writes = [
            partial(_write_model, warehouse, *item) for item in start_dates.items()
        ]
        run_concurrently(warehouse.spark, *writes)
        mart.notes.update(awaiting_models=None)


def _write_model(warehouse: Warehouse, model: str, start: date | None) -> None:
    table = warehouse.table(model)
    events = warehouse.mart.read(start or date.min)
    table.replace_window(MODELS[model](events, warehouse, start), start)
