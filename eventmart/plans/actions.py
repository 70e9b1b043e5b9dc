"""Entry point for scheduled runs: refresh the selected tables, then validate."""

from collections.abc import Callable, Collection
from datetime import UTC
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventmart.checks.suite import require_passed, run_checks, run_and_save_checks
from eventmart.periods import days_before, end_of_day
from eventmart.plans.checkpoint import append_new_days
from eventmart.plans.monitoring import detect_new_drift, detect_new_overruns
from eventmart.plans.overwrite import backfill, refresh_recent
from eventmart.plans.settings import Settings
from eventmart.plans.two_tier import MODELS, SESSIONS_ONLY, refresh_model, refresh_tiers
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import run_concurrently
from eventmart.schema import OVERWRITE_LAYOUT
from eventmart.sources.event_log import read_job_history
from eventmart.sources.feeds import Feeds
from eventmart.sources.logs import read_jobs
from eventmart.tables import files

# Untagged actions run only when selected by name.
ACTION_TAGS = {
    "overwrite": ("refresh", "daily"),
    "checkpoint": ("refresh", "daily"),
    "mart": ("refresh", "daily", "two-tier"),
    "sessions": ("refresh", "daily", "two-tier", "business-model"),
    "funnel": ("refresh", "daily", "two-tier", "business-model"),
    "lifetime_value": ("refresh", "daily", "two-tier", "business-model"),
    "cohorts": ("refresh", "daily", "two-tier", "business-model"),
    "backfill": ("refresh", "monthly"),
    "backfill_tiers": (),
    "drift": (),
    "overrun": (),
    "validate": ("validation", "daily"),
}
TAGS = sorted(set().union(*ACTION_TAGS.values()))
ALL_CHECKS = ("drift", "overrun", "validate")


def select_actions(
    names: Collection[str] = (),
    tags: Collection[str] = (),
    models: Collection[str] = SESSIONS_ONLY,
) -> list[str]:
    """Return the actions matching ``names`` or ``tags``, or all tagged ones if neither is given.

    Business models not listed in ``models`` run only when selected by name.
    """
    if unknown := set(names).difference(ACTION_TAGS) | set(tags).difference(TAGS):
        raise ValueError(
            f"unknown: {', '.join(sorted(unknown))}. The actions are {', '.join(ACTION_TAGS)}; "
            f"the tags are {', '.join(TAGS)}"
        )
    selected_tags = set(tags if names or tags else TAGS)
    disabled_models = set(MODELS).difference(models)
    return [
        name
        for name, action_tags in ACTION_TAGS.items()
        if name in names
        or (name not in disabled_models and selected_tags.intersection(action_tags))
    ]


def get_due_refreshes(settings: Settings) -> list[str]:
    """Return the mart and model actions due on the run date: monthly backfill or incremental."""
    if settings.run_date.day == settings.backfill_day:
        return ["backfill_tiers"]
    return ["mart", *settings.models]


def run_schedule(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the daily job: the refresh that is due, then every check whose input is configured."""
    checks = [name for name in ALL_CHECKS if name != "overrun" or settings.job_history]
    return run_actions(spark, settings, [*get_due_refreshes(settings), *checks])


def run_actions(
    spark: SparkSession,
    settings: Settings,
    names: Collection[str] = (),
    tags: Collection[str] = (),
) -> DataFrame | None:
    """Run the selected actions and return the check summary if they include ``validate``.

    Independent tables are refreshed concurrently. Schema drift and cost overrun checks, if
    selected, appear in the summary and, like any other check, fail the run when assertions are on.
    """
    selected = select_actions(names, tags, settings.models)
    if "overrun" in selected and not settings.job_history:
        raise FileNotFoundError("the overrun action needs job_history in the settings")
    feeds = settings.feeds(spark)
    tables = Warehouse(spark, settings.target)
    refresh_jobs = _build_refresh_jobs(feeds, tables, settings, selected)
    run_concurrently(
        spark, *(refresh_jobs[name] for name in selected if name in refresh_jobs)
    )

    jobs = (
        _job_history(spark, settings)
        if {"overrun", "validate"}.intersection(selected)
        else None
    )
    extra_checks = {}
    if "drift" in selected:
        extra_checks["schema_drift"] = detect_new_drift(
            feeds, tables, settings.run_date
        )
    if "overrun" in selected:
        extra_checks["cost_overrun"] = detect_new_overruns(
            jobs, tables, settings.run_date, settings.thresholds
        )
    if "validate" not in selected:
        results = run_and_save_checks(
            spark, tables.check_results, settings.run_date, extra_checks
        )
        if settings.assertion:
            require_passed(results)
        return None
    return run_checks(
        tables.mart,
        tables.sessions,
        tables.check_results,
        settings.run_date,
        jobs=jobs,
        now=settings.now,
        limits=settings.thresholds,
        assertion=settings.assertion,
        further=extra_checks,
    )


def _job_history(spark: SparkSession, settings: Settings) -> DataFrame | None:
    """Read job history through today from the jobs table, falling back to Spark event logs."""
    if not (history_dir := settings.job_history):
        return None
    has_table = files.exists(spark, f"{history_dir}/warehouse_jobs.parquet")
    jobs = (read_jobs if has_table else read_job_history)(spark, history_dir)
    today = max(settings.run_date, settings.now.astimezone(UTC).date())
    return jobs.filter(jobs.creation_time <= end_of_day(today))


def _build_refresh_jobs(
    feeds: Feeds, tables: Warehouse, settings: Settings, selected: Collection[str]
) -> dict[str, Callable[[], None]]:
    """Build independent jobs keyed by action. Models run within the mart job if it is selected."""
    run_date = settings.run_date
    lookback = settings.lookback_days
    model_lookback = settings.model_lookback_days
    models = [name for name in selected if name in MODELS]
    jobs = {
        "overwrite": partial(
            refresh_recent,
            feeds,
            tables.overwrite,
            run_date,
            lookback,
            OVERWRITE_LAYOUT,
        ),
        "checkpoint": partial(
            append_new_days,
            feeds,
            tables.checkpoint,
            run_date,
            settings.checkpoint_test_mode,
        ),
        "mart": partial(
            refresh_tiers, feeds, tables, run_date, lookback, model_lookback, models
        ),
        "backfill": partial(
            backfill, feeds, tables.backfill, run_date, settings.backfill_lookback_days
        ),
    }
    if "backfill_tiers" in selected:
        # The backfill supersedes the daily mart job, and tables do not support concurrent writers.
        del jobs["mart"]
        max_lookback = max(lookback, settings.backfill_lookback_days)
        all_models = sorted({*models, *settings.models})
        jobs["backfill_tiers"] = partial(
            refresh_tiers,
            feeds,
            tables,
            run_date,
            max_lookback,
            max_lookback,
            all_models,
        )
    elif "mart" not in selected:
        start = days_before(run_date, model_lookback)
        jobs |= {
            model: partial(refresh_model, tables, model, start) for model in models
        }
    return jobs
