"""The command line: scheduled refreshes, maintenance, streaming jobs and ready-made queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from eventmart.checks.suite import ChecksFailed
from eventmart.models.consent import withdrawn_visitors
from eventmart.periods import DateWindow, days_before
from eventmart.plans.actions import ACTION_TAGS, TAGS, run_actions, run_schedule
from eventmart.plans.erasure import erase_visitors
from eventmart.plans.merging import apply_new_deliveries
from eventmart.plans.overwrite import OutOfOrderRun, catch_up
from eventmart.plans.publishing import publish_checked
from eventmart.plans.reports import REPORTS, STANDARD_REPORTS, build_reports
from eventmart.plans.settings import Settings
from eventmart.plans.two_tier import load_history, refresh_model
from eventmart.plans.warehouse import TABLE_CLUSTERING, Warehouse
from eventmart.runtime import build_session
from eventmart.sources.logs import read_runs
from eventmart.streaming import events, monitors, sessions
from eventmart.streaming.landing import Landing
from eventmart.tables import files
from eventmart.tables.compaction import compact
from eventmart.tables.dated import UnfinishedLoad

QUERY_PACKAGES = (
    "sources",
    "operators",
    "tables",
    "plans",
    "models",
    "checks",
    "audits",
    "streaming",
    "learning",
)

STREAM_JOBS = {
    "today-table": events.TodayTable,
    "live-mart": events.LiveMart,
    "json-files": events.JsonFileIngest,
    "hourly-counts": monitors.HourlyCounts,
    "quality-alerts": monitors.QualityAlerts,
    "feed-confirmation": monitors.FeedConfirmation,
    "late-router": monitors.LateRouter,
    "live-sessions": sessions.LiveSessions,
    "visit-windows": sessions.VisitWindows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exits with 2 for bad arguments or paths and with 3 for failed checks."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "settings" in options:
        cli_values = {
            name: getattr(options, name, None) for name in ("run_date", "assertion")
        }
        overrides = {name: value for name, value in cli_values.items() if value}
        try:
            options.settings = Settings.load(options.settings, **overrides)
        except (OSError, TypeError, ValueError) as exc:
            parser.error(f"cannot use the settings in {options.settings}: {exc}")
    try:
        options.command(options)
    except (FileNotFoundError, OutOfOrderRun, UnfinishedLoad) as exc:
        print(f"eventmart: {exc}", file=sys.stderr)
        return 2
    except ChecksFailed as exc:
        print(f"eventmart: checks failed: {exc}", file=sys.stderr)
        return 3
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"eventmart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(options: argparse.Namespace) -> None:
    summary = run_actions(
        build_session(), options.settings, options.action, options.tag
    )
    if summary is not None:
        summary.orderBy("check_no").show(truncate=False)


def _schedule(options: argparse.Namespace) -> None:
    run_schedule(build_session(), options.settings).orderBy("check_no").show(
        truncate=False
    )


def _build(options: argparse.Namespace) -> None:
    report_names = options.report or list(STANDARD_REPORTS)
    build_reports(Warehouse(build_session(), options.settings.target), report_names)
    print(f"built {', '.join(report_names)}")


def _erase(options: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, options.settings.target)
    for path in filter(None, (warehouse.root, options.visitors)):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"there is nothing at {path}")
    if options.withdrawn:
        visitors = withdrawn_visitors(warehouse.mart.read_all())
    else:
        visitors = spark.read.parquet(options.visitors)
    for name, counts in erase_visitors(warehouse, visitors).items():
        print(f"{name}: erased {sum(counts.values())} rows in {len(counts)} partitions")


def _load_history(options: argparse.Namespace) -> None:
    spark = build_session()
    settings = options.settings
    feeds = settings.feeds(spark).as_of(settings.run_date)
    load_history(feeds, Warehouse(spark, settings.target), settings.models)


def _catch_up(options: argparse.Namespace) -> None:
    spark = build_session()
    settings = options.settings
    warehouse = Warehouse(spark, settings.target)
    runs = read_runs(spark, options.run_log)
    feeds = settings.feeds(spark)
    window = catch_up(
        feeds, warehouse.mart, runs, settings.run_date, settings.lookback_days
    )
    for model in settings.models:
        refresh_model(warehouse, model, window.start)
    print(f"refreshed from {window.start or 'the beginning'}")


def _merge(options: argparse.Namespace) -> None:
    spark = build_session()
    settings = options.settings
    feeds = settings.feeds(spark).as_of(settings.run_date)
    written_dates = apply_new_deliveries(
        feeds, Warehouse(spark, settings.target).merged
    )
    print(f"wrote {len(written_dates)} dates")


def _publish(options: argparse.Namespace) -> None:
    settings = options.settings
    warehouse = Warehouse(build_session(), settings.target)
    start_date = options.since or days_before(settings.run_date, settings.lookback_days)
    window = DateWindow(start_date, settings.run_date)
    limits = settings.thresholds
    results = publish_checked(
        warehouse.mart, warehouse.published, warehouse.held, window, limits
    )
    results.orderBy("event_date").show(results.count())


def _compact(options: argparse.Namespace) -> None:
    table = Warehouse(build_session(), options.settings.target).table(options.table)
    print(f"compacted {len(compact(table))} dates of {table.path}")


def _stream(options: argparse.Namespace) -> None:
    spark = build_session()
    job = STREAM_JOBS[options.job](spark, options.target)
    stream = getattr(Landing(spark, options.landing), job.reads)()
    if options.every is None:
        job.drain(stream)
        job.result().show()
    else:
        job.start(stream, processingTime=f"{options.every} seconds").awaitTermination()


def _query(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, needs_settings: bool = False
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        if needs_settings:
            subparser.add_argument(
                "settings", help="a TOML file like settings.example.toml"
            )
            subparser.add_argument(
                "--run-date", type=date.fromisoformat, help="default: today"
            )
        return subparser

    run_cmd = add_command(
        "run", _run, "refresh the tables and validate them", needs_settings=True
    )
    run_cmd.add_argument("--action", action="append", default=[], choices=ACTION_TAGS)
    run_cmd.add_argument("--tag", action="append", default=[], choices=TAGS)

    schedule_cmd = add_command(
        "schedule",
        _schedule,
        "refresh or backfill as due, then check",
        needs_settings=True,
    )
    for cmd in (run_cmd, schedule_cmd):
        cmd.add_argument(
            "--assert", dest="assertion", action="store_true", help="fail on violations"
        )

    build_cmd = add_command(
        "build", _build, "build reports from the stored mart", needs_settings=True
    )
    build_cmd.add_argument(
        "--report", action="append", choices=REPORTS, help="default: the standard 7"
    )

    erase_cmd = add_command(
        "erase", _erase, "erase visitors from all tables for good", needs_settings=True
    )
    visitor_args = erase_cmd.add_mutually_exclusive_group(required=True)
    visitor_args.add_argument(
        "--visitors", metavar="PATH", help="a Parquet table with user_pseudo_id"
    )
    visitor_args.add_argument(
        "--withdrawn", action="store_true", help="all who withdrew their consent"
    )

    add_command(
        "load-history",
        _load_history,
        "rebuild the mart and its models",
        needs_settings=True,
    )

    catch_up_cmd = add_command(
        "catch-up", _catch_up, "refresh back to the last success", needs_settings=True
    )
    catch_up_cmd.add_argument(
        "run_log", help="the folder that holds refresh_runs.parquet"
    )

    add_command(
        "merge",
        _merge,
        "merge new deliveries, however old their dates",
        needs_settings=True,
    )

    publish_cmd = add_command(
        "publish", _publish, "publish the mart's dates that pass", needs_settings=True
    )
    publish_cmd.add_argument(
        "--since", type=date.fromisoformat, help="default: the lookback's start"
    )

    compact_cmd = add_command(
        "compact", _compact, "merge a table's small files", needs_settings=True
    )
    compact_cmd.add_argument("table", choices=TABLE_CLUSTERING)

    stream_cmd = add_command(
        "stream", _stream, "run a streaming job on a landing folder"
    )
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument("landing", help="the folder in which export files land")
    stream_cmd.add_argument(
        "target", help="the folder for the job's tables and progress"
    )
    stream_cmd.add_argument(
        "--every", type=int, metavar="SECONDS", help="default: catch up and stop"
    )

    query_cmd = add_command(
        "query", _query, "run a ready-made query on export tables or on a warehouse"
    )
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output", help="a new folder for the result; default: show the first rows"
    )

    add_command("queries", _list_queries, "list the ready-made queries")
    return parser
