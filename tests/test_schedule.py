from dataclasses import replace
from pathlib import Path

import pytest

from eventmart.audits.exports import schema_drift
from eventmart.checks.suite import SUMMARY, ChecksFailed, results_table
from eventmart.plans import two_tier
from eventmart.plans.actions import (
    select_actions,
    get_due_refreshes,
    run_actions,
    run_schedule,
)
from eventmart.plans.monitoring import detect_new_drift, param_history
from eventmart.plans.rehearsal import settings_for_date
from eventmart.sources.logs import JOB_SCHEMA
from tests.compare import assert_same_rows
from tests.rows import (
    TODAY,
    data_files,
    day,
    make_delivery,
    datetime_at,
    param,
    values,
    write_feeds,
)


def purchase(offset: int, amount: float, late_days: int = 0) -> dict:
    order = {"purchase_revenue": amount}
    return make_delivery(
        offset, late_days=late_days, event_name="purchase", ecommerce=order
    )


def test_default_actions_include_all_configured_models():
    assert set(two_tier.MODELS) < set(select_actions(models=two_tier.MODELS))


def test_monthly_refresh_propagates_backdated_purchase_to_models(
    spark, tmp_path, tables
):
    daily = [
        make_delivery(-70, "old"),
        purchase(-20, 5.0, late_days=20),
        purchase(-5, 2.0),
    ]
    feeds = write_feeds(spark, tmp_path, daily)
    models = tuple(two_tier.MODELS)
    two_tier.load_history(feeds.as_of(day(-1)), tables, models)

    def list_oldest_partition_files() -> set[Path]:
        return set(Path(tables.root).glob(f"*/event_date={day(-70)}/*.parquet"))

    def run_refreshes(run_date) -> tuple[list, list]:
        settings = settings_for_date(run_date, feeds.root, tables, models)
        run_actions(spark, settings, get_due_refreshes(settings))
        cohorts = values(tables.cohorts.read(day(-60)), "cohort_date", "days_since")
        return values(tables.lifetime_value.read_all(), "lifetime_revenue"), cohorts

    files_before = list_oldest_partition_files()
    assert run_refreshes(day(1)) == ([2.0], [(day(-5), 0)])
    assert (
        run_refreshes(day(2))
        == run_refreshes(day(2))
        == ([5.0, 7.0], [(day(-20), 0), (day(-20), 15)])
    )
    assert values(tables.first_seen.read_all()) == [
        ("ann", day(-20)),
        ("old", day(-70)),
    ]
    assert list_oldest_partition_files() == files_before


def test_each_run_logs_ten_checks_and_each_overrun_once(spark, tmp_path, tables):
    feeds = write_feeds(
        spark, tmp_path, [make_delivery(offset) for offset in range(-6, 1)]
    )
    jobs = [
        (f"{table}{offset}", datetime_at(day(offset)), "QUERY", "", billed, table)
        for table, overrun_offset in {"a": -4, "b": -3, "c": 0, "d": 1}.items()
        for offset, billed in ((-5, 1), (overrun_offset, 11))
    ]
    spark.createDataFrame(jobs, JOB_SCHEMA).write.parquet(
        f"{tmp_path}/warehouse_jobs.parquet"
    )
    summary_table = results_table(spark, tables.check_results, SUMMARY)
    two_tier.load_history(feeds.as_of(day(-4)), tables)

    first_settings = settings_for_date(day(-2), feeds.root, tables)
    run_schedule(spark, first_settings)
    with pytest.raises(ChecksFailed) as exc_info:
        run_schedule(spark, replace(first_settings, assertion=True))
    assert exc_info.value.violations == {"cost_overrun": 1}
    files_before = data_files(summary_table)
    second_settings = settings_for_date(TODAY, feeds.root, tables)
    run_schedule(spark, second_settings)
    with pytest.raises(ChecksFailed):
        run_actions(spark, replace(second_settings, assertion=True), ["overrun"])

    assert files_before < data_files(summary_table)
    assert summary_table.read_all().count() == 20
    overruns_df = results_table(spark, tables.check_results, "cost_overrun").read_all()
    assert values(overruns_df, "run_date", "job_id") == [
        (day(-2), "b-3"),
        (TODAY, "c0"),
    ]


def test_incremental_schema_drift_matches_full_recompute(spark, tmp_path, tables):
    def make_delivery_with_param(key: str, offset: int, late_days: int = 0) -> dict:
        return make_delivery(
            offset, late_days=late_days, event_params=[param(key, "text")]
        )

    daily = [
        make_delivery_with_param("gone", -9),
        make_delivery_with_param("gone", -2),
        make_delivery_with_param("backdated", -8, late_days=7),
        make_delivery_with_param("backdated", 0),
        make_delivery_with_param("new", 0),
        make_delivery_with_param("new", -3, late_days=4),
    ]
    feeds = write_feeds(spark, tmp_path, daily)
    detect_new_drift(feeds.until(datetime_at(day(-2), hours=6)), tables, day(-2))
    files_before = data_files(param_history(tables), day(-9))
    for run_date in (TODAY, day(-2), TODAY):
        expected_df = schema_drift(feeds.as_of(run_date).both(), run_date)
        assert_same_rows(detect_new_drift(feeds, tables, run_date), expected_df)
    assert values(expected_df, "param_key", "entries_before") == [
        ("gone", 2),
        ("new", 0),
    ]
    assert files_before and files_before < data_files(param_history(tables))
