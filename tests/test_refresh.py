from datetime import date

import pytest

from eventmart.checks.suite import run_checks
from eventmart.models import queries
from eventmart.operators.flatten import unnest
from eventmart.plans import checkpoint, merging, overwrite, two_tier
from eventmart.plans.publishing import publish_checked
from eventmart.schema import MART_LAYOUT
from eventmart.sources.logs import RUN_SCHEMA
from eventmart.tables.dated import DateTable, UnfinishedLoad
from tests.compare import assert_same_rows
from tests.rows import (
    TODAY,
    data_files,
    day,
    make_delivery,
    micros_at,
    datetime_at,
    param,
    values,
    write_feeds,
)


def visitors(table: DateTable) -> list:
    return values(table.read_all(), "user_pseudo_id")


def test_deduplication_prefers_daily_feed_and_treats_null_keys_as_equal(
    spark, tmp_path, tables
):
    daily = [
        make_delivery(-1, user_id="final"),
        make_delivery(-1, None),
        make_delivery(-1, None),
    ]
    intraday = [
        make_delivery(-1, late_days=1, user_id="provisional"),
        make_delivery(-1, user_id="retry", event_bundle_sequence_id=2),
    ]
    overwrite.refresh_recent(
        write_feeds(spark, tmp_path, daily, intraday), tables.mart, TODAY
    )
    assert values(tables.mart.read_all(), "user_id") == [None, "final", "retry"]


def test_refresh_preserves_older_files_and_quarantines_invalid_or_out_of_window_dates(
    spark, tmp_path, tables
):
    rows = [
        make_delivery(-4, "old"),
        make_delivery(-3, "revised", late_days=3),
        make_delivery(-1, "stray", event_date=f"{day(-4):%Y%m%d}"),
        make_delivery(-1, "undated", event_date="soon"),
    ]
    feeds = write_feeds(spark, tmp_path, rows)
    overwrite.rebuild(feeds.as_of(day(-2)), tables.mart)
    files_before = data_files(tables.mart)
    for _ in range(2):
        overwrite.refresh_recent(feeds, tables.mart, TODAY)
    assert visitors(tables.mart) == ["old", "revised"]
    assert data_files(tables.mart, day(-4)) == files_before
    assert values(
        overwrite.quarantine_of(tables.mart).read_all(), "user_pseudo_id", "reason"
    ) == [
        ("stray", "outside_window"),
        ("undated", "invalid_date"),
    ]


def test_daily_refreshes_match_rebuild_when_lateness_is_within_lookback(
    spark, tmp_path, tables
):
    daily = [
        make_delivery(
            offset, f"v{late_days % 2}", late_days, user_id=f"version {late_days}"
        )
        for offset in range(-3, 1)
        for late_days in range(4)
    ]
    feeds = write_feeds(
        spark, tmp_path, daily, [make_delivery(offset, "v1") for offset in (-1, 0)]
    )
    for offset in range(-3, 1):
        overwrite.refresh_recent(feeds, tables.mart, day(offset))
    overwrite.rebuild(feeds.as_of(TODAY), tables.published)
    assert_same_rows(tables.mart.read_all(), tables.published.read_all())


def test_out_of_order_run_is_rejected_before_deleting_later_partitions(
    spark, tmp_path, tables
):
    feeds = write_feeds(spark, tmp_path, [make_delivery(0)])
    overwrite.refresh_recent(feeds, tables.mart, TODAY)
    with pytest.raises(overwrite.OutOfOrderRun):
        overwrite.refresh_recent(feeds, tables.mart, day(-9))
    assert visitors(tables.mart) == ["ann"]
    assert tables.mart.unfinished_from() is None


def test_rebuild_replaces_all_existing_data(spark, tmp_path, tables):
    overwrite.rebuild(
        write_feeds(spark, tmp_path / "a", [make_delivery(-90, "gone")]), tables.mart
    )
    overwrite.rebuild(
        write_feeds(spark, tmp_path / "b", [make_delivery(0, "kept")]), tables.mart
    )
    assert visitors(tables.mart) == ["kept"]


def test_backfill_loads_late_rows_missed_by_daily_refresh(spark, tmp_path, tables):
    entries = [param("import_origin", "crm"), param("import_origin", "till")]
    rows = [
        make_delivery(-20, "backdated", 20, event_params=entries),
        make_delivery(-40, "last month", 40),
    ]
    feeds = write_feeds(spark, tmp_path, rows)
    overwrite.refresh_recent(feeds, tables.mart, TODAY)
    assert visitors(tables.mart) == []
    overwrite.backfill(feeds, tables.backfill, TODAY, start=TODAY.replace(day=1))
    origins = values(tables.backfill.read_all(), "event_params.value.string_value")
    assert origins == [["crm", "till"]]
    overwrite.backfill(feeds, tables.backfill, TODAY)
    assert visitors(tables.backfill) == ["backdated", "last month"]


@pytest.mark.parametrize(
    ("status", "loaded"), [("SUCCEEDED", ["edge"]), ("FAILED", ["before", "edge"])]
)
def test_catch_up_looks_back_from_last_successful_run(
    spark, tmp_path, tables, status, loaded
):
    feeds = write_feeds(
        spark, tmp_path, [make_delivery(-14, "before"), make_delivery(-13, "edge")]
    )
    run_log = [
        (1, datetime_at(day(-10), 9), "rolling", 3, status),
        (2, datetime_at(day(-1)), "rolling", 3, None),
    ]
    overwrite.catch_up(
        feeds, tables.mart, spark.createDataFrame(run_log, RUN_SCHEMA), TODAY
    )
    assert visitors(tables.mart) == loaded


def test_append_loads_from_year_start_keeps_duplicates_and_misses_late_rows(
    spark, tmp_path, tables
):
    rows = [
        make_delivery(-30, "last year"),
        *[make_delivery(-9, "twice")] * 2,
        make_delivery(-9, "late", 8),
    ]
    feeds = write_feeds(
        spark,
        tmp_path,
        [*rows, make_delivery(-1, "new")],
        [make_delivery(0, "intraday")],
    )
    assert checkpoint.next_checkpoint(tables.checkpoint, TODAY) == date(2024, 1, 1)
    checkpoint.append_new_days(feeds, tables.checkpoint, day(-5))
    files_before = data_files(tables.checkpoint)
    for _ in range(2):
        checkpoint.append_new_days(feeds, tables.checkpoint, TODAY)
    assert visitors(tables.checkpoint) == ["new", "twice", "twice"]
    assert files_before < data_files(tables.checkpoint)


def test_test_mode_loads_five_days(spark, tmp_path, tables):
    feeds = write_feeds(
        spark, tmp_path, [make_delivery(-6, "out"), make_delivery(-5, "in")]
    )
    checkpoint.append_new_days(feeds, tables.checkpoint, TODAY, test_mode=True)
    assert visitors(tables.checkpoint) == ["in"]


def test_partial_append_does_not_advance_checkpoint(
    spark, tmp_path, tables, monkeypatch
):
    rows = [
        make_delivery(-9, "done"),
        make_delivery(-2, "a"),
        make_delivery(-1, "b"),
        make_delivery(-1, "c"),
    ]
    feeds = write_feeds(spark, tmp_path, rows)
    table = tables.checkpoint
    checkpoint.append_new_days(feeds, table, day(-5))
    committed_files = data_files(table)
    original_append = DateTable.append

    def fail_after_partial_append(target, batch_df):
        original_append(target, batch_df.filter("user_pseudo_id = 'b'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DateTable, "append", fail_after_partial_append)
        checkpoint.append_new_days(feeds, table, TODAY)
    assert checkpoint.next_checkpoint(table, TODAY) == day(-8)
    checkpoint.append_new_days(feeds, table, TODAY)
    assert visitors(table) == ["a", "b", "c", "done"]
    assert committed_files < data_files(table)


def inject_write_failure(patch, failing_table: DateTable) -> None:
    original_replace = DateTable.replace_window

    def replace_window(table, rows, start):
        original_replace(
            table, rows.limit(0) if table == failing_table else rows, start
        )
        if table == failing_table:
            raise InterruptedError

    patch.setattr(DateTable, "replace_window", replace_window)


def test_later_run_reloads_windows_of_interrupted_run(
    spark, tmp_path, tables, monkeypatch
):
    feeds = write_feeds(
        spark, tmp_path, [make_delivery(-10, "then"), make_delivery(0, "now")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, tables.mart)
        two_tier.refresh_tiers(feeds, tables, day(-10))
    with pytest.raises(RuntimeError, match="has not finished"):
        two_tier.refresh_model(tables, "sessions", None)
    assert not tables.sessions.exists()
    two_tier.refresh_tiers(feeds, tables, TODAY)
    assert visitors(tables.mart) == visitors(tables.sessions) == ["now", "then"]


def test_retry_skips_completed_mart_refresh(spark, tmp_path, tables, monkeypatch):
    feeds = write_feeds(spark, tmp_path, [make_delivery(0)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, tables.sessions)
        two_tier.refresh_tiers(feeds, tables, TODAY)
    mart_files = data_files(tables.mart)
    two_tier.refresh_tiers(feeds, tables, TODAY)
    assert visitors(tables.sessions) == ["ann"]
    assert data_files(tables.mart) == mart_files
    two_tier.refresh_tiers(feeds, tables, TODAY)
    assert data_files(tables.mart) != mart_files


def test_incremental_refresh_continues_running_totals_and_preserves_older_partitions(
    spark, tmp_path, tables
):
    def make_purchase(offset, amount, late_days=0):
        order = {"purchase_revenue": amount}
        return make_delivery(
            offset, late_days=late_days, event_name="purchase", ecommerce=order
        )

    purchases = [
        make_purchase(-9, 1.0),
        make_purchase(-3, 20.0, late_days=3),
        make_purchase(0, 4.0),
    ]
    feeds = write_feeds(spark, tmp_path, purchases)
    two_tier.load_history(feeds.as_of(day(-2)), tables, ["lifetime_value"])
    files_before = data_files(tables.lifetime_value)
    two_tier.refresh_tiers(feeds, tables, TODAY, models=["lifetime_value"])
    assert values(tables.lifetime_value.read_all(), "lifetime_revenue") == [1.0, 5.0]
    two_tier.refresh_model(tables, "lifetime_value", day(-3))
    assert values(tables.lifetime_value.read_all(), "lifetime_revenue") == [
        1.0,
        21.0,
        25.0,
    ]
    assert files_before < data_files(tables.lifetime_value)


def test_merge_moves_event_to_corrected_date_partition(spark, tmp_path, tables):
    provisional = make_delivery(-1, event_timestamp=micros_at(day(-2), 12))
    daily = [make_delivery(-9, "other"), make_delivery(-2, late_days=2)]
    feeds = write_feeds(spark, tmp_path, daily, [provisional])
    first_batch, second_batch = feeds.split(day(-1))
    merging.merge_batch(first_batch, tables.mart, 0)
    unaffected_files = data_files(tables.mart, day(-9))
    assert merging.merge_batch(second_batch, tables.mart, 1) == [
        str(day(-2)),
        str(day(-1)),
    ]
    assert merging.merge_batch(second_batch, tables.mart, 1) == []
    assert values(tables.mart.read_all(), "event_date", "batch_no") == [
        (day(-9), 0),
        (day(-2), 1),
    ]
    assert data_files(tables.mart, day(-9)) == unaffected_files


def test_deliveries_are_marked_applied_only_after_successful_write(
    spark, tmp_path, tables, monkeypatch
):
    old_rows = [make_delivery(-50, "resent"), make_delivery(-40, "corrected")]
    new_rows = [
        make_delivery(-50, "resent", 50),
        make_delivery(-40, "corrected", 40, user_id="member"),
    ]
    feeds = write_feeds(
        spark,
        tmp_path,
        old_rows + new_rows + [make_delivery(0, "undated", event_date=None)],
    )
    merging.apply_new_deliveries(feeds.as_of(day(-1)), tables.mart)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DateTable, "rewrite", lambda *_: 1 / 0)
        merging.apply_new_deliveries(feeds, tables.mart)
    assert merging.apply_new_deliveries(feeds, tables.mart) == [str(day(-40))]
    assert merging.apply_new_deliveries(feeds, tables.mart) == []
    assert visitors(merging.batch_quarantine_of(tables.mart)) == ["undated"]
    overwrite.rebuild(feeds, tables.published)
    assert_same_rows(
        tables.mart.read_all().select(*MART_LAYOUT), tables.published.read_all()
    )


def test_intraday_overlay_adds_current_day_without_writing(spark, tmp_path, tables):
    daily = [make_delivery(-1), make_delivery(0, "final")]
    feeds = write_feeds(spark, tmp_path, daily, [make_delivery(0, "live")])
    overwrite.rebuild(feeds, tables.mart)
    files_before = data_files(tables.mart)
    overlay_df = unnest(two_tier.with_today(tables.mart, feeds, TODAY))
    assert values(overlay_df, "user_pseudo_id", "origin") == [
        ("ann", "stored"),
        ("live", "live"),
    ]
    assert data_files(tables.mart) == files_before


def test_held_partition_is_published_once_checks_pass(spark, tmp_path, tables):
    denied_consent = {"analytics_storage": "Denied"}
    rows = [
        make_delivery(-2, "fine"),
        make_delivery(-1, privacy_info=denied_consent),
        make_delivery(-1, late_days=1),
    ]
    feeds = write_feeds(spark, tmp_path, rows)
    overwrite.rebuild(feeds.as_of(day(-1)), tables.mart)
    publish_checked(tables.mart, tables.published, tables.held)
    assert visitors(tables.published) == ["fine"]
    assert values(tables.held.read_all(), "failed_checks") == [["consent"]]
    overwrite.refresh_recent(feeds, tables.mart, TODAY)
    publish_checked(tables.mart, tables.published, tables.held)
    assert (visitors(tables.published), visitors(tables.held)) == (["ann", "fine"], [])


@pytest.mark.parametrize("dated", [True, False])
def test_out_of_order_run_after_history_load_leaves_both_tiers_unchanged(
    spark, tmp_path, tables, dated
):
    feeds = write_feeds(spark, tmp_path, [make_delivery(-20), make_delivery(0)])
    two_tier.load_history(feeds.as_of(TODAY) if dated else feeds, tables)
    files_before = data_files(tables.mart), data_files(tables.sessions)
    with pytest.raises(overwrite.OutOfOrderRun):
        two_tier.refresh_tiers(feeds, tables, day(-20))
    assert (data_files(tables.mart), data_files(tables.sessions)) == files_before
    assert tables.mart.unfinished_from() is tables.sessions.unfinished_from() is None


def test_reading_partially_overwritten_window_raises(
    spark, tmp_path, tables, monkeypatch
):
    old_feeds = write_feeds(
        spark, tmp_path / "a", [make_delivery(offset, "old") for offset in (-9, -2, -1)]
    )
    new_feeds = write_feeds(spark, tmp_path / "b", [make_delivery(-2, "new")])
    two_tier.load_history(old_feeds, tables)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DateTable, "_overwrite_with_no_rows", lambda *_: 1 / 0)
        two_tier.refresh_tiers(new_feeds, tables, TODAY)
    for read in (
        lambda: tables.mart.read(day(-2)),
        lambda: two_tier.with_today(tables.mart, new_feeds, TODAY),
        lambda: run_checks(tables.mart, tables.sessions, tables.check_results, TODAY),
    ):
        with pytest.raises(UnfinishedLoad):
            read()
    assert values(tables.mart.read(day(-9), day(-4)), "user_pseudo_id") == ["old"]
    two_tier.refresh_tiers(new_feeds, tables, TODAY)
    assert visitors(tables.mart) == ["new", "old"]


def test_cohorts_refresh_incrementally_and_models_read_stored_mart(
    spark, tmp_path, tables
):
    feeds = write_feeds(
        spark, tmp_path, [make_delivery(-9), make_delivery(0), make_delivery(0, "new")]
    )
    two_tier.load_history(feeds.as_of(day(-1)), tables, ["cohorts"])
    files_before = data_files(tables.cohorts)
    two_tier.refresh_tiers(feeds, tables, TODAY, models=["cohorts"])
    feed_cohorts_df = queries.cohort_retention(spark, feeds.root)
    mart_cohorts_df = queries.cohort_retention(spark, tables.root)
    assert_same_rows(tables.cohorts.read_all().drop("event_date"), feed_cohorts_df)
    assert_same_rows(mart_cohorts_df, feed_cohorts_df)
    assert files_before < data_files(tables.cohorts)
    assert all(tables.mart.path in file for file in mart_cohorts_df.inputFiles())
