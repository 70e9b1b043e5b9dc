import re

import pytest

from eventmart.operators.flatten import unnest
from eventmart.plans import overwrite, reports
from eventmart.plans.queries import mart_models_build
from eventmart.plans.rehearsal import MART_RUNS, replay_two_tier_runs
from eventmart.statements import load_statement
from tests.compare import assert_matches_sql, run_sql
from tests.rows import TODAY, data_files, day, make_delivery, values, write_feeds


def statement_for_mart(mart_folder, model: str) -> str:
    """Return the model's SQL with its ``mart`` CTE reading flattened rows from ``mart_folder``."""
    mart_cte = f"\nmart AS (FROM '{mart_folder}/*.parquet'),"
    sql, num_replacements = re.subn(
        r"(?s)\nmart AS \(.*?\n\),", mart_cte, load_statement("models", model)
    )
    assert num_replacements == 1
    return sql


def test_reports_and_control_totals_match_sql_over_stored_mart(
    spark, sample_dir, tmp_path
):
    folder = sample_dir("sf0.001")
    _, tables = replay_two_tier_runs(spark, folder, MART_RUNS, models=())
    unnest(tables.mart.read_all()).write.parquet(f"{tmp_path}/flat")
    mart_files = data_files(tables.mart)
    reports.build_reports(tables)
    assert data_files(tables.mart) == mart_files

    expected_totals = []
    for name in reports.STANDARD_REPORTS:
        sql = statement_for_mart(tmp_path / "flat", name)
        assert_matches_sql(reports.read_report(tables, name), folder, sql)
        rows = run_sql(folder, sql)
        count_columns = {
            field.name for field in rows.schema if field.type == "int64"
        } - {"ga_session_id"}
        expected_totals += [
            (name, column, len(rows), sum(rows[column].to_pylist()))
            for column in count_columns
        ]
    assert len(expected_totals) == 23
    assert values(mart_models_build(spark, folder)) == sorted(expected_totals)


def test_build_overwrites_report_and_counts_event_under_each_date(
    spark, tmp_path, tables
):
    order = {"event_name": "purchase", "event_timestamp": 1}
    feeds = write_feeds(
        spark, tmp_path, [make_delivery(-9, **order), make_delivery(0, **order)]
    )

    def build_order_totals() -> list:
        reports.build_reports(tables, ["daily_revenue"])
        totals_df = reports.control_totals(tables, "daily_revenue")
        return values(totals_df.filter("column_name = 'orders'"), "row_count", "total")

    overwrite.rebuild(feeds.as_of(day(-9)), tables.mart)
    assert build_order_totals() == [(1, 1)]
    overwrite.refresh_recent(feeds, tables.mart, TODAY)
    assert build_order_totals() == build_order_totals() == [(2, 2)]
    overwrite.rebuild(feeds.as_of(day(-20)), tables.mart)
    assert build_order_totals() == [(0, 0)]


def test_all_reports_build_from_empty_mart_without_feeds(spark, tmp_path, tables):
    overwrite.rebuild(write_feeds(spark, tmp_path), tables.mart)
    reports.build_reports(tables, reports.REPORTS)
    assert reports.stored_reports(tables) == list(reports.REPORTS)
    assert all(reports.read_report(tables, name).isEmpty() for name in reports.REPORTS)


def test_unknown_report_or_missing_mart_raises(tables):
    with pytest.raises(ValueError, match="unknown"):
        reports.build_reports(tables, ["daily_revenues"])
    with pytest.raises(FileNotFoundError):
        reports.build_reports(tables)
