import inspect
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from eventmart.checks.suite import results_table
from eventmart.cli import main, discover_queries
from eventmart.plans.actions import select_actions, run_actions
from eventmart.plans.reports import stored_reports
from eventmart.plans.settings import Settings
from eventmart.runtime import get_shared_dir
from eventmart.sources.logs import RUN_SCHEMA
from eventmart.statements import load_statement
from tests.compare import assert_matches_sql
from tests.rows import (
    TODAY,
    data_files,
    day,
    make_delivery,
    datetime_at,
    values,
    write_deliveries,
)


@pytest.fixture
def settings_file(tmp_path, tables) -> str:
    denied = {"analytics_storage": "Denied"}
    write_deliveries(
        tmp_path / "in/events_20240129/a.parquet",
        [make_delivery(-1, privacy_info=denied)],
    )
    write_deliveries(
        tmp_path / "in/events_20231101/a.parquet", [make_delivery(-90, "old")]
    )
    path = tmp_path / "settings.toml"
    path.write_text(
        f'source = "{tmp_path}/in"\nsource_layout = "shards"\ntarget = "{tables.root}"'
    )
    return str(path)


def test_example_settings_match_defaults():
    now = datetime.fromisoformat("2024-02-01T01:00+09:00")
    example = Settings.load(
        Path(__file__).parents[1] / "settings.example.toml", now=now
    )
    assert example == Settings(
        example.source, example.target, "shards", now=now.astimezone(UTC)
    )
    assert (example.lookback_days, example.backfill_lookback_days) == (3, 60)
    assert example.run_date == date(2024, 1, 31)


def test_actions_are_in_dependency_order_for_any_selector():
    assert select_actions(["validate"], ["two-tier"]) == [
        "mart",
        "sessions",
        "validate",
    ]
    assert select_actions(tags=["monthly"]) == ["backfill"]
    assert select_actions(["funnel"]) == select_actions(
        [], ["business-model"], models=["funnel"]
    )


@pytest.mark.parametrize("choice", [{"names": ["mart", "marts"]}, {"tags": ["hourly"]}])
def test_unknown_action_is_rejected_before_any_write(spark, settings_file, choice):
    settings = Settings.load(settings_file)
    with pytest.raises(ValueError, match="unknown"):
        run_actions(spark, settings, **choice)
    assert not Path(settings.target).exists()


def test_selected_action_writes_only_its_own_table(settings_file, tables):
    assert main(["load-history", settings_file]) == 0
    mart_files = data_files(tables.mart)
    session_files = data_files(tables.sessions)
    assert (
        main(["run", settings_file, "--run-date", str(TODAY), "--action", "sessions"])
        == 0
    )
    assert data_files(tables.mart) == mart_files
    assert len(data_files(tables.sessions) - session_files) == 1
    assert not tables.overwrite.exists()


def test_assert_flag_fails_on_violations_after_refresh(settings_file, tables, capsys):
    assert main(["run", settings_file, "--run-date", str(TODAY), "--assert"]) == 3
    assert "consent: 1" in capsys.readouterr().err
    for table in (
        tables.overwrite,
        tables.checkpoint,
        tables.backfill,
        tables.sessions,
    ):
        assert values(table.read_all(), "user_pseudo_id") == ["ann"]


@pytest.mark.parametrize("wrong_folder", ["missing", "warehouse"])
def test_invalid_source_does_not_clear_refresh_window(
    settings_file, tables, wrong_folder
):
    command = ["run", settings_file, "--run-date", str(TODAY), "--action", "mart"]
    assert main(command) == 0
    files_before = data_files(tables.mart)
    settings_path = Path(settings_file)
    settings_path.write_text(
        settings_path.read_text().replace('/in"', f'/{wrong_folder}"')
    )
    assert main(command) == 2
    assert data_files(tables.mart) == files_before


def test_maintenance_commands_share_one_warehouse(
    spark, settings_file, tables, tmp_path
):
    last_run = [(1, datetime_at(day(-89)), "rolling", 3, "SUCCEEDED")]
    spark.createDataFrame(last_run, RUN_SCHEMA).write.parquet(
        f"{tmp_path}/refresh_runs.parquet"
    )
    for command, *args in (
        ["catch-up", str(tmp_path)],
        ["merge"],
        ["compact", "merged"],
    ):
        assert main([command, settings_file, *args, "--run-date", str(TODAY)]) == 0
    assert main(["publish", settings_file, "--since", str(day(-90))]) == 0

    def read_visitors(table):
        return values(table.read_all(), "user_pseudo_id")

    assert (
        read_visitors(tables.sessions) == read_visitors(tables.merged) == ["ann", "old"]
    )
    assert (read_visitors(tables.published), read_visitors(tables.held)) == (
        ["old"],
        ["ann"],
    )


def test_cli_processes_stream_backlog(spark, tmp_path, capsys):
    write_deliveries(
        tmp_path / "landing/daily/a.parquet", [make_delivery(-9, late_days=5)]
    )
    assert (
        main(["stream", "late-router", f"{tmp_path}/landing", f"{tmp_path}/job"]) == 0
    )
    assert str(day(-9)) in capsys.readouterr().out


def test_cli_saves_query_output(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "daily_revenue", awkward_dir, "--output", f"{tmp_path}/out"])
        == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(saved_df, awkward_dir, load_statement("models", "daily_revenue"))


def test_misspelled_setting_is_a_usage_error(settings_file, capsys):
    with open(settings_file, "a") as file:
        file.write("\nlookback_dys = 5")
    with pytest.raises(SystemExit) as exc_info:
        main(["run", settings_file])
    assert exc_info.value.code == 2
    assert "lookback_dys" in capsys.readouterr().err


def test_discovered_queries_require_only_session_and_data_dir():
    for query in discover_queries().values():
        inspect.signature(query).bind("session", "folder")
        assert inspect.getdoc(query)


def test_shared_dir_does_not_fall_back_to_local_temp_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_schedule_and_builds_reports(settings_file, tables, capsys):
    assert main(["build", settings_file]) == 2
    assert main(["schedule", settings_file, "--run-date", str(TODAY), "--assert"]) == 3
    assert "schema_drift: 1" in capsys.readouterr().err
    assert main(["build", settings_file, "--report", "active_visitors"]) == 0
    assert stored_reports(tables) == ["active_visitors"]


def test_single_action_backfills_mart_and_downstream_models(
    settings_file, tables, tmp_path
):
    write_deliveries(
        tmp_path / "in/events_20240110/a.parquet", [make_delivery(-20, "backdated", 20)]
    )
    command = ["run", settings_file, "--run-date", str(TODAY), "--tag", "two-tier"]
    assert main([*command, "--action", "backfill_tiers"]) == 0
    assert values(tables.sessions.read_all(), "user_pseudo_id") == ["ann", "backdated"]


def test_schema_drift_and_cost_overruns_are_saved_only_when_selected(
    spark, sample_dir, tables
):
    assert not {"drift", "overrun", "backfill_tiers"}.intersection(select_actions())
    data_dir = sample_dir("sf0.01")
    settings = Settings(data_dir, tables.root, job_history=data_dir, run_date=TODAY)
    run_actions(spark, settings, ["drift", "overrun"])
    overruns = f"FROM ({load_statement('checks', 'check_cost_overrun')})"
    expected = {
        "schema_drift": load_statement("audits", "schema_drift"),
        "cost_overrun": f"{overruns} WHERE epoch(creation_time) >= {datetime_at(TODAY).timestamp()}",
    }
    for name, sql in expected.items():
        saved_df = (
            results_table(spark, tables.check_results, name).read_all().drop("run_date")
        )
        assert_matches_sql(saved_df, data_dir, sql)
