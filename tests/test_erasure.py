from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventmart.checks.suite import save_result
from eventmart.cli import main
from eventmart.models.consent import withdrawn_visitors
from eventmart.operators.dedup import deduplicate_events
from eventmart.operators.flatten import flatten
from eventmart.plans import merging, two_tier
from eventmart.plans.actions import run_actions
from eventmart.plans.erased import exclude_erased_visitors
from eventmart.plans.erasure import erase_visitors
from eventmart.plans.reports import build_reports
from eventmart.plans.settings import Settings
from eventmart.runtime import configured
from eventmart.schema import MART_LAYOUT
from eventmart.tables.partitioned import PartitionedTable
from tests.rows import TODAY, data_files, day, make_delivery, mart, values, write_feeds


def ids(spark, *visitor_ids):
    return spark.createDataFrame(
        [(visitor_id,) for visitor_id in visitor_ids], "user_pseudo_id STRING"
    )


def all_files(tables) -> set[Path]:
    return set(Path(tables.root).rglob("*.parquet"))


def find_folders_with_visitor(tables, visitor_id: str) -> set[str]:
    """Return the top-level directories whose data contains the visitor ID.

    Reads every Parquet file directly, including hidden ones, bypassing eventmart.
    """
    return {
        file.relative_to(tables.root).parts[0]
        for file in all_files(tables)
        if repr(visitor_id) in repr(pq.ParquetFile(file).read().to_pylist())
    }


@pytest.fixture
def feeds(spark, tmp_path):
    daily_rows = [
        make_delivery(-5),
        make_delivery(-2, "zoe", event_name="purchase"),
        make_delivery(-1, "zoe", event_date="unreadable"),
        *(make_delivery(-1, visitor_id) for visitor_id in ("zoe", "Zoe", "ann", None)),
    ]
    return write_feeds(spark, tmp_path / "in", daily_rows, [make_delivery(0, "zoe")])


def test_withdrawal_requires_grant_followed_by_final_denial(spark):
    consent_histories = {
        "withdrew": [(1, "Granted"), (2, "Denied"), (3, None), (None, "Granted")],
        "denied last at one instant": [(1, "Granted"), (2, "Granted"), (2, "Denied")],
        "never granted alone": [(1, "Granted"), (1, "Denied")],
        "came back": [(1, "Granted"), (2, "Denied"), (3, "Granted")],
        "other spelling": [(1, "granted"), (2, "Denied")],
        None: [(1, "Granted"), (2, "Denied")],
    }
    events = [
        {
            "user_pseudo_id": visitor_id,
            "event_timestamp": timestamp,
            "analytics_storage_consent": consent,
        }
        for visitor_id, history in consent_histories.items()
        for timestamp, consent in history
    ]
    withdrawn_ids = values(withdrawn_visitors(mart(spark, *events)))
    assert withdrawn_ids == ["denied last at one instant", "withdrew"]


def test_erased_visitor_is_purged_and_not_reingested(spark, feeds, tables):
    settings = Settings(
        feeds.root, tables.root, run_date=TODAY, models=tuple(two_tier.MODELS)
    )

    def run_all_loads(batch_no: int) -> None:
        two_tier.load_history(feeds, tables, settings.models)
        run_actions(spark, settings, ["backfill_tiers"], ["refresh"])
        merging.merge_batch(feeds, tables.merged, batch_no)

    run_all_loads(0)
    build_reports(tables, ["whole_sessions"])
    save_result(tables.check_results, TODAY, "duplicates", ids(spark, "zoe"))
    expected_dirs = {
        "first_seen",
        "lifetime_value",
        "merged_quarantine",
        "reports",
        "checks",
    }
    assert expected_dirs < find_folders_with_visitor(tables, "zoe")
    other_visitor_dirs = find_folders_with_visitor(tables, "Zoe")

    erase_visitors(tables, ids(spark, "zoe"))
    assert find_folders_with_visitor(tables, "zoe") == {"erased_visitors"}
    assert find_folders_with_visitor(tables, "Zoe") == other_visitor_dirs
    write_feeds(
        spark,
        Path(feeds.root),
        [make_delivery(0, "zoe"), make_delivery(0, "zoe", event_date="")],
    )
    run_all_loads(1)
    assert find_folders_with_visitor(tables, "zoe") == {"erased_visitors"}


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    spark, feeds, tables
):
    two_tier.load_history(feeds.as_of(day(-1)), tables)
    unaffected_files = data_files(tables.mart, day(-5)) | data_files(
        tables.sessions, day(-5)
    )
    request_df = ids(spark, "zoe", "zoe", "a stranger", None)
    deleted_counts = erase_visitors(tables, request_df)
    assert (
        deleted_counts["mart"]
        == deleted_counts["sessions"]
        == {str(day(-2)): 1, str(day(-1)): 1}
    )
    assert deleted_counts["mart_quarantine"] == {str(day(-1)): 1}
    assert values(tables.mart.read_all(), "user_pseudo_id") == [
        None,
        "Zoe",
        "ann",
        "ann",
    ]
    files_after_erasure = all_files(tables)
    assert unaffected_files < files_after_erasure
    assert not any(erase_visitors(tables, request_df).values())
    assert all_files(tables) == files_after_erasure


def test_interrupted_erasure_resumes_on_next_run(spark, feeds, tables, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    two_tier.load_history(feeds, tables)
    build_reports(tables, ["whole_sessions"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap_in", raise_interrupted)
        erase_visitors(tables, ids(spark, "zoe"))
    erase_visitors(tables, ids(spark))
    assert find_folders_with_visitor(tables, "zoe") == {"erased_visitors"}
    assert values(tables.sessions.read_all(), "user_pseudo_id") == [
        None,
        "Zoe",
        "ann",
        "ann",
    ]


def test_deduplication_does_not_reuse_visitor_partitioning_from_erasure_join(
    spark, feeds, tables
):
    erase_visitors(tables, ids(spark, "zoe"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        events_df = deduplicate_events(
            flatten(exclude_erased_visitors(feeds.daily(), tables.mart)), MART_LAYOUT
        )
        plan = events_df._jdf.queryExecution().executedPlan().toString()
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "event_timestamp" in shuffles[0]


def test_cli_erases_visitors(spark, feeds, tables, tmp_path):
    two_tier.load_history(feeds, tables, models=())
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f'source = "{feeds.root}"\ntarget = "{tables.root}"')
    command = ["erase", str(settings_path), "--visitors", f"{tmp_path}/request"]
    assert main(command) == 2
    ids(spark, "ann").write.parquet(f"{tmp_path}/request")
    assert main(command) == main(["erase", str(settings_path), "--withdrawn"]) == 0
    assert set(values(tables.mart.read_all(), "user_pseudo_id")) == {None, "Zoe", "zoe"}
