"""The large-input path produces the same tables as the small-input path, with less shuffling."""

from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import eventmart
from eventmart.cli import discover_queries
from eventmart.operators.dedup import deduplicate_events
from eventmart.operators.flatten import flatten
from eventmart.operators.spread import plan_partitions
from eventmart.plans import checkpoint, erasure, overwrite, publishing
from eventmart.runtime import (
    MAX_PARTITION_BYTES_KEY,
    SORTED_SCAN_BYTES,
    get_conf_bytes,
    small_scans,
)
from eventmart.schema import MART_LAYOUT
from eventmart.sources.feeds import FeedTables, ShardFolders
from eventmart.statements import load_statement
from eventmart.tables.partitioned import TASK
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import TODAY, data_files, day, make_delivery, values, write_feeds
from tests.shuffles import TASK_ROWS, large_inputs

LOADING_QUERIES = [
    "strategy_cost_comparison",
    "deep_backfill",
    "scheduled_refresh",
    "stream_mart_upsert",
    "backfill_two_tier",
    "run_all_actions",
    "incremental_drift_audit",
    "changed_dates_refresh",
    "visitor_erasure",
    "merge_upsert",
    "mart_models_build",
    "validated_publish",
    "scan_job_history",
    "session_facts",
    "check_suite",
    "full_refresh",
    "stale_sessions_audit",
    "business_models_refresh",
]


@pytest.mark.parametrize("name", LOADING_QUERIES)
def test_write_reuses_deduplication_shuffle(spark, awkward_dir, tmp_path, name):
    with large_inputs(spark, tmp_path) as log:
        result = discover_queries()[name](spark, awkward_dir)
    log.assert_loads_shuffle_once()
    assert not result.isEmpty()
    for sql_path in Path(eventmart.__file__).parent.glob(f"*/sql/{name}.sql"):
        assert_matches_sql(
            result, awkward_dir, load_statement(sql_path.parts[-3], name)
        )


def test_hot_key_and_heavy_duplication_do_not_skew_tasks(spark, tables, tmp_path):
    bot_rows = [
        make_delivery(0, "bot", event_bundle_sequence_id=i) for i in range(3_000)
    ]
    duplicates = [make_delivery(0, None, event_timestamp=None)] * 3_000
    normal_rows = [make_delivery(0, f"visitor {i}") for i in range(1_000)]
    purchases = [
        make_delivery(0, f"visitor {i}", event_name="purchase") for i in range(30)
    ]
    low_volume_rows = [make_delivery(-1, f"visitor {i}") for i in range(100)]
    feeds = write_feeds(
        spark,
        tmp_path / "feeds",
        bot_rows + duplicates + normal_rows + purchases + low_volume_rows,
    )
    with large_inputs(spark, tmp_path) as log:
        overwrite.rebuild(feeds, tables.mart)
    assert max(log.rows_fetched) < 2 * TASK_ROWS
    assert tables.mart.read_all().count() == 4_131
    assert tables.mart.schema().names == list(MART_LAYOUT)
    assert len(data_files(tables.mart, day(-1))) == 1
    files = data_files(tables.mart, TODAY)
    event_names_per_file = [
        pq.read_table(file)["event_name"].to_pylist() for file in files
    ]
    assert all(names == sorted(names) for names in event_names_per_file)
    assert (
        sum("purchase" in names for names in event_names_per_file)
        <= 2
        < len(event_names_per_file)
    )


def test_partition_plan_does_not_affect_deduplication_result(
    spark, awkward_dir, tmp_path
):
    flat_df = flatten(FeedTables(spark, awkward_dir).both())
    with large_inputs(spark, tmp_path):
        partition_plan = plan_partitions(flat_df)
    assert partition_plan.tasks > 8
    assert_same_rows(
        deduplicate_events(flat_df, spread=partition_plan).drop(TASK),
        deduplicate_events(flat_df),
    )


@pytest.mark.parametrize("scattered", [False, True])
def test_shards_are_shuffled_only_if_not_clustered(
    spark, awkward_dir, tmp_path, scattered
):
    deliveries_df = FeedTables(spark, awkward_dir).both()
    shards = ShardFolders(spark, str(tmp_path / "shards"))
    with large_inputs(spark, tmp_path) as log:
        shards.write(deliveries_df.repartition(16) if scattered else deliveries_df)
    assert bool(log.plans_with("REBALANCE")) == scattered
    assert_same_rows(shards.both(), deliveries_df)


def test_new_days_are_appended_without_a_shuffle(spark, awkward_dir, tables, tmp_path):
    feeds = FeedTables(spark, awkward_dir)
    checkpoint.append_new_days(feeds, tables.overwrite, TODAY)
    with large_inputs(spark, tmp_path) as log:
        checkpoint.append_new_days(feeds, tables.checkpoint, TODAY)
    (write_plan,) = log.plans_with(f"{tables.checkpoint.path},")
    assert "Exchange" not in write_plan
    assert_same_rows(tables.checkpoint.read_all(), tables.overwrite.read_all())


def test_overlapping_small_scans_contexts_restore_config_on_last_exit(spark):
    original_bytes = get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY)
    with ExitStack() as stack:
        with small_scans(spark):
            stack.enter_context(small_scans(spark))
        assert (
            get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY)
            == SORTED_SCAN_BYTES
            < original_bytes
        )
    assert get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY) == original_bytes


def test_drift_audit_shuffles_each_join_side_once(spark, awkward_dir, tmp_path):
    with large_inputs(spark, tmp_path) as log:
        discover_queries()["incremental_drift_audit"](
            spark, awkward_dir, [TODAY]
        ).collect()
    (join_plan,) = log.plans_with("FullOuter")
    assert join_plan.count(") Exchange") == 2


@pytest.mark.parametrize("is_short", [True, False])
def test_erasure_avoids_shuffle_when_ids_are_broadcast(
    spark, tables, tmp_path, monkeypatch, is_short
):
    rows = [make_delivery(0, visitor_id) for visitor_id in ("ann", "zoe", None)]
    overwrite.rebuild(write_feeds(spark, tmp_path / "feeds", rows), tables.mart)
    monkeypatch.setattr(erasure, "BROADCAST_IDS", int(is_short))
    with large_inputs(spark, tmp_path) as log:
        erasure.erase_visitors(tables, spark.sql("SELECT 'zoe' AS user_pseudo_id"))
    assert bool(log.plans_with("page_location", ") Exchange")) != is_short
    assert values(tables.mart.read_all(), "user_pseudo_id") == [None, "ann"]
    assert tables.mart.schema().names == list(MART_LAYOUT)


def test_publishing_does_not_shuffle_events(spark, tables, tmp_path):
    feeds = write_feeds(
        spark, tmp_path / "feeds", [make_delivery(0), make_delivery(-1, None)]
    )
    overwrite.rebuild(feeds, tables.mart)
    with large_inputs(spark, tmp_path) as log:
        publishing.publish_checked(tables.mart, tables.published, tables.held)
    assert log.plans_with("page_location") and not log.plans_with(
        "page_location", ") Exchange"
    )
    assert_same_rows(tables.published.read_all(), tables.mart.read(TODAY))
    assert values(tables.held.read_all(), "event_date") == [day(-1)]
