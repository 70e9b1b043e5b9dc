"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from eventmart.cli import discover_queries
from eventmart.operators.dedup import in_time_span_of
from eventmart.operators.flatten import flatten
from eventmart.operators.joins import join_group_aggregates
from eventmart.operators.queries import mart_view
from eventmart.operators.timeline import SLICE
from eventmart.periods import DateWindow
from eventmart.runtime import configured
from eventmart.sources.feeds import FeedTables
from eventmart.tables.compaction import compact
from tests.rows import (
    TODAY,
    data_files,
    day,
    make_delivery,
    micros_at,
    values,
    write_feeds,
)

SLOW_OPERATORS = "Python|Pandas|CartesianProduct|NestedLoop"
TIMELINE_QUERIES = (
    "session_source_change",
    "registration_attribution",
    "offline_conversion_sessions",
    "infer_missing_sessions",
    "conversion_funnel",
)


@pytest.fixture
def executed_plan(spark, capsys):
    def capture_plan(df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
            df.toArrow()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def test_feed_scan_pushes_down_filters_and_prunes_columns(
    spark, awkward_dir, executed_plan
):
    window = DateWindow.ending(TODAY, 3)
    df = flatten(FeedTables(spark, awkward_dir).as_of(TODAY).both(window), window)
    plan = executed_plan(df.select("event_date", "session_source"))
    assert plan.count("GreaterThanOrEqual(shard_date,2024-01-27)") == 2
    assert plan.count("LessThanOrEqual(exported_at,") == 2
    assert "GreaterThanOrEqual(event_date,20240127)" in plan
    assert "session_traffic_source_last_click:struct<source:string>" in plan
    assert "event_params" not in plan
    assert "Exchange" not in plan


def test_deduplication_shuffles_once_after_partial_group_limit(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(mart_view(spark, awkward_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "event_params" not in plan


@pytest.mark.parametrize("name", ["lost_hits", "active_visitors", "quality_history"])
def test_feeds_are_scanned_once_without_slow_operators(
    spark, awkward_dir, executed_plan, name
):
    plan = executed_plan(discover_queries()[name](spark, awkward_dir))
    assert plan.count("FileScan parquet") == 2
    assert not re.search(SLOW_OPERATORS, plan)


@pytest.mark.parametrize("name", TIMELINE_QUERIES)
def test_all_timeline_windows_use_slices(spark, awkward_dir, executed_plan, name):
    plan = executed_plan(discover_queries()[name](spark, awkward_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(SLICE in window for window in windows)
    # The feeds were already scanned to compute the slices and must not be rescanned.
    assert not re.search(f"FileScan|{SLOW_OPERATORS}", plan)


def test_group_aggregate_join_splits_skewed_partition(spark, executed_plan):
    df = spark.range(0, 60_000, 1, 8).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            join_group_aggregates(df, df.groupBy("key").count(), "key")
        )


def test_large_partition_is_written_by_multiple_tasks(spark, tables):
    event_date = when(col("id") == 0, day(-1)).otherwise(TODAY).alias("event_date")
    df = spark.range(0, 60_000, 1, 8).select(
        event_date, F.hex("id").alias("event_name")
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        tables.mart.append(df)
    assert (
        len(data_files(tables.mart, day(-1))) == 1 < len(data_files(tables.mart, TODAY))
    )


def test_duplicate_check_pushes_down_date_filter(spark, awkward_dir, executed_plan):
    plan = executed_plan(discover_queries()["check_duplicates"](spark, awkward_dir))
    assert "GreaterThanOrEqual(event_date,20240127)" in plan


def test_time_span_filter_excludes_history_despite_invalid_or_backdated_timestamps(
    spark, tmp_path
):
    history = [make_delivery(offset, "earlier") for offset in range(-60, -3)]
    recent = [
        make_delivery(0),
        make_delivery(0, event_timestamp=0),
        make_delivery(0, event_timestamp=None),
    ]
    recent += [
        make_delivery(0, event_name="purchase", event_timestamp=micros_at(day(offset)))
        for offset in range(-60, -9)
    ]
    deliveries_df = write_feeds(spark, tmp_path, history + recent).both()
    filtered_df = deliveries_df.where(
        in_time_span_of(flatten(deliveries_df, DateWindow(day(-3))))
    )
    assert values(filtered_df, "user_pseudo_id") == ["ann"] * len(recent)


def test_large_partition_files_are_clustered_by_event_name(spark, tables):
    def count_files_with(name: str) -> int:
        columns = (
            pq.read_table(file)["event_name"] for file in data_files(tables.mart)
        )
        return sum(name in column.unique().to_pylist() for column in columns)

    event_name = when(col("id") % 100 == 0, "purchase").otherwise("page_view")
    columns = {"event_date": lit(TODAY), "event_name": event_name}
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        tables.mart.append(spark.range(0, 64_000, 1, 16).withColumns(columns))
    assert count_files_with("purchase") == 1 and count_files_with("page_view") > 8
    total_bytes = sum(file.stat().st_size for file in data_files(tables.mart))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert compact(tables.mart, target_file_bytes=total_bytes // 6)
    assert count_files_with("purchase") <= 2 < count_files_with("page_view")
    assert tables.mart.read_all().count() == 64_000
