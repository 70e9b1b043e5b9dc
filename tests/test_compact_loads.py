"""Large loads shuffle and store events compactly, regardless of string column contents."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import eventmart
from eventmart.cli import discover_queries
from eventmart.operators.flatten import flatten
from eventmart.operators.spread import plan_partitions
from eventmart.plans import reports
from eventmart.runtime import (
    MAX_PARTITION_BYTES_KEY,
    SORTED_SCAN_BYTES,
    configured,
    get_conf_bytes,
)
from eventmart.schema import MART_LAYOUT
from eventmart.sources.feeds import FeedTables
from eventmart.statements import load_statement
from eventmart.tables.partitioned import COMPRESSION_CODEC_KEY
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import data_files, mart
from tests.shuffles import large_inputs, write_large_dataset

LOADING_QUERIES = [
    "deep_backfill",
    "scheduled_refresh",
    "backfill_two_tier",
    "run_all_actions",
    "merge_upsert",
    "mart_models_build",
    "scan_job_history",
    "session_facts",
    "check_suite",
    "full_refresh",
    "business_models_refresh",
]


@pytest.mark.parametrize("name", LOADING_QUERIES)
def test_string_columns_are_packed_before_shuffle(spark, awkward_dir, tmp_path, name):
    input_dir = write_large_dataset(spark, tmp_path / "feeds", jobs_from=awkward_dir)
    with large_inputs(spark, tmp_path) as log:
        result = discover_queries()[name](spark, input_dir)
    log.assert_texts_travel_packed()
    assert not result.isEmpty()
    for sql_path in Path(eventmart.__file__).parent.glob(f"*/sql/{name}.sql"):
        assert_matches_sql(result, input_dir, load_statement(sql_path.parts[-3], name))


@pytest.mark.parametrize(
    ("settings", "codec"), [({}, "ZSTD"), ({COMPRESSION_CODEC_KEY: "snappy"}, "SNAPPY")]
)
def test_tables_use_zstd_unless_session_sets_codec(spark, tables, settings, codec):
    with configured(spark, settings):
        tables.mart.append(mart(spark, {}))
    (file,) = data_files(tables.mart)
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_staged_files_use_table_compression_codec(spark, tables):
    with tables.merged.staged(mart(spark, {})):
        files = Path(tables.merged.path).glob("_rewrites/**/*.parquet")
        non_empty_footers = [
            footer for footer in map(pq.read_metadata, files) if footer.num_rows
        ]
    assert [
        footer.row_group(0).column(0).compression for footer in non_empty_footers
    ] == ["ZSTD"]


def test_table_is_large_when_shuffle_would_exceed_advisory_partition_size(
    spark, tables
):
    tables.merged.append(mart(spark, {}))
    (file,) = data_files(tables.merged)
    advisory_size = str(5 * file.stat().st_size)
    with configured(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_size}
    ):
        assert plan_partitions(tables.merged.read_all())


def test_reports_are_built_with_small_scan_partitions(spark, tables, monkeypatch):
    def report_scan_size(session, root):
        return session.sql(
            f"SELECT {get_conf_bytes(session, MAX_PARTITION_BYTES_KEY)} AS size"
        )

    tables.mart.append(mart(spark, {}))
    monkeypatch.setitem(reports.REPORTS, "scan_size", report_scan_size)
    reports.build_reports(tables, ["scan_size"])
    (size,) = reports.read_report(tables, "scan_size").first()
    assert size == SORTED_SCAN_BYTES < get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY)


@pytest.mark.parametrize("scattered", [False, True])
def test_batch_is_shuffled_only_if_not_clustered(
    spark, awkward_dir, tables, tmp_path, scattered
):
    batch_df = flatten(FeedTables(spark, awkward_dir).daily()).select(*MART_LAYOUT)
    with large_inputs(spark, tmp_path) as log:
        df = tables.mart.in_place_if_grouped(
            batch_df.repartition(16) if scattered else batch_df
        )
        tables.mart.replace_window(df, None)
    assert bool(log.plans_with("REBALANCE")) == scattered
    assert_same_rows(tables.mart.read_all(), batch_df)
