from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventmart.periods import DateWindow
from eventmart.plans.overwrite import backfill, rebuild
from eventmart.sources.feeds import FeedTables, ShardFolders
from tests.compare import assert_same_rows
from tests.rows import day, make_delivery, datetime_at, values, write_feeds


def write_shard(folder, **columns) -> None:
    folder.mkdir()
    pq.write_table(pa.table(columns), folder / "part.parquet")


def test_shard_folders_round_trip_deliveries(spark, awkward_dir, tmp_path):
    feeds = FeedTables(spark, awkward_dir)
    shards = ShardFolders(spark, str(tmp_path))
    shards.write(feeds.both())
    window = DateWindow(day(-8), day(-2))
    assert_same_rows(shards.both(), feeds.both())
    assert_same_rows(
        shards.as_of(day(-3)).both(window), feeds.as_of(day(-3)).both(window)
    )
    with pytest.raises(OSError, match="cannot move"):
        shards.write(feeds.daily(window))


def test_shards_are_pruned_by_feed_and_date_range(spark, tmp_path):
    write_shard(tmp_path / "events_20240128", event_name=["wanted"])
    for name in (
        "events_20240101",
        "events_intraday_20240128",
        "events_20240199",
        "events_old",
    ):
        (tmp_path / name).mkdir()
        # Deliberately invalid Parquet: the read fails if this shard is not pruned.
        (tmp_path / name / "part.parquet").write_text("not Parquet")
    shards = ShardFolders(spark, str(tmp_path))
    assert values(shards.daily(DateWindow(day(-3), day(0))), "event_name") == ["wanted"]
    assert values(shards.daily(DateWindow(date(2030, 1, 1)))) == []


def test_shard_date_comes_from_folder_name_and_missing_fields_are_null(spark, tmp_path):
    consent = [{"ads_storage": "Denied"}]
    shard_dir = tmp_path / "events_intraday_20240130"
    write_shard(shard_dir, event_date=["20240129"], privacy_info=consent)
    row = ShardFolders(spark, str(tmp_path)).as_of(day(0)).intraday().first()
    assert row.shard_date == day(0)
    assert tuple(row.privacy_info) == (None, "Denied")
    assert row.event_params is None
    assert row.exported_at is not None


def test_batches_split_at_utc_midnight(spark, tmp_path):
    export_times = {
        "first": datetime_at(day(-1), 23.9999),
        "second": datetime_at(day(0)),
        "rest": datetime_at(day(1)),
    }
    rows = [
        make_delivery(-1, name, exported_at=timestamp)
        for name, timestamp in export_times.items()
    ]
    batches = write_feeds(spark, tmp_path, rows).split(day(-1), day(0))
    assert [values(batch.both(), "user_pseudo_id") for batch in batches] == [
        [name] for name in export_times
    ]


def test_overrides_adapt_export_with_renamed_and_extra_fields(spark, tmp_path, tables):
    write_shard(
        tmp_path / "events_20240130",
        event_date=["20240130"],
        client_id=["ann"],
        privacy_info=[{"analytics_storage": "Yes", "ads_storage": "No"}],
        device=[{"language": "pt", "category": "tv"}],
    )
    overrides = {
        "user_pseudo_id": "client_id",
        **{
            path: f"decode({path}, 'Yes', 'Granted', 'No', 'Denied')"
            for path in ("privacy_info.analytics_storage", "privacy_info.ads_storage")
        },
    }
    rebuild(
        ShardFolders(spark, str(tmp_path), overrides=overrides).with_all_fields(),
        tables.mart,
    )
    columns = (
        "user_pseudo_id",
        "analytics_storage_consent",
        "ads_storage_consent",
        "device.*",
    )
    assert values(tables.mart.read_all(), *columns) == [
        ("ann", "Granted", "Denied", "tv", "pt")
    ]


def test_feed_tables_support_partitioning_by_shard_date(spark, awkward_dir, tmp_path):
    source_feeds = FeedTables(spark, awkward_dir)
    for feed in ("daily", "intraday"):
        df = getattr(source_feeds, feed)().drop("export_type")
        df.write.partitionBy("shard_date").parquet(
            str(tmp_path / f"export_{feed}.parquet")
        )
    window = DateWindow(day(-2), day(0))
    expected = source_feeds.both(window)
    partitioned_feeds = FeedTables(spark, str(tmp_path)).with_all_fields()
    assert_same_rows(partitioned_feeds.both(window).select(expected.columns), expected)


def test_schema_merge_preserves_field_found_only_in_older_shard(
    spark, tmp_path, tables
):
    orders = {"20240128": {"tax_value": 2.5}, "20240129": {"transaction_id": "t"}}
    for (date_str, order), int_type in zip(orders.items(), (pa.int32(), pa.int64())):
        bundle_ids = pa.array([int(date_str)], int_type)
        columns = {
            "event_date": [date_str],
            "event_bundle_sequence_id": bundle_ids,
            "ecommerce": [order],
        }
        write_shard(tmp_path / f"events_{date_str}", **columns)
    (tmp_path / "events_intraday_20240130").mkdir()
    feeds = ShardFolders(spark, str(tmp_path)).with_all_fields()
    rebuild(feeds, tables.mart)
    backfill(feeds, tables.backfill, day(0))
    for table in (tables.mart, tables.backfill):
        assert values(table.read_all(), "ecommerce.tax_value") == [None, 2.5]
