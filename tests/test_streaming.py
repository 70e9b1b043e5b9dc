import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventmart.plans.merging import batch_quarantine_of
from eventmart.streaming.events import JsonFileIngest, LiveMart, TodayTable
from eventmart.streaming.landing import Landing
from eventmart.streaming.monitors import (
    FeedConfirmation,
    HourlyCounts,
    LateRouter,
    QualityAlerts,
)
from eventmart.streaming.sessions import LiveSessions, VisitWindows
from tests.rows import (
    MICROS_PER_MINUTE,
    TODAY,
    data_files,
    day,
    make_delivery,
    micros_at,
    values,
    write_deliveries,
)

JOBS = {
    "stream_today_table": TodayTable,
    "stream_mart_upsert": LiveMart,
    "stream_hourly_counts": HourlyCounts,
    "stream_live_sessions": LiveSessions,
    "stream_quality_alerts": QualityAlerts,
    "stream_feed_confirmation": FeedConfirmation,
    "stream_late_router": LateRouter,
    "stream_visit_windows": VisitWindows,
}


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def deliver(landing):
    """Return a helper that writes rows to a new file in a feed and runs a job to process them."""

    def write_and_process(job, feed: str, *rows: dict) -> None:
        feed_dir = Path(landing.root, feed)
        write_deliveries(feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", rows)
        job.drain(getattr(landing, job.reads)())

    return write_and_process


@pytest.mark.parametrize("kind", [HourlyCounts, QualityAlerts, JsonFileIngest])
def test_job_without_input_returns_empty_result(spark, landing, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    job.drain(getattr(landing, kind.reads)())
    assert job.result().isEmpty()


def test_intraday_upsert_preserves_daily_rows_and_unaffected_partitions(
    spark, deliver, tmp_path
):
    job = LiveMart(spark, str(tmp_path / "job"))
    deliver(
        job,
        "daily",
        make_delivery(-1, user_id="final"),
        make_delivery(-1, "undated", event_date=""),
    )
    files_before = data_files(job.mart)
    deliver(
        job,
        "intraday",
        make_delivery(-1, late_days=1, user_id="provisional"),
        make_delivery(0, "new"),
    )
    assert values(job.result(), "user_pseudo_id", "user_id") == [
        ("ann", "final"),
        ("new", None),
    ]
    assert data_files(job.mart, day(-1)) == files_before
    assert values(batch_quarantine_of(job.mart).read_all(), "user_pseudo_id") == [
        "undated"
    ]


def test_subsequent_valid_rows_clear_quality_alert(spark, deliver, tmp_path):
    job = QualityAlerts(spark, str(tmp_path / "job"))
    deliver(job, "intraday", make_delivery(0, None))
    assert values(job.result(), "alert", "bad_share") == [("null_visitor", 1.0)]
    deliver(job, "intraday", *[make_delivery(0)] * 99)
    assert values(job.result()) == []


def test_late_event_merges_two_visits_across_midnight(spark, deliver, tmp_path):
    def make_event(offset_minutes: int) -> dict:
        return make_delivery(
            0, event_timestamp=micros_at(TODAY) + offset_minutes * MICROS_PER_MINUTE
        )

    job = VisitWindows(spark, str(tmp_path / "job"))
    deliver(
        job,
        "intraday",
        make_event(-20),
        make_event(40),
        make_event(71),
        make_delivery(-5, "long ago"),
    )
    assert values(job.result(), "events") == [1, 1, 1, 1]
    old_partition_files = data_files(job.visits, day(-5))
    deliver(job, "intraday", make_event(10), make_event(40))
    assert values(job.result(), "events") == [1, 1, 3]
    assert data_files(job.visits, day(-5)) == old_partition_files


def test_late_event_router_preserves_full_rows(spark, deliver, tmp_path):
    job = LateRouter(spark, str(tmp_path / "job"))
    late_event = make_delivery(-9, "late", late_days=4, geo={"country": "PT"})
    deliver(job, "daily", make_delivery(-9, "in time", late_days=3), late_event)
    assert values(job.late_rows.read_all(), "user_pseudo_id", "geo.country") == [
        ("late", "PT")
    ]


def test_each_json_file_is_ingested_once_and_tracked_by_path(spark, landing, tmp_path):
    valid_line = '{"event_date":"20240130"}\n'
    # The truncated and empty lines are synthetic test data.
    contents = {
        "events_20240130/0.json": valid_line * 2 + '{"event_da\n\n',
        "odd name+%é.json": "\n",
    }
    for name, text in contents.items():
        path = Path(landing.root, "json", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        job = JsonFileIngest(spark, str(tmp_path / "job"))
        job.drain(landing.json_lines())
    assert values(job.result()) == [
        ("events_20240130/0.json", 2, 2, TODAY, TODAY),
        ("odd name+%é.json", 0, 1, None, None),
    ]


def test_restored_file_with_old_mtime_is_ingested_exactly_once(
    spark, landing, tmp_path
):
    job = JsonFileIngest(spark, str(tmp_path / "job"))
    for name, days_old in {
        "new.json": 0,
        "restored.json": 400,
        "newer.json": 0,
    }.items():
        path = Path(landing.root, "json", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text('{"event_date":"20240130"}\n')
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
        job.drain(landing.json_lines())
    assert values(job.result(), "loaded_rows") == [1, 1, 1]


def test_stream_preserves_undeclared_struct_fields(spark, landing, tmp_path):
    late_event = make_delivery(-9, late_days=4, geo={"country": "PT", "city": "Porto"})
    del late_event["event_params"]
    Path(landing.root, "daily").mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist([late_event]), Path(landing.root, "daily", "0.parquet")
    )
    job = LateRouter(spark, str(tmp_path / "job"))
    job.drain(landing.daily())
    assert values(job.late_rows.read_all(), "geo.city") == ["Porto"]


@pytest.mark.parametrize(
    ("kind", "n_tables"),
    [(TodayTable, 1), (FeedConfirmation, 1), (LiveSessions, 2), (VisitWindows, 2)],
)
def test_single_event_writes_one_row_per_table_regardless_of_table_size(
    spark, deliver, tmp_path, kind, n_tables
):
    job = kind(spark, str(tmp_path / "job"))
    deliver(job, "intraday", *(make_delivery(0, f"visitor {i}") for i in range(500)))
    files_before = set(Path(job.root).rglob("*.parquet"))
    deliver(job, "intraday", make_delivery(0, "visitor 7", event_bundle_sequence_id=2))
    files_after = set(Path(job.root).rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == n_tables
    )
    # The event is new, but belongs to an existing session and visit.
    assert job.result().count() == (
        500 if kind in (LiveSessions, VisitWindows) else 501
    )
