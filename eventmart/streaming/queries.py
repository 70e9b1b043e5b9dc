"""Predefined queries that replay a directory of export tables through each streaming job.

Deliveries are replayed in waves. The job stops after each wave and resumes from its checkpoint.
"""

from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession

from eventmart.runtime import new_scratch_path
from eventmart.sources.feeds import FeedTables
from eventmart.streaming.events import LiveMart, TodayTable
from eventmart.streaming.job import StreamJob
from eventmart.streaming.landing import Landing
from eventmart.streaming.monitors import (
    FeedConfirmation,
    HourlyCounts,
    LateRouter,
    QualityAlerts,
)
from eventmart.streaming.sessions import LiveSessions, VisitWindows


def _replay_stream_job(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob]
) -> DataFrame:
    """Replay all stored deliveries through a new ``job_cls`` instance and return its output."""
    scratch_dir = new_scratch_path(spark, "stream")
    landing = Landing(spark, f"{scratch_dir}/landing")
    job = job_cls(spark, f"{scratch_dir}/job")
    read_feed = methodcaller(job_cls.reads)
    for _ in landing.replay(read_feed(FeedTables(spark, data_dir))):
        job.drain(read_feed(landing))
    return job.result()


def stream_today_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-real-time table of deduplicated intraday events."""
    return _replay_stream_job(spark, data_dir, TodayTable)


def stream_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart built by streaming upserts from both feeds."""
    return _replay_stream_job(spark, data_dir, LiveMart)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct intraday event counts by hour and event name."""
    return _replay_stream_job(spark, data_dir, HourlyCounts)


def stream_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consent-aware metrics for each session in the intraday stream."""
    return _replay_stream_job(spark, data_dir, LiveSessions)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active null-rate and consent alerts for each intraday delivery hour."""
    return _replay_stream_job(spark, data_dir, QualityAlerts)


def stream_feed_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether and when the daily feed confirmed each intraday event."""
    return _replay_stream_job(spark, data_dir, FeedConfirmation)


def stream_late_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of shards that received rows too late for the rolling overwrite."""
    return _replay_stream_job(spark, data_dir, LateRouter)


def stream_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize intraday events into visits using a 30-minute inactivity gap."""
    return _replay_stream_job(spark, data_dir, VisitWindows)
