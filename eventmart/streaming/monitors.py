"""Streaming jobs that monitor the feeds for same-day detection of data issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from eventmart.checks import quality
from eventmart.checks.thresholds import DEFAULT_THRESHOLDS, Thresholds
from eventmart.functions.dates import (
    MICROS_PER_HOUR,
    delivery_lag_days,
    storage_date,
    utc_date,
    utc_hour,
)
from eventmart.functions.events import is_denied, is_event, all_not_null
from eventmart.operators.dedup import SORTABLE_EVENT_KEY
from eventmart.operators.flatten import flatten
from eventmart.periods import BACKFILL_LOOKBACK_DAYS, LOOKBACK_DAYS
from eventmart.runtime import materialize
from eventmart.schema import DAILY, EVENT_KEY, INTRADAY
from eventmart.streaming.job import StreamJob, deduplicate_across_batches
from eventmart.tables.deltas import add_delta, read_combined
from eventmart.tables.merge import merge_aggregates_once, upsert


class HourlyCounts(StreamJob):
    """Counts distinct events by hour and event name."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.seen = self._table("seen", "storage_date")
        self.counts = self._table("counts", "storage_date", "hour_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null("event_timestamp")).select(
            *SORTABLE_EVENT_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = deduplicate_across_batches(
            self.seen, batch_df, batch_id
        ).select(
            "storage_date",
            utc_hour(col("event_timestamp")).alias("hour_start"),
            "event_name",
            lit(1).alias("events"),
            isnull("user_pseudo_id").cast("int").alias("anonymous_events"),
        )
        merge_aggregates_once(self.counts, increments_df, self._add_up, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read_all().drop("storage_date")

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("storage_date", "hour_start", "event_name").agg(
            F.sum("events").alias("events"),
            F.sum("anonymous_events").alias("anonymous_events"),
        )


class QualityAlerts(StreamJob):
    """Computes null-rate and consent alerts per delivery hour. Later rows can clear an alert.

    The running counts need only one row per hour, so they are kept in Spark's state store.
    """

    output_mode = "update"
    NULL_ALERTS = {
        "user_pseudo_id": "null_visitor",
        "event_timestamp": "null_timestamp",
        "ga_session_id": "null_session",
    }

    def __init__(
        self, spark: SparkSession, root: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(spark, root)
        self.limits = limits
        self.hours = self._table("alerts", "delivery_date", "hour_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        checks = [
            (self.NULL_ALERTS[column], quality.count_nulls(column), breached)
            for column, breached in quality.null_rate_violations(self.limits).items()
        ]
        checks.append(
            (
                "consent_denied",
                count_if(is_denied()),
                quality.denial_rate_exceeded(self.limits),
            )
        )
        alerts = [
            when(
                breached,
                struct(lit(name).alias("alert"), bad_row_count.alias("bad_rows")),
            )
            for name, bad_row_count, breached in checks
        ]
        by_hour = flatten(stream_df).groupBy(
            utc_hour(unix_micros("exported_at")).alias("hour_start")
        )
        return by_hour.agg(
            count("*").alias("row_count"), array_compact(array(*alerts)).alias("alerts")
        ).withColumn("delivery_date", utc_date("hour_start"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self.hours, batch_df, ["hour_start"])

    def result(self) -> DataFrame:
        alerts_df = self.hours.read_all().select(
            "hour_start", inline("alerts"), "row_count"
        )
        return alerts_df.withColumn("bad_share", col("bad_rows") / col("row_count"))


class FeedConfirmation(StreamJob):
    """Tracks whether each intraday event has been confirmed by the daily feed."""

    reads = "both"

    def __init__(self, spark: SparkSession, root: str, revision_hours: int = 72):
        super().__init__(spark, root)
        self.revision_hours = revision_hours
        self.statuses = self._table("statuses", "storage_date", "status")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        arrival_cols = [
            when(col("export_type") == feed, col("exported_at")).alias(f"{feed}_at")
            for feed in (INTRADAY, DAILY)
        ]
        return stream_df.select(
            *SORTABLE_EVENT_KEY, storage_date().alias("storage_date"), *arrival_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        add_delta(self.statuses, batch_df, self._earliest, batch_id)

    def result(self) -> DataFrame:
        # Daily-only events are also stored, because their intraday row may still arrive.
        intraday_df = read_combined(self.statuses, self._earliest).filter(
            all_not_null("status")
        )
        return intraday_df.select(*EVENT_KEY, "intraday_at", "daily_at", "status")

    def _earliest(self, arrivals_df: DataFrame) -> DataFrame:
        events_df = arrivals_df.groupBy(*SORTABLE_EVENT_KEY, "storage_date").agg(
            F.min("intraday_at").alias("intraday_at"),
            F.min("daily_at").alias("daily_at"),
        )
        lag_micros = unix_micros("daily_at") - unix_micros("intraday_at")
        status = (
            when(isnull("daily_at"), "unconfirmed")
            .when(lag_micros > self.revision_hours * MICROS_PER_HOUR, "late")
            .when(lag_micros.isNotNull(), "confirmed")
        )
        return events_df.withColumn("status", status)


class LateRouter(StreamJob):
    """Stores daily rows that arrive too late for the rolling overwrite and queues their shards."""

    reads = "daily"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback_days: int = LOOKBACK_DAYS,
        backfill_lookback_days: int = BACKFILL_LOOKBACK_DAYS,
    ):
        super().__init__(spark, root)
        self.lookback_days = lookback_days
        self.backfill_lookback_days = backfill_lookback_days
        # Late rows are sparse and span many shards, so partition by month to avoid small files.
        self.late_rows = self._table("late_rows", "shard_month", "shard_date")
        self.queue = self._table("queue", "shard_month", "shard_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        derived_cols = {
            "lag_days": delivery_lag_days(),
            "shard_month": trunc("shard_date", "month"),
        }
        return stream_df.withColumns(derived_cols).filter(
            col("lag_days") > self.lookback_days
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = materialize(batch_df)
        self.late_rows.append_once(late_df, batch_id)
        increments_df = late_df.select(
            "shard_month",
            "shard_date",
            lit(1).alias("late_rows"),
            is_event("purchase").cast("int").alias("late_purchases"),
            col("lag_days").alias("max_lag_days"),
            col("exported_at").alias("last_exported_at"),
            (col("lag_days") > self.backfill_lookback_days)
            .cast("int")
            .alias("beyond_backfill"),
        )
        merge_aggregates_once(self.queue, increments_df, self._per_shard, batch_id)

    def result(self) -> DataFrame:
        return self.queue.read_all().drop("shard_month")

    @staticmethod
    def _per_shard(queue_df: DataFrame) -> DataFrame:
        return queue_df.groupBy("shard_month", "shard_date").agg(
            F.sum("late_rows").alias("late_rows"),
            F.sum("late_purchases").alias("late_purchases"),
            F.max("max_lag_days").alias("max_lag_days"),
            F.max("last_exported_at").alias("last_exported_at"),
            F.sum("beyond_backfill").alias("beyond_backfill"),
        )
