"""Streaming jobs that incrementally maintain session and visit aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, explode, lit, when

from eventmart.functions.dates import (
    MICROS_PER_MINUTE,
    micros_between,
    period_number,
    storage_date,
)
from eventmart.functions.events import is_event, is_granted, all_not_null
from eventmart.models.visitors import visitor_bucket, visitor_table
from eventmart.operators.dedup import SORTABLE_EVENT_KEY
from eventmart.operators.flatten import flatten
from eventmart.runtime import materialize
from eventmart.schema import SESSION_KEY
from eventmart.streaming.job import StreamJob, deduplicate_across_batches
from eventmart.tables.deltas import add_delta, read_combined


class LiveSessions(StreamJob):
    """Maintains consent-aware metrics for both open and closed sessions."""

    COUNTS = ("events", "page_views", "purchases")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.seen = self._table("seen", "storage_date")
        self.sessions = visitor_table(spark, f"{root}/sessions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        measure = when(is_event("page_view"), "page_views")
        measure = measure.when(is_event("purchase"), "purchases")
        events_df = flatten(stream_df).filter(all_not_null(*SESSION_KEY))
        return events_df.select(
            *SORTABLE_EVENT_KEY,
            "ga_session_id",
            when(is_granted(), measure).alias("consented_measure"),
            all_not_null("user_id").alias("is_identified"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        # Deduplicate per event and measure, since a later duplicate may carry the missing consent.
        measure = explode(array(lit("events"), "consented_measure")).alias("measure")
        measures_df = events_df.select(*SORTABLE_EVENT_KEY, "ga_session_id", measure)
        counts_df = deduplicate_across_batches(
            self.seen, measures_df.filter(all_not_null("measure")), batch_id
        ).select(
            *SESSION_KEY,
            *((col("measure") == name).cast("int").alias(name) for name in self.COUNTS),
        )
        attributes_df = events_df.selectExpr(
            *SESSION_KEY,
            "event_timestamp AS session_start_timestamp",
            "event_timestamp AS session_end_timestamp",
            "NOT is_identified AS has_anonymous",
            "is_identified AS has_identified",
        )
        delta_df = attributes_df.unionByName(counts_df, allowMissingColumns=True)
        delta_df = delta_df.withColumn("visitor_bucket", visitor_bucket())
        add_delta(self.sessions, delta_df, self._per_session, batch_id)

    def result(self) -> DataFrame:
        sessions_df = read_combined(self.sessions, self._per_session)
        registered_mid_session = col("has_anonymous") & col("has_identified")
        return sessions_df.withColumn(
            "has_registration_mid_session", registered_mid_session
        ).drop("visitor_bucket", "has_anonymous", "has_identified")

    def _per_session(self, partial_aggs_df: DataFrame) -> DataFrame:
        return partial_aggs_df.groupBy("visitor_bucket", *SESSION_KEY).agg(
            F.min("session_start_timestamp").alias("session_start_timestamp"),
            F.max("session_end_timestamp").alias("session_end_timestamp"),
            *(F.sum(name).alias(name) for name in self.COUNTS),
            bool_or("has_anonymous").alias("has_anonymous"),
            bool_or("has_identified").alias("has_identified"),
        )


class VisitWindows(StreamJob):
    """Sessionizes by inactivity gap, not session ID. A late event can merge two stored visits."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        super().__init__(spark, root)
        self.gap = gap_minutes * MICROS_PER_MINUTE
        self.seen = self._table("seen", "storage_date")
        self.visits = self._table("visits", "end_date", "user_pseudo_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(all_not_null("user_pseudo_id", "event_timestamp"))
        return valid_df.select(*SORTABLE_EVENT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = deduplicate_across_batches(
            self.seen, batch_df, batch_id
        ).selectExpr(
            "user_pseudo_id",
            "event_timestamp AS visit_start",
            "event_timestamp AS visit_end",
            "1 AS events",
        )
        # A visitor's events in one gap-sized time bucket always belong to the same visit.
        # Pre-aggregating them limits even the busiest visitor to a few dozen intervals per day.
        time_bucket = period_number(col("visit_start"), self.gap)
        intervals_df = self._collapse(events_df.withColumn("visit_no", time_bucket))
        add_delta(self.visits, intervals_df, self._join_up, batch_id)

    def result(self) -> DataFrame:
        return read_combined(self.visits, self._join_up).drop("end_date")

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("user_pseudo_id").orderBy(
            "visit_start", "visit_end"
        )
        prev_max_end = F.max("visit_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = micros_between(col("reached"), col("visit_start")) > self.gap
        numbered_df = intervals_df.withColumn("reached", prev_max_end).withColumn(
            "visit_no", count_if(is_new_visit).over(window)
        )
        return self._collapse(numbered_df)

    @staticmethod
    def _collapse(intervals_df: DataFrame) -> DataFrame:
        visits_df = intervals_df.groupBy("user_pseudo_id", "visit_no").agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
        )
        return visits_df.drop("visit_no").withColumn(
            "end_date", storage_date("visit_end")
        )
