"""Attribution models: assign events to channels and sessions, and report channel performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    count,
    count_distinct,
    grouping_id,
    isnull,
    least,
    struct,
    try_divide,
    try_subtract,
    when,
)

from eventmart.functions.dates import MICROS_PER_MINUTE, seconds_between
from eventmart.functions.events import is_direct, all_not_null
from eventmart.operators.timeline import RunningAggregate, with_running_aggregates
from eventmart.schema import CHANNEL_COLUMNS, EVENT_KEY, EVENT_ORDER, SESSION_KEY

CONVERSION_EVENTS = ("purchase", "generate_lead")


def registration_attribution(mart: DataFrame) -> DataFrame:
    """Return the attribution just before and after sign-in for sessions that start anonymous.

    Signing in can reset a session to direct traffic, so its original source loses the credit.
    """
    valid_events = mart.filter(all_not_null(*SESSION_KEY, "event_timestamp"))
    hits = with_running_aggregates(
        valid_events.select(
            *SESSION_KEY, *EVENT_ORDER, "user_id", "session_source", "session_medium"
        ),
        SESSION_KEY,
        EVENT_ORDER,
        {
            "before": RunningAggregate(
                F.max, struct(*EVENT_ORDER, "session_source", "session_medium")
            ),
            "known_before": RunningAggregate(F.max, all_not_null("user_id")),
        },
    )
    # known_before is null on a session's first row, which also excludes sessions that start signed in.
    sign_ins = hits.filter(all_not_null("user_id") & ~col("known_before"))
    was_direct = is_direct("before.session_source", "before.session_medium")
    return sign_ins.select(
        *SESSION_KEY,
        "user_id",
        col("event_timestamp").alias("identified_at"),
        col("before.session_source").alias("source_before"),
        col("before.session_medium").alias("medium_before"),
        col("session_source").alias("source_after"),
        col("session_medium").alias("medium_after"),
        (is_direct() & ~was_direct & all_not_null("before.session_source")).alias(
            "reset_to_direct"
        ),
    )


def attribute_offline_conversions(
    mart: DataFrame, conversion_events: Sequence[str] = CONVERSION_EVENTS
) -> DataFrame:
    """Credit each conversion without a session to the visitor's last preceding attributed hit."""
    is_touchpoint = all_not_null(*SESSION_KEY, "event_timestamp", "session_source")
    is_conversion = col("event_name").isin(*conversion_events) & isnull("ga_session_id")
    touchpoint = when(
        is_touchpoint, struct(*EVENT_ORDER, "ga_session_id", *CHANNEL_COLUMNS)
    )
    hits = mart.filter(is_touchpoint | is_conversion).select(
        *EVENT_KEY,
        "event_date",
        "purchase_revenue",
        "ga_session_id",
        *CHANNEL_COLUMNS,
        (~is_touchpoint).alias("is_conversion"),
    )
    order_by = _event_order_flagged_last("is_conversion")
    timeline = with_running_aggregates(
        hits,
        ["user_pseudo_id"],
        order_by,
        {"touch": RunningAggregate(F.max, touchpoint)},
    )
    return timeline.filter("is_conversion").select(
        *EVENT_KEY,
        "event_date",
        "purchase_revenue",
        *(f"touch.{name}" for name in ("ga_session_id", *CHANNEL_COLUMNS)),
        seconds_between(col("touch.event_timestamp"), col("event_timestamp")).alias(
            "gap_sec"
        ),
    )


def infer_missing_sessions(mart: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Infer each missing session id from the visitor's nearest event that has one.

    Ties are broken by the earlier event, then by the smaller session id.
    """
    timestamp = col("event_timestamp")
    session_id = col("ga_session_id")
    has_session_id = session_id.isNotNull()

    def build_candidate(tie_breaker):
        return when(
            has_session_id,
            struct(timestamp, tie_breaker.alias("tie_break"), session_id),
        )

    def score_candidate(candidate_col: str):
        offset = try_subtract(col(candidate_col)["event_timestamp"], timestamp)
        max_gap_micros = max_gap_minutes * MICROS_PER_MINUTE
        sort_key = struct(
            F.abs(offset).alias("distance"),
            offset.alias("offset_micros"),
            col(candidate_col)["ga_session_id"].alias("inferred_session_id"),
        )
        return when(offset.between(-max_gap_micros, max_gap_micros), sort_key)

    valid_events = mart.filter(all_not_null("user_pseudo_id", "event_timestamp"))
    timeline = with_running_aggregates(
        valid_events.select(
            *EVENT_KEY, "event_date", session_id, (~has_session_id).alias("is_lost")
        ),
        ["user_pseudo_id"],
        _event_order_flagged_last("is_lost"),
        {
            "earlier": RunningAggregate(
                F.max, build_candidate(bitwise_not(session_id))
            ),
            "later": RunningAggregate(F.min, build_candidate(session_id), after=True),
        },
    )
    inferred = timeline.filter("is_lost").withColumn(
        "best", least(score_candidate("earlier"), score_candidate("later"))
    )
    return inferred.select(
        *EVENT_KEY, "event_date", "best.inferred_session_id", "best.offset_micros"
    )


def channel_performance(session_facts: DataFrame) -> DataFrame:
    """Roll up sessions, visitors and conversions by campaign, with subtotals and a grand total.

    ``depth`` is the number of channel columns that a row is grouped by. Both distinct counts are
    additive across visitors, so pre-aggregating per visitor avoids expanding the input twice.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("page_views", "purchases", "purchases_total")
    ]
    grouping_sets = [
        ["user_pseudo_id", *CHANNEL_COLUMNS[:depth]]
        for depth in range(len(CHANNEL_COLUMNS) + 1)
    ]
    per_visitor = session_facts.groupingSets(
        grouping_sets, "user_pseudo_id", *CHANNEL_COLUMNS
    ).agg(
        (len(CHANNEL_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        count_distinct("ga_session_id").alias("sessions"),
        *sum_exprs,
    )
    per_channel = per_visitor.groupBy("depth", *CHANNEL_COLUMNS).agg(
        F.sum(when(all_not_null("user_pseudo_id"), col("sessions")).otherwise(0)).alias(
            "sessions"
        ),
        count("user_pseudo_id").alias("visitors"),
        *sum_exprs,
    )
    return per_channel.withColumn(
        "purchases_per_session", try_divide("purchases", "sessions")
    )


def _event_order_flagged_last(flag_col: str) -> tuple[str, ...]:
    """Return the event sort columns, with flagged events last among those with equal timestamps."""
    timestamp_col, *tie_breakers = EVENT_ORDER
    return timestamp_col, flag_col, *tie_breakers
