"""Session models. Sessions are defined by the tracker's session id, not by inactivity gaps."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from eventmart.functions.dates import seconds_between
from eventmart.functions.events import is_event, is_granted, all_not_null
from eventmart.operators.dedup import first_per_key
from eventmart.operators.joins import join_null_safe
from eventmart.operators.timeline import RunningAggregate, with_running_aggregates
from eventmart.schema import CHANNEL_COLUMNS, EVENT_ORDER, SESSION_KEY

SESSION_ROW_KEY = ("event_date", *SESSION_KEY, *CHANNEL_COLUMNS)

# Mart columns required by session_facts, in addition to the date and the event key.
SESSION_INPUTS = (
    "user_id",
    "ga_session_id",
    *CHANNEL_COLUMNS,
    "analytics_storage_consent",
    "is_active_user",
    "engagement_time_msec",
)


def mixes_anonymous_and_identified() -> Column:
    """Return an aggregate that checks for both anonymous and identified hits, in either order."""
    return bool_or(isnull("user_id")) & bool_or(isnotnull("user_id"))


def session_facts(
    mart: DataFrame, source_change: Literal["row", "session"] = "row"
) -> DataFrame:
    """Build session facts with one row per date, visitor, session id and channel.

    Measures with the ``_total`` suffix ignore consent and are used for reconciliation; the others
    count consented hits only. Each row has a single source, so ``has_source_change`` is false
    unless ``source_change="session"``, which evaluates it across all rows of the session.
    """
    if source_change not in ("row", "session"):
        raise ValueError(
            f"source_change must be 'row' or 'session', got {source_change!r}"
        )
    has_consent = is_granted()
    is_page_view = is_event("page_view")
    is_purchase = is_event("purchase")
    # Sum as decimal so the result is exact and independent of input row order.
    millis = col("engagement_time_msec").cast("decimal(20, 0)")
    consented_millis = when(has_consent, millis).otherwise(0)
    facts = mart.groupBy(*SESSION_ROW_KEY).agg(
        mixes_anonymous_and_identified().alias("has_registration_mid_session"),
        lit(False).alias("has_source_change"),
        count_if(has_consent & is_page_view).alias("page_views"),
        count_if(has_consent & is_purchase).alias("purchases"),
        (F.sum(consented_millis).cast("double") / 1000).alias("engagement_time_sec"),
        count_if(is_page_view).alias("page_views_total"),
        count_if(is_purchase).alias("purchases_total"),
        (F.sum(millis).cast("double") / 1000).alias("engagement_time_sec_total"),
        F.min("event_timestamp").alias("session_start_timestamp"),
        F.max("event_timestamp").alias("session_end_timestamp"),
        bool_or("is_active_user").alias("is_active_session"),
    )
    if source_change == "row":
        return facts
    source_counts = mart.groupBy(*SESSION_KEY).agg(
        count_distinct("session_source").alias("sources")
    )
    joined = join_null_safe(
        facts, source_counts.filter("sources > 1"), SESSION_KEY, "left"
    )
    return joined.withColumn("has_source_change", isnotnull("sources")).drop("sources")


def first_events(mart: DataFrame) -> DataFrame:
    """Return the first event of each session, across dates.

    A visitor's events with a null session id are treated as one session.
    """
    return first_per_key(mart, SESSION_KEY[::-1], EVENT_ORDER)


def source_changes(mart: DataFrame) -> DataFrame:
    """Return the first source, last source and change count for sessions with multiple sources."""
    sortable_source = struct(*EVENT_ORDER, "session_source")
    attributed_events = mart.filter(all_not_null(*SESSION_KEY, "session_source"))
    hits = with_running_aggregates(
        attributed_events.select(*SESSION_KEY, *EVENT_ORDER, "session_source"),
        SESSION_KEY,
        EVENT_ORDER,
        {"previous": RunningAggregate(F.max, sortable_source)},
    )
    changes = hits.filter(
        ~col("previous.session_source").eqNullSafe(col("session_source"))
    )
    sessions = changes.groupBy(*SESSION_KEY).agg(
        count_distinct("session_source").alias("source_count"),
        F.min(sortable_source)["session_source"].alias("first_source"),
        F.max(sortable_source)["session_source"].alias("last_source"),
        count("previous").alias("changes"),
    )
    return sessions.filter("source_count > 1")


def whole_sessions(mart: DataFrame) -> DataFrame:
    """Return one row per session, even if its fact rows span multiple dates or channels."""
    sort_key = struct(*EVENT_ORDER)
    attribution_sort_key = when(all_not_null("session_source"), sort_key)
    view_sort_key = when(
        is_event("page_view") & all_not_null("page_location"), sort_key
    )
    first_touch = min_by(
        struct("session_source", "session_medium"), attribution_sort_key
    )
    duration = seconds_between(F.min("event_timestamp"), F.max("event_timestamp"))
    by_session = mart.filter(all_not_null(*SESSION_KEY)).groupBy(*SESSION_KEY)
    return by_session.agg(
        F.min("event_date").alias("start_date"),
        F.max("event_date").alias("end_date"),
        count("*").alias("events"),
        count_distinct(struct("event_date", *CHANNEL_COLUMNS)).alias("fact_rows"),
        duration.alias("duration_sec"),
        first_touch["session_source"].alias("session_source"),
        first_touch["session_medium"].alias("session_medium"),
        min_by("page_location", view_sort_key).alias("landing_page"),
        max_by("page_location", view_sort_key).alias("exit_page"),
        count_if(is_event("purchase")).alias("purchases"),
    )
