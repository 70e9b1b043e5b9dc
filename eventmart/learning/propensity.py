"""Predict each session's purchase probability from features available at session start."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from eventmart.functions.dates import date_literal
from eventmart.functions.events import is_event, all_not_null
from eventmart.learning.classifier import with_probability
from eventmart.operators.timeline import RunningAggregate, with_running_aggregates
from eventmart.runtime import materialize
from eventmart.schema import EVENT_ORDER, SESSION_KEY

OPENING_FEATURES = ("session_source", "session_medium", "device_category")

# Maps each history feature to an event; the feature counts prior sessions with that event.
MILESTONES = {"carts": "add_to_cart", "purchases": "purchase"}


def purchase_propensity(mart: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows dated before ``cutoff`` and score sessions that start on or after it.

    Features use only the session's first event and the visitor's strictly earlier activity.
    """
    # Use rates instead of counts so an ID with a huge session count is not an extreme outlier.
    # The smoothing constants give a new visitor a cart rate of 1/5 and a purchase rate of 1/10.
    features = {
        "has_bought": col("purchases") > 0,
        "cart_rate": expr("ln((carts + 1) / (sessions + 5))"),
        "purchase_rate": expr("ln((purchases + 1) / (sessions + 10))"),
    }
    sessions = materialize(
        _with_history(_build_session_examples(mart, cutoff)).withColumns(features)
    )
    scored = with_probability(
        sessions.filter("is_training"),
        sessions.filter(
            ~col("is_training") & (col("start_date") >= date_literal(cutoff))
        ),
        [*OPENING_FEATURES, *features],
        outcome="purchased",
        prior_strength=3,
    )
    return scored.select(*SESSION_KEY, "start_date", "purchased", "probability")


def _build_session_examples(mart: DataFrame, cutoff: date) -> DataFrame:
    """Build a scoring row per session from all events, and a training row from pre-cutoff ones."""
    event_time = col("event_timestamp")
    min_inputs = {
        "start_date": col("event_date"),
        "opening": struct(*EVENT_ORDER, *OPENING_FEATURES),
        "sessions": event_time,
        **{
            name: when(is_event(event), event_time)
            for name, event in MILESTONES.items()
        },
    }
    is_before_cutoff = (col("event_date") < date_literal(cutoff)).alias("is_early")
    return (
        mart.filter(all_not_null(*SESSION_KEY, "event_timestamp"))
        .groupBy(*SESSION_KEY[::-1], is_before_cutoff)
        .agg(*(F.min(value).alias(name) for name, value in min_inputs.items()))
        .withColumn(
            "is_training", explode(array_distinct(array(lit(False), "is_early")))
        )
        .groupBy(*SESSION_KEY[::-1], "is_training")
        .agg(*(F.min(name).alias(name) for name in min_inputs))
    )


def _with_history(sessions: DataFrame) -> DataFrame:
    """Add the visitor's prior session and milestone counts as of each session's start."""
    count_cols = ("sessions", *MILESTONES)
    # The null-milestone row captures the running counts at session start. It sorts before
    # milestones with the same timestamp, so only strictly earlier ones are counted.
    timeline_entries = [
        struct(
            col(name or "sessions").alias("event_timestamp"),
            lit(name).alias("milestone"),
        )
        for name in (None, *count_cols)
    ]
    timeline = sessions.select(
        *SESSION_KEY,
        "is_training",
        "start_date",
        *(f"opening.{name}" for name in OPENING_FEATURES),
        all_not_null("purchases").alias("purchased"),
        inline(array(*timeline_entries)),
    ).filter(all_not_null("event_timestamp"))
    counts = {
        name: RunningAggregate(F.sum, (col("milestone") == name).cast("long"))
        for name in count_cols
    }
    keys = ["user_pseudo_id", "is_training"]
    order_by = ["event_timestamp", "milestone", "ga_session_id"]
    starts = with_running_aggregates(timeline, keys, order_by, counts).filter(
        isnull("milestone")
    )
    return starts.fillna(0, count_cols)
