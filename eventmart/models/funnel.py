"""Conversion funnel: count the sessions that complete each step in order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    inline,
    lit,
    rand,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventmart.functions.events import is_granted, all_not_null
from eventmart.operators.timeline import SLICE, cut_into_slices, repartition_by_slice
from eventmart.schema import SESSION_KEY

SHOPPING_STEPS = ("page_view", "view_item", "add_to_cart", "begin_checkout", "purchase")
# Approximate daily hit count at which a session is too large to collect into a single row.
LONG_SESSION_HITS = 2**15

# Expected number of sampled hits for a session of that size.
_LONG_SAMPLE = 32
_SESSION_DAY = (*SESSION_KEY, "event_date")
_MEASURES = ("sessions", "sessions_total")


def conversion_funnel(
    mart: DataFrame, steps: Sequence[str] = SHOPPING_STEPS, *, stored: bool = False
) -> DataFrame:
    """Count the sessions that reach each step per date, for consented hits and for all hits.

    Steps with the same timestamp count as being in order. To handle skew, large sessions are split
    into slices rather than collected, which costs three shuffles and a checkpoint. A ``stored`` mart
    is cheap to rescan, so its long sessions are detected first and the rest need only one shuffle.
    """
    if not steps or len(set(steps)) < len(steps):
        raise ValueError("a funnel needs at least one step, and no step twice")
    progress_fn = _compute_progress if stored else _progress_in_slices
    session_progress = progress_fn(_step_hits(mart, steps), len(steps))

    def build_step_struct(step_no: int, step_name: str):
        counts = [
            count_if(col(measure) >= step_no).alias(measure) for measure in _MEASURES
        ]
        return struct(
            lit(step_no).alias("step_no"), lit(step_name).alias("step_name"), *counts
        )

    return (
        session_progress.groupBy("event_date")
        .agg(
            array(*(build_step_struct(*step) for step in enumerate(steps, 1))).alias(
                "steps"
            )
        )
        .filter("steps[0].sessions_total > 0")
        .select("event_date", inline("steps"))
    )


def _step_hits(mart: DataFrame, steps: Sequence[str]) -> DataFrame:
    step_no = array_position(lit(list(steps)), col("event_name")).cast("int")
    hits = mart.filter(
        col("event_name").isin(*steps) & all_not_null(*SESSION_KEY, "event_timestamp")
    )
    return hits.select(
        *_SESSION_DAY,
        "event_timestamp",
        "event_bundle_sequence_id",
        step_no.alias("step"),
        when(is_granted(), step_no).alias("sessions"),
        step_no.alias("sessions_total"),
    )


def _compute_progress(hits: DataFrame, last_step: int) -> DataFrame:
    """Compute each session's furthest steps. Sampling affects only the strategy, not the result."""
    session_hash = xxhash64(*_SESSION_DAY)
    sample_counts = (
        hits.filter(rand(0) < _LONG_SAMPLE / LONG_SESSION_HITS)
        .groupBy(session_hash)
        .count()
    )
    long_session_hashes = [
        key for key, _ in sample_counts.filter(col("count") >= _LONG_SAMPLE).collect()
    ]
    if not long_session_hashes:
        return _progress_single_pass(hits)
    is_long_session = session_hash.isin(*long_session_hashes)
    long_session_progress = _progress_in_slices(hits.filter(is_long_session), last_step)
    return _progress_single_pass(hits.filter(~is_long_session)).unionByName(
        long_session_progress
    )


def _progress_single_pass(hits: DataFrame) -> DataFrame:
    """Compute each session's furthest steps by folding over a sorted array of its hits."""
    sorted_hits = sort_array(
        collect_list(struct("event_timestamp", "step", *_MEASURES))
    )

    def get_furthest_step(measure: str):
        def advance_step(step: Column, hit: Column) -> Column:
            return when(hit[measure] == step + 1, step + 1).otherwise(step)

        return aggregate("path", lit(0), advance_step).alias(measure)

    sessions = hits.groupBy(*_SESSION_DAY).agg(sorted_hits.alias("path"))
    return sessions.select("event_date", *map(get_furthest_step, _MEASURES))


def _progress_in_slices(hits: DataFrame, last_step: int) -> DataFrame:
    """Compute each session's furthest steps, for sessions of any size.

    Each slice of hits is reduced to a small transition table that maps the step reached before the
    slice to the step reached after it. Only these tables, at most one per task, are then composed.
    """
    order_by = ("event_timestamp", "step", "event_bundle_sequence_id")
    sliced_hits = cut_into_slices(hits, _SESSION_DAY, order_by)
    transitions = _progress_per_slice(repartition_by_slice(sliced_hits), last_step)
    sorted_transitions = sort_array(collect_list(struct(SLICE, *_MEASURES)))

    def get_furthest_step(measure: str):
        return aggregate(
            "chain", lit(0), lambda step, transition: get(transition[measure], step)
        )

    sessions = transitions.groupBy(*_SESSION_DAY).agg(sorted_transitions.alias("chain"))
    return sessions.select(
        "event_date", *(get_furthest_step(name).alias(name) for name in _MEASURES)
    )


def _progress_per_slice(hits: DataFrame, last_step: int) -> DataFrame:
    """Build an array per slice and measure that maps each starting step to the resulting step."""

    def get_measure_at_step(step: int, measure: str):
        return when(col("step") == step, col(measure))

    later_hits_window = (
        Window.partitionBy(*_SESSION_DAY, SLICE)
        .orderBy(desc("event_timestamp"), desc("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Work backwards from the last step to compute the furthest step reachable from each hit.
    for step in range(last_step - 1, 0, -1):
        furthest_reachable = {
            name: when(
                get_measure_at_step(step, name).isNotNull(),
                F.max(get_measure_at_step(step + 1, name)).over(later_hits_window),
            )
            for name in _MEASURES
        }
        hits = hits.withColumns(
            {name: coalesce(furthest_reachable[name], name) for name in _MEASURES}
        )

    def build_transition_array(measure: str):
        end_steps = [
            coalesce(F.max(get_measure_at_step(i + 1, measure)), lit(i))
            for i in range(last_step)
        ]
        return array(*end_steps, lit(last_step)).alias(measure)

    return hits.groupBy(*_SESSION_DAY, SLICE).agg(
        *map(build_transition_array, _MEASURES)
    )
