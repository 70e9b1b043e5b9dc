"""Source mixing with weights that vary over the course of training.

A schedule assigns each source a weight curve over training time, which runs from 0 to 1. The area
under the curve determines the source's share of the word budget, and the cumulative area (CDF)
determines how much of it should be consumed by a given time. Inverting the CDF gives each
occurrence of a document a position; sorting by position interleaves the sources as scheduled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from eventmart.llm.arrays import count_below, let, running_totals
from eventmart.llm.documents import WORD, text_or_empty
from eventmart.operators.joins import join_null_safe
from eventmart.operators.timeline import RunningAggregate, with_running_aggregates
from eventmart.runtime import materialize

_ROW_KEY = ["name_hash", "text_hash"]


def round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign curves to sources round-robin, ordering sources by code point with nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = _running_sums(sources, ["unnamed", "source"], rank=lit(1))
    curve_array = array(*(lit([float(weight) for weight in curve]) for curve in curves))
    curve_index = (col("rank") % len(curves)).cast("int")
    return ranked.select("source", get(curve_array, curve_index).alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled, and its positions in the training order.

    ``schedule`` holds each ``source``'s ``weights`` at evenly spaced times, linearly interpolated.
    ``budget`` times the corpus word count is allocated to sources by mean weight. Each is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed by weight. A source's
    rows are shuffled using ``seed`` and sampled in that order every epoch. Documents are never
    split, so a source's word count differs from its target by at most half a document.

    Each output row has ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, the row's ``positions``, and two hashes that form its key. A null source is treated
    as its own source, and duplicate rows count separately. Rows with null text or no words are
    never sampled, nor are sources missing from the schedule. Null and negative weights count as 0.
    If a source has several curves, the lexicographically greatest is used.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size"), *_row_key())
    )
    sources = materialize(
        _allocate_source_targets(doc_sizes, schedule, budget, max_epochs)
    )

    with_sort_key = doc_sizes.withColumn("draw", xxhash64(lit(seed), *_ROW_KEY))
    # Add a tiebreaker: duplicate rows share a sort key, and there may be too many for one task.
    numbered = with_sort_key.withColumn("copy", monotonically_increasing_id())
    aggregates = {"before": RunningAggregate(F.sum, col("size"))}
    with_offsets = with_running_aggregates(
        numbered, ["source"], ["draw", "copy"], aggregates
    )

    # Schedule each occurrence where the source's cumulative quota reaches the document's midpoint.
    midpoint = coalesce("before", lit(0)) + col("size") / 2
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: midpoint + epoch * col("source_size"),
    )
    in_budget = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        in_budget, lambda offset: _inverse_cdf(offset / col("target"))
    )
    return join_null_safe(with_offsets, sources, ["source"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
        *_ROW_KEY
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in the plan, globally sorted by position.

    Rows with the same ID, source and text are interchangeable. Ties are broken by row key.
    """
    occurrences = materialize(
        plan.select(*_ROW_KEY, explode("positions").alias("position"))
    )
    unique_docs = docs.select(*_row_key(), struct("*").alias("row")).dropDuplicates(
        _ROW_KEY
    )
    return (
        unique_docs.join(occurrences, _ROW_KEY)
        .orderBy("position", *_ROW_KEY)
        .select("row.*")
    )


def _row_key() -> list[Column]:
    name_hash = xxhash64("doc_id", isnull("source"), "source")
    text_hash = xxhash64("text")
    return [name_hash.alias("name_hash"), text_hash.alias("text_hash")]


def _running_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add sums over all preceding rows. There may be too many sources for a plain window."""
    aggregates = {
        name: RunningAggregate(F.sum, value) for name, value in values.items()
    }
    summed = with_running_aggregates(
        df.withColumn("all", lit(0)), ["all"], order_by, aggregates
    )
    return summed.drop("all").fillna(0, list(values))


def _allocate_source_targets(
    doc_sizes: DataFrame, schedule: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's curve, ``source_size`` and ``target``, allocated by water-filling.

    Sources saturate in order of cap per unit of weight. Treating any prefix of them as saturated
    gives a candidate level (words per unit of weight) for the rest; the true level is the maximum.
    """
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight")
    cap = max_epochs * col("source_size")
    sources = materialize(
        join_null_safe(sizes, _integrate_schedule(schedule), ["source"], "left").fillna(
            0, ["weight"]
        )
    )
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    active_sources = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    prefix_sums = _running_sums(
        active_sources, ["full_at", "source"], used=cap, settled=weight
    )
    candidate_level = try_divide(
        budget * lit(total_words) - col("used"), total_weight - col("settled")
    )
    level = prefix_sums.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", least(cap.cast("double"), level * weight))


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's ``weights``, cumulative ``areas`` per segment, and mean ``weight``."""
    clamped = transform(
        F.max("weights"), lambda w: greatest(w.cast("double"), lit(0.0))
    )
    constant = array_repeat(coalesce(get(clamped, 0), lit(0.0)), 2)
    curves = schedule.groupBy("source").agg(
        when(size(clamped) > 1, clamped).otherwise(constant).alias("weights")
    )
    n_segments = size("weights") - 1
    trapezoids = zip_with(
        F.slice("weights", 1, n_segments),
        F.slice("weights", 2, n_segments),
        lambda a, b: (a + b) / 2,
    )
    return curves.withColumn("areas", running_totals(trapezoids)).withColumn(
        "weight", element_at("areas", -1) / n_segments
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Return the time at which the area under ``weights`` reaches ``fraction`` of the total."""
    target_area = fraction * element_at("areas", -1)

    def solve_in_segment(segment: Column) -> Column:
        remaining = target_area - coalesce(get("areas", segment - 1), lit(0.0))
        w0 = get("weights", segment)
        w1 = get("weights", segment + 1)
        # Solve w0 * x + (w1 - w0) * x**2 / 2 = remaining, in a form that also handles zero slope.
        weight_at_x = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remaining, lit(0.0)))
        x = coalesce(try_divide(2 * remaining, w0 + weight_at_x), lit(0.0))
        return (segment + x) / size("areas")

    return let(count_below(col("areas"), target_area), solve_in_segment)
