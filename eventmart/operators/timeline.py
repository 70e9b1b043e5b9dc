"""Skew-tolerant running aggregates over each visitor's or session's timeline.

A window partitioned by visitor would send all hits of a hard-coded ID to one task, and bucketing
by time would not help with bursts or constant timestamps. Instead, rows are range-partitioned into
equal-sized slices. Only one partial aggregate per slice is shuffled by key, and each slice receives
the aggregate of the preceding (or following) slices as one carry-over row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from eventmart.runtime import materialize

SLICE = "_slice"


def cut_into_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows and add a ``SLICE`` ID that is non-decreasing in each key's ``order``.

    There are at most as many slices as shuffle partitions, and most keys fit in one. Rows that tie
    on ``order`` share a slice, so it should have few ties. Range boundaries are sampled, which is
    why the result is materialized; pass only the required columns.
    """
    partitioned = rows.repartitionByRange(xxhash64(*keys), *keys, *order)
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def repartition_by_slice(
    sliced: DataFrame, extra_rows: DataFrame | None = None
) -> DataFrame:
    """Give each slice its own partition for a window. Hashing could co-locate hot key slices."""
    rows = (
        sliced
        if extra_rows is None
        else sliced.unionByName(extra_rows, allowMissingColumns=True)
    )
    return rows.repartitionById(max(sliced.rdd.getNumPartitions(), 1), SLICE)


@dataclass(frozen=True)
class RunningAggregate:
    """Defines ``aggregate(value)`` over the rows strictly before or after the current row.

    The aggregate must be able to merge its own partial results, as ``F.min``, ``F.max`` and
    ``F.sum`` can. For an as-of lookup, take the maximum of a struct that starts with the timestamp.
    """

    aggregate: Callable[[str], Column]
    value: Column
    after: bool = False


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    """Add a column per measure, which is null if no preceding (or following) row has a value."""

    def build_window_columns(
        partition_by: Sequence[str],
        order_prefix: Sequence[Column],
        order_by: Sequence[str],
    ):
        columns = {}
        for name, measure in measures.items():
            direction = desc if measure.after else asc
            window = Window.partitionBy(*partition_by).orderBy(
                *order_prefix, *map(direction, order_by)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            columns[name] = measure.aggregate(name).over(frame)
        return columns

    values = {name: measure.value for name, measure in measures.items()}
    sliced = cut_into_slices(rows, keys, order).withColumns(values)
    carry_over = (
        _filter_boundary_keys(sliced, keys)
        .groupBy(*keys, SLICE)
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
        .withColumns({**build_window_columns(keys, [], [SLICE]), "_carried": lit(True)})
    )
    return (
        repartition_by_slice(sliced, carry_over)
        .withColumns(build_window_columns([*keys, SLICE], [desc("_carried")], order))
        .filter(isnull("_carried"))
        .drop(SLICE, "_carried")
    )


def _filter_boundary_keys(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is last in some slice. Only these keys can span multiple slices."""
    key_hash = xxhash64(*keys)
    boundary_hashes = (
        sliced.groupBy(SLICE).agg(F.max(key_hash).alias("_last")).select("_last")
    )
    # The broadcast size is bounded by the number of shuffle partitions, not the data volume.
    return sliced.join(broadcast(boundary_hashes), key_hash == col("_last"), "semi")
