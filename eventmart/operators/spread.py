"""Partition events so that a single shuffle serves both deduplication and the write.

Hash partitioning on the event key co-locates versions but scatters every date across all
partitions, so writing needs a second shuffle. Here the partition still depends only on the key,
but holds a few whole days or part of one. A visitor's hits are also adjacent in the shuffle, which
greatly improves compression.
"""

from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    rand,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from eventmart.functions.dates import storage_date
from eventmart.operators.packing import shuffle_packed
from eventmart.runtime import (
    ADVISORY_PARTITION_SIZE_KEY,
    SHUFFLE_EXPANSION_FACTOR,
    fits_one_task,
    get_conf_bytes,
)
from eventmart.schema import EVENT_KEY
from eventmart.tables.partitioned import CLUSTER_GROUPS, TASK

# Conservative size estimate per shuffled event; converts the advisory partition size to rows.
_EVENT_BYTES = 256
# Event names below this fraction of a day's rows are co-located, so they end up in few files.
_RARE_NAME_FRACTION = 0.02
# A visitor-day or a single event is a hot key once it reaches this fraction of a partition's rows.
_HOT_KEY_FRACTION = 1 / 8
# Expected number of sampled rows for a key at that threshold.
_HOT_KEY_SAMPLE_ROWS = 32
# These vary per hit. Placing them last gives consecutive rows a common prefix.
_HIT_LEVEL_COLUMNS = (
    "event_name",
    "page_title",
    "page_location",
    "page_referrer",
    "event_params",
    "exported_at",
    "event_bundle_sequence_id",
    "event_timestamp",
    "event_previous_timestamp",
    "engagement_time_msec",
)


@dataclass(frozen=True)
class PartitionPlan:
    """Assigns each event to one of ``tasks`` shuffle partitions.

    ``stretches`` maps each day and event name bucket to a range of row numbers, and the visitor
    hash selects an event's position in that range. Hot visitors use the full event key hash
    instead, which splits them across partitions. Hot visitors and events are stored as hashes.
    """

    tasks: int
    task_rows: int
    stretches: DataFrame
    heavy_visitors: frozenset[int]
    heavy_events: frozenset[int]

    def is_heavy_event(self) -> Column:
        """Return a predicate for hot event keys, which should be deduplicated before shuffling."""
        return _event_key_hash().isin(*self.heavy_events)

    def gather(self, events: DataFrame) -> DataFrame:
        """Repartition flat rows to co-locate event versions, adding the partition ID as ``TASK``.

        Packing the string columns prevents column pruning, so pass only the required columns.
        """
        row_hash = when(
            _visitor().isin(*self.heavy_visitors), _event_key_hash()
        ).otherwise(_visitor())
        position = col("_first") + pmod(row_hash, col("_rows"))
        partition_id = coalesce(
            position / self.task_rows, pmod(row_hash, lit(self.tasks))
        ).cast("int")
        stable_cols = [
            name for name in events.columns if name not in (*_HIT_LEVEL_COLUMNS, TASK)
        ]
        hit_cols = [name for name in _HIT_LEVEL_COLUMNS if name in events.columns]
        # The broadcast size is bounded by the number of days and name buckets, not the row count.
        assigned = (
            events.withColumns(_day_and_group())
            .join(broadcast(self.stretches), ["_day", "_group"], "left")
            .select(
                partition_id.alias(TASK),
                _visitor().alias("_visitor"),
                *stable_cols,
                *hit_cols
            )
        )
        return shuffle_packed(assigned, self._send).drop("_visitor")

    def _send(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions("_visitor", "event_timestamp")
            # Always true, but prevents the optimizer from eliminating the sort ahead of a join.
            .filter(spark_partition_id() >= 0).repartitionById(self.tasks, TASK)
        )


def plan_partitions(events: DataFrame) -> PartitionPlan | None:
    """Plan partitions in one scan of the event key. Return ``None`` if too small to benefit."""
    if fits_one_task(events, SHUFFLE_EXPANSION_FACTOR):
        return None
    spark = events.sparkSession
    max_rows = ceil(get_conf_bytes(spark, ADVISORY_PARTITION_SIZE_KEY) / _EVENT_BYTES)
    hot_key_threshold = ceil(max_rows * _HOT_KEY_FRACTION)
    key_stats = _collect_key_stats(events, hot_key_threshold).collect()
    sizes = sorted(
        (day, bucket, size)
        for day, bucket, _, _, size in key_stats
        if bucket is not None
    )
    if not sizes:
        return None
    rows_per_core = ceil(
        sum(size for *_, size in sizes) / spark.sparkContext.defaultParallelism
    )
    rows_per_task = min(max_rows, max(rows_per_core, hot_key_threshold))
    row_ranges, end = _assign_row_ranges(sizes, rows_per_task)
    return PartitionPlan(
        tasks=ceil(end / rows_per_task),
        task_rows=rows_per_task,
        stretches=spark.createDataFrame(pa.Table.from_pylist(row_ranges)),
        heavy_visitors=frozenset(row.visitor for row in key_stats) - {None},
        heavy_events=frozenset(row.event for row in key_stats) - {None},
    )


def _visitor() -> Column:
    return xxhash64("user_pseudo_id")


def _event_key_hash() -> Column:
    return xxhash64(*EVENT_KEY)


def _day_and_group() -> dict[str, Column]:
    bucket = pmod(xxhash64("event_name"), lit(CLUSTER_GROUPS))
    return {"_day": unix_date(storage_date()).cast("long"), "_group": bucket}


def _collect_key_stats(events: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Count rows per day and name bucket, and detect hot visitors and events by sampling."""
    keys = events.select(*EVENT_KEY).withColumns(
        {
            **_day_and_group(),
            "sampled": rand(0) < _HOT_KEY_SAMPLE_ROWS / hot_key_threshold,
        }
    )
    visitor = when(col("sampled"), _visitor()).alias("visitor")
    event = when(col("sampled"), _event_key_hash()).alias("event")
    grouping_sets = [("_day", "_group"), ("_day", "visitor"), ("event",)]
    is_hot = coalesce("visitor", "event").isNotNull() & (
        col("rows") >= _HOT_KEY_SAMPLE_ROWS
    )
    return (
        keys.groupBy("_day", "_group", visitor, event)
        .count()
        .groupingSets(grouping_sets, "_day", "_group", "visitor", "event")
        .agg(F.sum("count").alias("rows"))
        .filter(isnotnull("_group") | is_hot)
    )


def _assign_row_ranges(
    sizes: list[tuple[int, int, int]], rows_per_task: int
) -> tuple[list[dict], int]:
    """Return row ranges per day and bucket, and the end offset. Frequent names share a range."""
    row_ranges, end = [], 0
    for day, day_sizes in groupby(sizes, itemgetter(0)):
        counts = {bucket: size for _, bucket, size in day_sizes}
        day_rows, remaining_capacity = sum(counts.values()), -end % rows_per_task
        if day_rows > remaining_capacity:
            end += remaining_capacity
        rare_buckets = [
            bucket
            for bucket, size in counts.items()
            if size < day_rows * _RARE_NAME_FRACTION
        ]
        for buckets in (
            counts.keys() - rare_buckets,
            *([bucket] for bucket in rare_buckets),
        ):
            size = sum(counts[bucket] for bucket in buckets)
            row_ranges += [
                dict(_day=day, _group=bucket, _first=end, _rows=size)
                for bucket in buckets
            ]
            end += size
    return row_ranges, end
