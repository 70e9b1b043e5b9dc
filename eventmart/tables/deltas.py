"""Merge-on-read aggregate tables that append each batch as a delta.

A batch writes only its own rows, regardless of table size. Partitions with a high ratio of delta
rows are compacted periodically, which keeps write amplification low.

``combine_fn`` aggregates to one row per key. It must accept its own output and must not move rows
to partitions absent from its input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from eventmart.tables.partitioned import PartitionedTable

CombineFn = Callable[[DataFrame], DataFrame]

SETTLE_EVERY_BATCHES = 16
COMPACTION_DELTA_RATIO = 0.2


def add_delta(
    table: PartitionedTable,
    rows: DataFrame,
    combine_fn: CombineFn,
    batch_id: int | None = None,
) -> None:
    """Append a batch as a delta. A retry with the same ``batch_id`` replaces the earlier attempt.

    ``batch_id`` can be omitted if duplicates do not affect ``combine_fn``, as with min and max.
    """
    last_batch_id = table.notes.get("last_batch_id", -1)
    batch_id = last_batch_id + 1 if batch_id is None else batch_id
    if batch_id < last_batch_id:
        raise ValueError(
            f"{table.path} is past batch {batch_id}; was the stream's progress lost?"
        )
    # Compact only at the start of a new batch, when stored batches can no longer be retried.
    if 0 <= last_batch_id < batch_id and batch_id % SETTLE_EVERY_BATCHES == 0:
        _compact_deltas(table, combine_fn)
    table.append_once(combine_fn(rows), batch_id)


def read_combined(table: PartitionedTable, combine_fn: CombineFn) -> DataFrame:
    """Return one merged row per key. Key filters, including partition filters, still push down."""
    return combine_fn(table.read_all().drop("batch_id"))


def _compact_deltas(table: PartitionedTable, combine_fn: CombineFn) -> None:
    table.recover()
    delta_partitions = table.partitions_of(
        table.read_all().filter("batch_id IS NOT NULL")
    )
    delta_ratios = table.read_partitions(delta_partitions).groupBy(table.partition_by)
    delta_ratios = delta_ratios.agg((count("batch_id") / count("*")).alias("share"))
    if to_compact := table.partitions_of(
        delta_ratios.filter(col("share") >= COMPACTION_DELTA_RATIO)
    ):
        table.rewrite(
            combine_fn(table.read_partitions(to_compact).drop("batch_id")), to_compact
        )
