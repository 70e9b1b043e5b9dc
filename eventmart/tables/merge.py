"""Upserts and aggregate merges for partitioned tables.

An upsert first joins on the key columns alone to find partitions with matching source and target
rows. Only those partitions are rewritten. All other rows are appended, so a few backdated events
add a few small files instead of rewriting every date partition they belong to.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from eventmart.operators.joins import join_null_safe
from eventmart.tables.deltas import CombineFn
from eventmart.tables.partitioned import CHANGED_PARTITIONS, TASK, PartitionedTable

# Builds a pruning predicate from the source rows. It must keep all target rows with a matching key.
PruneFn = Callable[[DataFrame], Column]
# May repartition rows to co-locate each key in one ``TASK``, so the write needs no further shuffle.
RepartitionFn = Callable[[DataFrame], DataFrame]


def upsert(
    table: PartitionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column | str] = (),
    prune_fn: PruneFn | None = None,
    repartition_fn: RepartitionFn | None = None,
) -> list[str]:
    """Upsert ``source_df`` into ``table`` by ``keys`` and return the partitions written.

    Both sides must have one row per key, and key comparison is null-safe. The target row is kept
    if it sorts strictly first by ``precedence`` or equals the source row. Unchanged partitions are
    not rewritten. Unless ``keys`` includes the partition column, a match may be in any partition;
    ``prune_fn`` can limit that scan. With ``repartition_fn``, ranking and writing share a single
    shuffle.
    """
    # An interrupted merge is safe to retry: rows it already appended are treated as matches.
    table.declare(source_df.schema)
    table.recover()
    if not table.partitions():
        table.append(source_df)
        return table.partitions()

    with table.staged(source_df) as source_df:
        source_partitions = table.partitions_of(source_df)
        scan_partitions = (
            source_partitions if table.partition_by in keys else table.partitions()
        )
        target_df = table.read_partitions(scan_partitions).filter(
            prune_fn(source_df) if prune_fn else lit(True)
        )
        rewritten_partitions = []
        if matched_partitions := _find_matching_partitions(
            table, target_df, source_df, keys
        ):
            rewritten_partitions = _merge_partitions(
                table, matched_partitions, source_df, keys, precedence, repartition_fn
            )
        if append_partitions := set(source_partitions).difference(matched_partitions):
            table.append(source_df.filter(table.is_in(append_partitions)))
    return sorted(append_partitions.union(rewritten_partitions))


def merge_aggregates_once(
    table: PartitionedTable, df: DataFrame, combine_fn: CombineFn, batch_id: int
) -> None:
    """Merge a batch into a small aggregate table, skipping a retry of the last ``batch_id``.

    All partitions present in ``df`` are re-aggregated in one step, and ``combine_fn`` must not move
    rows outside them. ``df`` is evaluated twice. Use ``add_delta`` for larger tables.
    """
    table.declare(combine_fn(df).schema)
    table.recover()
    last_batch_id = table.notes.get("last_batch_id", -1)
    if batch_id == last_batch_id:
        return
    if batch_id < last_batch_id:
        raise ValueError(
            f"{table.path} is past batch {batch_id}; was the stream's progress lost?"
        )
    if partitions := table.partitions_of(df):
        union_df = table.read_partitions(partitions).unionByName(
            df, allowMissingColumns=True
        )
        table.rewrite(combine_fn(union_df), partitions, last_batch_id=batch_id)


def _merge_partitions(
    table: PartitionedTable,
    partitions: list[str],
    source_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column | str],
    repartition_fn: RepartitionFn | None,
) -> list[str]:
    """Keep the top-ranked source or target row per key and rewrite the partitions that change."""
    target_df = table.read_partitions(partitions)
    updates_df = source_df.filter(table.is_in(partitions)).withColumn("_new", lit(True))
    versions_df = target_df.withColumn("_new", lit(False)).unionByName(
        updates_df.drop(TASK), allowMissingColumns=True
    )
    if repartition_fn:
        versions_df = repartition_fn(versions_df)
    task_cols = [TASK] if TASK in versions_df.columns else []
    window = Window.partitionBy(*keys, *task_cols).orderBy(*precedence, desc("_new"))
    row_struct = struct(*target_df.columns)
    merged_df = versions_df.withColumns(
        {"_rank": row_number().over(window), "_loser": lead(row_struct).over(window)}
    ).filter("_rank = 1")
    is_changed = col("_new") & ~row_struct.eqNullSafe(col("_loser"))
    new_and_old_partitions = array(
        table.partition_by, col("_loser")[table.partition_by]
    )
    changed_partitions = when(is_changed, new_and_old_partitions).alias(
        CHANGED_PARTITIONS
    )
    return table.rewrite(
        merged_df.select(*target_df.columns, *task_cols, changed_partitions)
    )


def _find_matching_partitions(
    table: PartitionedTable,
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
) -> list[str]:
    """Return the source and target partitions that contain rows with matching keys."""
    partition_col = col(table.partition_by)
    matched_df = join_null_safe(
        target_df.select(*keys, partition_col.alias("_from")),
        source_df.select(*keys, partition_col.alias("_to")),
        keys,
    )
    partition_values = explode(array("_from", "_to")).alias(table.partition_by)
    return table.partitions_of(matched_df.select(partition_values))
