"""Permanently delete visitor data from a warehouse's files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from eventmart.checks.suite import results_table
from eventmart.models.visitors import visitor_bucket
from eventmart.plans.erased import erased_visitors, filter_by_visitors
from eventmart.plans.merging import batch_quarantine_of
from eventmart.plans.overwrite import quarantine_of
from eventmart.plans.reports import build_reports, stored_reports
from eventmart.plans.warehouse import TABLE_CLUSTERING, Warehouse
from eventmart.runtime import run_concurrently
from eventmart.tables import files
from eventmart.tables.partitioned import PartitionedTable, mark_prepartitioned

# Broadcast lists of up to this many IDs to avoid shuffling stored rows during deletion.
BROADCAST_IDS = 1_000_000


def erase_visitors(
    warehouse: Warehouse, visitors: DataFrame
) -> dict[str, dict[str, int]]:
    """Delete all rows for these ``user_pseudo_id`` values; return counts by table and partition.

    Covers event tables, models, quarantine tables and saved check results. Only partitions with
    matching rows are rewritten. Stored reports are rebuilt, while the funnel and cohort tables
    contain no visitor IDs and keep their counts. IDs must match exactly; nulls are ignored.

    IDs are added to the suppression list first, so later loads cannot reintroduce them. Every call
    processes the whole list, so it also completes any interrupted erasure.
    """
    erased_table = erased_visitors(warehouse.spark, warehouse.root)
    _record_erased_visitors(erased_table, visitors)
    tables = _tables_with_visitors(warehouse)
    erased_ids = erased_table.read_all()
    should_broadcast = erased_ids.count() <= BROADCAST_IDS
    delete_tasks = [
        partial(_delete_visitor_rows, table, erased_ids, should_broadcast)
        for table in tables.values()
    ]
    deleted_counts = dict(zip(tables, run_concurrently(warehouse.spark, *delete_tasks)))
    if erased_table.notes.get("awaiting_reports"):
        if reports := stored_reports(warehouse):
            build_reports(warehouse, reports)
        erased_table.notes.update(awaiting_reports=None)
    return deleted_counts


def _record_erased_visitors(
    erased_table: PartitionedTable, visitors: DataFrame
) -> None:
    ids = visitors.select(col("user_pseudo_id").cast("string")).dropna().distinct()
    ids = ids.withColumn(erased_table.partition_by, visitor_bucket())
    erased_table.declare(ids.schema)
    with erased_table.staged(
        filter_by_visitors(ids, erased_table.read_all(), "anti")
    ) as new_ids:
        if not new_ids.isEmpty():
            erased_table.notes.update(awaiting_reports=True)
            erased_table.append(new_ids)


def _tables_with_visitors(warehouse: Warehouse) -> dict[str, PartitionedTable]:
    spark, tables = warehouse.spark, {}
    for name in TABLE_CLUSTERING:
        get_quarantine = batch_quarantine_of if name == "merged" else quarantine_of
        tables[name] = warehouse.table(name)
        tables[f"{name}_quarantine"] = get_quarantine(tables[name])
    for name in files.list_names(spark, warehouse.check_results):
        tables[f"checks/{name}"] = results_table(spark, warehouse.check_results, name)
    return {
        name: table
        for name, table in tables.items()
        if table.exists() and "user_pseudo_id" in table.schema().names
    }


def _delete_visitor_rows(
    table: PartitionedTable, visitors: DataFrame, is_short: bool
) -> dict[str, int]:
    """Find affected partitions by scanning only the visitor column, then rewrite only those."""
    table.recover()
    if is_short:
        visitors = broadcast(visitors)
    matched_df = filter_by_visitors(table.read_all(), visitors, "semi")
    counts = dict(
        matched_df.groupBy(col(table.partition_by).cast("string")).count().collect()
    )
    if counts:
        retained_df = filter_by_visitors(
            table.read_partitions(counts), visitors, "anti"
        )
        table.rewrite(
            mark_prepartitioned(retained_df) if is_short else retained_df, counts
        )
    return counts
