"""Refresh an event table by upserting deliveries on the event key.

A merge picks up corrections however late they arrive, at the cost of reading the target table.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from eventmart.operators.dedup import (
    SORTABLE_EVENT_KEY,
    in_time_span_of,
    deduplicate_events,
)
from eventmart.operators.flatten import flatten, get_rejected_deliveries
from eventmart.operators.joins import join_null_safe
from eventmart.operators.spread import plan_partitions
from eventmart.periods import datetime_from_micros
from eventmart.plans.erased import exclude_erased_visitors
from eventmart.runtime import run_concurrently
from eventmart.schema import MART_LAYOUT
from eventmart.sources.feeds import Feeds
from eventmart.tables.dated import DateTable
from eventmart.tables.merge import upsert
from eventmart.tables.partitioned import PartitionedTable

# Store each row's source feed so that a provisional row cannot overwrite a final one.
MERGE_LAYOUT = (*MART_LAYOUT, "export_type")


def batch_quarantine_of(table: DateTable) -> PartitionedTable:
    """Return the quarantine table for rows without a valid date in each merged batch."""
    return PartitionedTable(table.spark, table.quarantine_path, "reason")


def upsert_events(
    table: DateTable,
    deliveries: DataFrame,
    batch_id: int,
    layout: Sequence[str] = MERGE_LAYOUT,
    precedence: Sequence[Column | str] = ("export_type",),
) -> list[str]:
    """Deduplicate and upsert a batch, matching across date partitions; return the dates written.

    An incoming row replaces the existing row unless the existing row sorts first by ``precedence``.
    """
    deliveries = exclude_erased_visitors(deliveries, table)

    def merge_events() -> list[str]:
        flat_df = flatten(deliveries)
        events = deduplicate_events(flat_df, layout, spread=plan_partitions(flat_df))
        return upsert(
            table,
            events,
            SORTABLE_EVENT_KEY,
            precedence,
            in_time_span_of,
            _repartition_versions,
        )

    def quarantine_rejected_rows() -> None:
        batch_quarantine_of(table).append_once(
            get_rejected_deliveries(deliveries), batch_id
        )

    written_dates, _ = run_concurrently(
        table.spark, merge_events, quarantine_rejected_rows
    )
    return written_dates


def merge_batch(feeds: Feeds, table: DateTable, batch_no: int) -> list[str]:
    """Merge all deliveries visible in ``feeds``, tagging the written rows with ``batch_no``."""
    deliveries = feeds.both().withColumn("batch_no", lit(batch_no))
    return upsert_events(table, deliveries, batch_no, (*MERGE_LAYOUT, "batch_no"))


def apply_new_deliveries(feeds: Feeds, table: DateTable) -> list[str]:
    """Merge deliveries received since the last call, giving the same result as a full rebuild.

    Only dates with changed rows are written and returned. The watermark (the latest applied
    ``exported_at``) is saved last, so an interrupted run can be retried. Unlike the streaming mart,
    this requires deliveries to become visible atomically and in ``exported_at`` order.
    """
    watermark = table.notes.get("applied_until_micros", 0)
    # Late rows can be in any shard, so stage them to scan the shards once instead of three times.
    staging_context = table.staged if watermark else nullcontext
    with staging_context(_new_deliveries(feeds, table)) as deliveries:
        (new_watermark,) = deliveries.agg(unix_micros(F.max("exported_at"))).first()
        written_dates = upsert_events(table, deliveries, batch_id=watermark)
    if new_watermark is not None:
        table.notes.update(applied_until_micros=new_watermark)
    return written_dates


def find_affected_dates(feeds: Feeds, table: DateTable) -> list[str]:
    """Return the dates whose rows :func:`apply_new_deliveries` could replace, without writing."""
    incoming_keys = flatten(_new_deliveries(feeds, table)).select(*SORTABLE_EVENT_KEY)
    target_df = table.read_all().filter(in_time_span_of(incoming_keys))
    return table.partitions_of(
        join_null_safe(target_df, incoming_keys, SORTABLE_EVENT_KEY, "semi")
    )


def _repartition_versions(versions: DataFrame) -> DataFrame:
    partition_plan = plan_partitions(versions)
    return partition_plan.gather(versions) if partition_plan else versions


def _new_deliveries(feeds: Feeds, table: DateTable) -> DataFrame:
    watermark = table.notes.get("applied_until_micros")
    return (
        feeds if watermark is None else feeds.after(datetime_from_micros(watermark))
    ).both()
