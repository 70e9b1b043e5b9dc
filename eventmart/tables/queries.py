"""Predefined queries that write the flattened daily feed to a table and read it back."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from eventmart.operators.flatten import flatten, unnest
from eventmart.runtime import new_scratch_path
from eventmart.schema import CHECKPOINT_LAYOUT, MART_LAYOUT
from eventmart.sources.feeds import FeedTables
from eventmart.tables.dated import DateTable


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened daily feed, including duplicates, and read it back.

    The table is partitioned by date and clustered by event name.
    """
    table = DateTable(
        spark, new_scratch_path(spark, "events"), cluster_by=("event_name",)
    )
    events_df = flatten(FeedTables(spark, data_dir).daily())
    table.replace_window(events_df.select(*MART_LAYOUT), start=None)
    return unnest(table.read_all())


def sink_append(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[date] = (date(2024, 1, 23),),
) -> DataFrame:
    """Append each batch of deliveries to a log table and return row counts by date and batch."""
    table = DateTable(
        spark, new_scratch_path(spark, "events"), cluster_by=("event_name",)
    )
    for batch_no, batch in enumerate(FeedTables(spark, data_dir).split(*batch_ends)):
        events_df = flatten(batch.daily())
        table.append(
            events_df.select(*CHECKPOINT_LAYOUT, lit(batch_no).alias("batch_no"))
        )
    return (
        table.read_all()
        .groupBy("event_date", "batch_no")
        .agg(count("*").alias("row_count"))
    )
