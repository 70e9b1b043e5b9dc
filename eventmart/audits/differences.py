"""Exact diffs between two versions of a table. Comparisons are null-safe and NaN equals NaN."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, isnull, lit, struct, when

from eventmart.models.sessions import session_facts
from eventmart.operators.dedup import SORTABLE_EVENT_KEY
from eventmart.operators.joins import join_null_safe
from eventmart.schema import EVENT_KEY, FLAT_COLUMNS
from eventmart.tables.partitioned import TASK


def drift(
    incremental: DataFrame, rebuilt: DataFrame, columns: Sequence[str] = FLAT_COLUMNS
) -> DataFrame:
    """Return the events that are ``missing``, ``extra`` or ``stale`` in the incremental table.

    If both inputs have a ``TASK`` column, it must come from the same partition plan, and they are
    not reshuffled.
    """
    task_key = {TASK}.intersection(incremental.columns, rebuilt.columns)
    join_keys = (*SORTABLE_EVENT_KEY, "event_date", *task_key)
    value_columns = sorted(set(columns).difference(join_keys))
    mismatches = join_null_safe(
        incremental.select(*join_keys, struct(*value_columns).alias("kept")),
        rebuilt.select(*join_keys, struct(*value_columns).alias("fresh")),
        join_keys,
        "full",
        never_null=task_key,
    ).filter("kept IS DISTINCT FROM fresh")
    status = (
        when(isnull("kept"), "missing")
        .when(isnull("fresh"), "extra")
        .otherwise("stale")
    )
    changed_columns = [
        expr(f"if(kept.{name} <=> fresh.{name}, NULL, '{name}')")
        for name in value_columns
    ]
    return mismatches.select(
        "event_date",
        *EVENT_KEY,
        status.alias("status"),
        when(status == "stale", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


class TableSnapshot(NamedTuple):
    """Point-in-time table state: a ``count`` per date, and rows for dates that may have deletes."""

    counts: DataFrame
    rows: DataFrame


def diff_by_date(before: TableSnapshot, after: TableSnapshot) -> DataFrame:
    """Count rows added and removed for each changed date. An update counts as one of each."""
    parts = (
        before.rows.exceptAll(after.rows).selectExpr("event_date", "1", "0", "0"),
        before.counts.selectExpr("event_date", "0", "count", "0"),
        after.counts.selectExpr("event_date", "0", "0", "count"),
    )
    counts = reduce(DataFrame.union, parts).toDF("event_date", "removed", "old", "new")
    daily_changes = counts.groupBy("event_date").agg(
        expr("sum(new - old + removed) AS rows_added"),
        F.sum("removed").alias("rows_removed"),
        F.sum("new").alias("row_count"),
    )
    return daily_changes.filter("rows_added + rows_removed > 0")


def find_stale_sessions(stored: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the dates on which stored session rows differ from the mart, with the deltas.

    The mart has a longer lookback than the models, so some corrections never propagate to them.
    Start the next model refresh from the earliest date returned.
    """
    expected = session_facts(mart)
    combined = stored.withColumn("side", lit(-1)).unionByName(
        expected.withColumn("side", lit(1))
    )
    mismatches = (
        combined.groupBy(*expected.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
    )
    return mismatches.groupBy("event_date").agg(
        expr("count_if(side < 0) AS outdated_rows"),
        expr("count_if(side > 0) AS missing_rows"),
        expr("sum(side * page_views_total) AS page_views_behind"),
        expr("sum(side * purchases_total) AS purchases_behind"),
    )
