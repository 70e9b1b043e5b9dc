"""Deduplication by key, including selection of each event's highest-priority version."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from eventmart.functions.dates import storage_date
from eventmart.functions.params import param_count
from eventmart.operators.flatten import param_columns
from eventmart.operators.spread import PartitionPlan
from eventmart.schema import (
    DAILY,
    EVENT_KEY,
    FLAT_COLUMNS,
    INTRADAY,
    STRUCT_FIELD_PATHS,
    STRUCT_COLUMNS,
)
from eventmart.tables.partitioned import TASK

# The event key with its most selective column first, so sorts rarely need to compare strings.
SORTABLE_EVENT_KEY = (
    "event_timestamp",
    *(name for name in EVENT_KEY if name != "event_timestamp"),
)

# Maximum number of ranges in a timestamp filter; adjacent days are merged to stay within it.
_TIME_RANGES = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, treating null keys as equal.

    Spark plans this as a window group limit of one on both sides of the shuffle, so even a key
    with billions of rows shuffles only one row per input task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def dedup_order(columns: Sequence[str]) -> list[Column | str]:
    """Return the priority order: daily over intraday, latest delivery, then smallest flat row.

    Tiebreakers stop at the last flat column included in ``columns``. Versions still tied at that
    point are identical to the caller, so the remaining columns need not be read or shuffled.
    """
    nested_columns = [name for name in STRUCT_COLUMNS if name in columns]
    if "event_params" in columns:
        nested_columns = [
            param_count(col("event_params")),
            "event_params",
            *nested_columns,
        ]
    return [
        "export_type",
        desc("exported_at"),
        *_tiebreaker_columns(columns),
        *nested_columns,
    ]


def deduplicate_events(
    flat_df: DataFrame,
    columns: Sequence[str] = FLAT_COLUMNS,
    within: Sequence[str] = (),
    spread: PartitionPlan | None = None,
) -> DataFrame:
    """Return ``columns`` of the highest-priority version per event key and ``within`` group.

    Given a partition plan (``spread``), the result also includes ``TASK`` and can be written
    without another shuffle.
    """
    keys = (*SORTABLE_EVENT_KEY, *within)
    order = dedup_order(columns)
    if spread is None:
        return first_per_key(flat_df, keys, order).select(*columns)
    if spread.heavy_events:
        is_hot = spread.is_heavy_event()
        flat_df = flat_df.filter(~is_hot).unionByName(
            first_per_key(flat_df.filter(is_hot), keys, order)
        )
    tiebreakers = (path.partition(".")[0] for path in _tiebreaker_columns(columns))
    # If event_params is shuffled anyway, re-extract its values afterwards to avoid sending both.
    recomputed = param_columns() if "event_params" in columns else {}
    required = {
        *keys,
        *columns,
        *tiebreakers,
        "event_date",
        "export_type",
        "exported_at",
    } - set(recomputed)
    versions = spread.gather(
        flat_df.select(*(name for name in flat_df.columns if name in required))
    )
    deduplicated = first_per_key(versions.withColumns(recomputed), (*keys, TASK), order)
    return deduplicated.select(*columns, TASK)


def in_time_span_of(events: DataFrame) -> Column:
    """Build a predicate that keeps every version of these events, regardless of its date.

    Timestamp and name are part of the event key, so all versions fall within the events' daily
    min/max bounds on those columns. Parquet statistics can therefore skip most historical data
    before any join, and an outlier timestamp adds only a narrow range of its own.
    """
    timestamp = col("event_timestamp")
    name = col("event_name")
    aggs = [
        F.min(timestamp),
        F.max(timestamp),
        F.min(name),
        F.max(name),
        bool_or(name.isNull()),
    ]
    daily_stats = events.groupBy(when(timestamp.isNotNull(), storage_date())).agg(*aggs)
    daily_stats = daily_stats.toDF(
        "day", "first", "last", "low", "high", "unnamed"
    ).collect()

    def build_predicate(stats: list) -> Column:
        first, last = stats[0]["first"], stats[-1]["last"]
        names = [
            row[bound]
            for row in stats
            for bound in ("low", "high")
            if row[bound] is not None
        ]
        name_matches = name.between(min(names), max(names)) if names else lit(False)
        if any(row.unnamed for row in stats):
            name_matches |= name.isNull()
        return name_matches & (
            timestamp.isNull() if first is None else timestamp.between(first, last)
        )

    dated = sorted(row for row in daily_stats if row.day)
    gap_indices = sorted(
        range(1, len(dated)), key=lambda i: dated[i - 1]["last"] - dated[i]["first"]
    )
    boundaries = sorted({0, *gap_indices[: _TIME_RANGES - 1], len(dated)})
    ranges = [dated[start:end] for start, end in pairwise(boundaries)]
    ranges += [[row] for row in daily_stats if not row.day]
    return reduce(operator.or_, map(build_predicate, ranges), lit(False))


def find_duplicate_events(flat_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicated events with their count per feed and the retained version's ``columns``."""
    _, _, *tiebreakers = dedup_order(columns)
    version = struct(
        "export_type",
        bitwise_not(unix_micros("exported_at")).alias("age"),
        *tiebreakers,
        struct("export_type", "exported_at", *columns).alias("shown"),
    )
    events = flat_df.groupBy(*SORTABLE_EVENT_KEY).agg(
        count_if(col("export_type") == DAILY).alias("daily_copies"),
        count_if(col("export_type") == INTRADAY).alias("intraday_copies"),
        F.min(version).alias("winner"),
    )
    return events.filter("daily_copies + intraday_copies > 1").select(
        *EVENT_KEY, "daily_copies", "intraday_copies", "winner.shown.*"
    )


def _tiebreaker_columns(columns: Sequence[str]) -> list[str]:
    """Return the tiebreaker columns, using nested field paths for structs listed in ``columns``."""
    nested_paths = {
        name: path
        for name, path in STRUCT_FIELD_PATHS.items()
        if path.partition(".")[0] in columns
    }
    tiebreakers = [name for name in FLAT_COLUMNS if name not in EVENT_KEY]
    if "event_params" not in columns:
        while tiebreakers and tiebreakers[-1] not in (*columns, *nested_paths):
            tiebreakers.pop()
    return [nested_paths.get(name, name) for name in tiebreakers]
