"""Raw feed audits: row validation, and schema drift and profiling of event parameters."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    get,
    inline,
    length,
    posexplode,
    sort_array,
    when,
)

from eventmart.functions.dates import date_literal, parse_compact_date
from eventmart.functions.events import is_event
from eventmart.functions.params import value_slot
from eventmart.operators.joins import join_null_safe
from eventmart.periods import ALL_DATES, DateWindow
from eventmart.runtime import materialize
from eventmart.schema import INTEGER_PARAMS, TEXT_PARAMS
from eventmart.sources.feeds import Feeds
from eventmart.tables.dated import DateTable


def validation_errors() -> Column:
    """Return the reasons a row would fail a refresh or silently lose a value (empty if valid)."""
    params = col("event_params")
    event_date = parse_compact_date(col("event_date"))
    known_keys = F.filter(
        params["key"], lambda key: key.isin(*TEXT_PARAMS, *INTEGER_PARAMS)
    )

    def has_type_mismatch(entry: Column) -> Column:
        has_text = entry["value"]["string_value"].isNotNull()
        has_integer = entry["value"]["int_value"].isNotNull()
        missing_integer = ~has_integer & entry["key"].isin(*INTEGER_PARAMS)
        return when(has_text, missing_integer).otherwise(
            has_integer & entry["key"].isin(*TEXT_PARAMS)
        )

    rules = {
        "bad_date": event_date.isNull(),
        "stray_date": event_date != col("shard_date"),
        "repeated_param": array_size(known_keys)
        > array_size(array_distinct(known_keys)),
        "wrong_slot": exists(params, has_type_mismatch),
    }
    return array_compact(
        array(*(when(failed, reason) for reason, failed in rules.items()))
    )


def validate_exports(
    feeds: Feeds, quarantine: DateTable, shards: DateWindow = ALL_DATES
) -> DataFrame:
    """Quarantine the shards' invalid rows with all columns, and count them by shard and reason."""
    deliveries = feeds.both(shards)
    invalid_rows = deliveries.withColumn("reasons", validation_errors()).filter(
        array_size("reasons") > 0
    )
    quarantine.replace(invalid_rows, quarantine.dates_in(shards))

    shard_key = ["export_type", "shard_date"]
    error_counts = (
        quarantine.read_partitions(quarantine.dates_in(shards))
        .select(*shard_key, explode("reasons").alias("reason"))
        .groupBy(*shard_key, "reason")
        .agg(count("*").alias("bad_rows"))
    )
    return error_counts.join(
        deliveries.groupBy(*shard_key).agg(count("*").alias("shard_rows")), shard_key
    )


def summarize_quarantine(rejected: DataFrame) -> DataFrame:
    """Count the rows and purchases missing from a table because its loads rejected them."""
    grouped = rejected.groupBy(
        "shard_date", "reason", col("event_date").alias("date_text")
    )
    return grouped.agg(
        count("*").alias("row_count"), count_if(is_event("purchase")).alias("purchases")
    )


def schema_drift(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Return parameter keys and slots seen in the run date's shards or earlier, but not both."""
    return schema_drift_from_counts(param_counts(deliveries), run_date)


def param_counts(deliveries: DataFrame, *group_by: str) -> DataFrame:
    """Count parameter ``entries`` by shard, key, slot and any ``group_by`` columns."""
    entries = deliveries.select(*group_by, "shard_date", inline("event_params"))
    key_and_slot = col("key").alias("param_key"), value_slot(col("value")).alias("slot")
    grouped = entries.filter("key IS NOT NULL").groupBy(
        *group_by, "shard_date", *key_and_slot
    )
    return grouped.agg(count("*").alias("entries"))


def schema_drift_from_counts(counts: DataFrame, run_date: date) -> DataFrame:
    """Compute :func:`schema_drift` from the output of :func:`param_counts`."""
    is_today = col("shard_date") == date_literal(run_date)
    entries = col("entries")
    slot_counts = (
        counts.filter(DateWindow(end=run_date).covers("shard_date"))
        .groupBy("param_key", "slot")
        .agg(
            F.sum(when(is_today, 0).otherwise(entries)).alias("entries_before"),
            F.sum(when(is_today, entries).otherwise(0)).alias("entries_today"),
            F.max("shard_date").alias("last_seen_date"),
        )
    )
    seen_before = col("entries_before") > 0
    seen_today = col("entries_today") > 0
    key_window = Window.partitionBy("param_key")
    return slot_counts.select(
        "param_key",
        "slot",
        when(seen_before, "vanished").otherwise("appeared").alias("change"),
        (
            F.max(seen_before).over(key_window) & F.max(seen_today).over(key_window)
        ).alias("slot_changed"),
        "entries_before",
        "entries_today",
        "last_seen_date",
    ).filter(seen_before != seen_today)


def param_catalog(deliveries: DataFrame) -> DataFrame:
    """Profile parameters by event name: coverage, duplicate keys, slots and value statistics."""
    # Sorting makes duplicate keys adjacent, so they can be detected without a row id.
    entries = (
        deliveries.select("event_name", sort_array("event_params").alias("params"))
        .select("event_name", col("params.key").alias("keys"), posexplode("params"))
        .filter("col.key IS NOT NULL")
    )
    key = col("col.key")
    string_value = col("col.value.string_value")
    is_first = ~key.eqNullSafe(get("keys", col("pos") - 1))
    matches_next_key = key.eqNullSafe(get("keys", col("pos") + 1))
    catalog = entries.groupBy("event_name", key.alias("param_key")).agg(
        count_if(is_first).alias("rows_with_key"),
        count_if(is_first & matches_next_key).alias("rows_repeating_key"),
        count(string_value).alias("string_entries"),
        count("col.value.int_value").alias("int_entries"),
        count_distinct(string_value).alias("distinct_strings"),
        F.max(length(string_value)).alias("max_length"),
    )
    event_counts = materialize(deliveries.groupBy("event_name").count())
    coverage = (col("rows_with_key") / col("count")).alias("coverage")
    joined = join_null_safe(catalog, event_counts, ["event_name"])
    return joined.select(*catalog.columns[:4], coverage, *catalog.columns[4:])
