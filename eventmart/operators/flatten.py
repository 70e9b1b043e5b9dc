"""Flatten nested deliveries using only projections and filters, with no shuffle."""

from datetime import date
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from eventmart.functions.dates import parse_compact_date
from eventmart.functions.params import integer_param, text_param
from eventmart.periods import ALL_DATES, DateWindow
from eventmart.schema import INTEGER_PARAMS, INTRADAY, STRUCT_FIELD_PATHS, TEXT_PARAMS

# Export schema paths for hit-level attribution, session-level attribution and consent.
NESTED_FIELDS = {
    "traffic_source": "collected_traffic_source.source",
    "traffic_medium": "collected_traffic_source.medium",
    "traffic_campaign": "collected_traffic_source.campaign",
    "session_source": "session_traffic_source_last_click.source",
    "session_medium": "session_traffic_source_last_click.medium",
    "session_campaign": "session_traffic_source_last_click.campaign",
    "analytics_storage_consent": "privacy_info.analytics_storage",
    "ads_storage_consent": "privacy_info.ads_storage",
}

PROVENANCE_COLUMNS = ("export_type", "shard_date", "exported_at")


@cache
def param_columns() -> dict[str, Column]:
    """Return the expressions that extract flat columns from ``event_params``."""
    params = col("event_params")
    return {
        **{key: text_param(params, key) for key in TEXT_PARAMS},
        **{key: integer_param(params, key) for key in INTEGER_PARAMS},
    }


@cache
def _derived_columns() -> dict[str, Column]:
    intraday_date = when(col("export_type") == INTRADAY, col("shard_date"))
    return {
        "event_date": intraday_date.otherwise(parse_compact_date(col("event_date"))),
        **{
            name: col(path)
            for name, path in (NESTED_FIELDS | STRUCT_FIELD_PATHS).items()
        },
        **param_columns(),
    }


@lru_cache
def _date_window_predicate(window: DateWindow) -> Column:
    """Build the filter on raw columns to allow pushdown. Valid date strings sort in date order."""
    date_str = col("event_date")
    first, last = (
        day.isoformat().replace("-", "")
        for day in (window.start or date.min, window.end or date.max)
    )
    event_date_matches = (
        date_str.between(first, last) & parse_compact_date(date_str).isNotNull()
    )
    is_intraday = col("export_type") == INTRADAY
    return (is_intraday & window.covers("shard_date")) | (
        ~is_intraday & event_date_matches
    )


def flatten(deliveries: DataFrame, window: DateWindow = ALL_DATES) -> DataFrame:
    """Filter deliveries to ``window`` and add the flat columns.

    Daily rows take their date from the ``event_date`` string, and intraday rows from their shard.
    Nested columns remain available; column pruning skips any that the caller does not select.
    """
    return deliveries.filter(_date_window_predicate(window)).withColumns(
        _derived_columns()
    )


def get_rejected_deliveries(
    deliveries: DataFrame, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Return the raw deliveries that :func:`flatten` filters out, with a rejection ``reason``."""
    event_date = _derived_columns()["event_date"]
    reason = when(event_date.isNull(), "invalid_date").otherwise("outside_window")
    return deliveries.filter(~_date_window_predicate(window)).withColumn(
        "reason", reason
    )


def unnest(stored_df: DataFrame) -> DataFrame:
    """Expand the struct columns of a stored event table into flat columns."""
    columns = []
    for column in stored_df.columns:
        field_exprs = [
            f"{path} AS {name}"
            for name, path in STRUCT_FIELD_PATHS.items()
            if path.startswith(f"{column}.")
        ]
        columns += field_exprs or [f"`{column}`"]
    return stored_df.selectExpr(*columns)
