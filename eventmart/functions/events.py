"""Predicates and derived columns for flattened events. The predicates never return null."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, substring_index, when

# Values the tracker emits for consent states and direct traffic.
GRANTED = "Granted"
DENIED = "Denied"
DIRECT_SOURCE = "(direct)"
DIRECT_MEDIUM = "(none)"


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def is_event(name: str) -> Column:
    return col("event_name").eqNullSafe(name)


def is_granted(consent_col: str = "analytics_storage_consent") -> Column:
    return col(consent_col).eqNullSafe(GRANTED)


def is_denied(consent_col: str = "analytics_storage_consent") -> Column:
    return col(consent_col).eqNullSafe(DENIED)


def is_direct(
    source_col: str = "session_source", medium_col: str = "session_medium"
) -> Column:
    return col(source_col).eqNullSafe(DIRECT_SOURCE) & col(medium_col).eqNullSafe(
        DIRECT_MEDIUM
    )


def revenue() -> Column:
    """Return purchase revenue, or 0 for other events and for null, NaN or infinite amounts."""
    amount = col("purchase_revenue")
    return when(
        is_event("purchase") & (F.abs(amount) < float("inf")), amount
    ).otherwise(0.0)


def engagement_millis() -> Column:
    """Return engagement time as a double, so sums cannot overflow and stay exact in practice."""
    return col("engagement_time_msec").cast("double")


def page() -> Column:
    """Return the page URL without its query string and fragment."""
    return substring_index(substring_index("page_location", "?", 1), "#", 1)
