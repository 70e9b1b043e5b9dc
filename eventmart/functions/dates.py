"""Date and time expressions that evaluate in UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    date_from_unix_date,
    date_sub,
    datediff,
    expr,
    greatest,
    least,
    lit,
    pmod,
    replace,
    timestamp_micros,
    try_subtract,
    unix_micros,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def parse_compact_date(text: Column) -> Column:
    """Parse a ``YYYYMMDD`` string, returning null for other formats and invalid dates."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_compact_date(day: Column) -> Column:
    """Format a date as ``YYYYMMDD``, the format used in shard names."""
    return replace(day.cast("string"), lit("-"))


def period_number(micros: Column, period_micros: int) -> Column:
    """Return the index of the period containing an epoch time, using integer floor division."""
    truncated_quotient = call_function("div", micros, lit(period_micros))
    return truncated_quotient - (micros % period_micros < 0).cast("long")


def utc_date(timestamp: Column | str) -> Column:
    epoch_days = period_number(unix_micros(timestamp), MICROS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def storage_date(micros: Column | str = "event_timestamp") -> Column:
    """Return a row's partition date: its UTC date clamped to [2000-01-01, 2100-01-01].

    Null and out-of-range timestamps go to the two boundary partitions instead of creating
    many small ones.
    """
    day = utc_date(timestamp_micros(micros))
    return least(
        greatest(day, date_literal(date(2000, 1, 1))), date_literal(date(2100, 1, 1))
    )


def utc_hour(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp truncated to the UTC hour."""
    return timestamp_micros(try_subtract(micros, pmod(micros, lit(MICROS_PER_HOUR))))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` as a double, even if corrupt timestamps would overflow a long."""
    return coalesce(try_subtract(end, start).cast("double"), end.cast("double") - start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two times given in epoch microseconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def delivery_lag_days() -> Column:
    """Return the number of days from a row's shard date to its UTC export date."""
    return datediff(utc_date("exported_at"), "shard_date")
