"""Lookups in ``event_params``, an array of key-value entries with string and integer fields.

Lookups use array positions instead of a lambda or an explode, so they stay inside
whole-stage codegen and need no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    get,
    lit,
    raise_error,
    when,
)


def param_occurrences(params: Column, key: str) -> Column:
    """Count the entries with ``key``, returning 0 for a null array."""
    keys = params["key"]
    return coalesce(array_size(keys) - array_size(array_remove(keys, key)), lit(0))


def _param_value(params: Column, key: str, strict: bool) -> Column:
    value = get(params, array_position(params["key"], key).cast("int") - 1)["value"]
    if not strict:
        return value
    duplicate_key_error = raise_error(
        lit(f"event parameter {key} occurs more than once")
    )
    return when(param_occurrences(params, key) > 1, duplicate_key_error).otherwise(
        value
    )


def text_param(params: Column, key: str, *, strict: bool = False) -> Column:
    """Return ``string_value`` of the first entry with ``key``. ``strict`` fails on duplicates."""
    return _param_value(params, key, strict)["string_value"]


def integer_param(params: Column, key: str, *, strict: bool = False) -> Column:
    """Return ``int_value`` of the first entry with ``key``. ``strict`` fails on duplicates."""
    return _param_value(params, key, strict)["int_value"]


def param_count(params: Column) -> Column:
    """Count the entries, returning 0 for a null array."""
    return coalesce(array_size(params), lit(0))


def value_slot(value: Column) -> Column:
    """Return which value fields are populated: ``string``, ``int``, ``both`` or ``none``."""
    has_string = value["string_value"].isNotNull()
    has_integer = value["int_value"].isNotNull()
    return (
        when(has_string & has_integer, "both")
        .when(has_string, "string")
        .when(has_integer, "int")
        .otherwise("none")
    )
