"""Strict JSON parsing. Spark's parser is lenient by default, which hides malformed records."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object.

    The parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel derived from its hash, which must parse as the second item.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped_json,
        "items ARRAY<STRUCT<_seal: STRING>>, error STRING",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )

    def is_well_formed(result: Column) -> Column:
        items = result["items"]
        has_sentinel = (array_size(items) == 2) & (get(items, 1)["_seal"] == sentinel)
        return result["error"].isNull() & get(items, 0).isNotNull() & has_sentinel

    # Bind the result to a lambda argument so the JSON is parsed once, not once per field access.
    return coalesce(exists(array(parsed), is_well_formed), lit(False))


def parse_integers_as_text(text: Column, schema: StructType) -> Column:
    """Parse with ``schema``, keeping integers as strings since dumps quote them inconsistently."""
    return from_json(text, _with_text_integers(schema), _STRICT_JSON_OPTIONS)


def has_invalid_integer(value: Column, dtype: DataType) -> Column:
    """Return whether any integer field parsed as a string, at any depth, is not a valid long."""
    if isinstance(dtype, LongType):
        is_integer = value.rlike(r"\A-?[0-9]+\z") & value.try_cast(dtype).isNotNull()
        return value.isNotNull() & ~is_integer
    if isinstance(dtype, ArrayType):
        any_invalid = exists(
            value, lambda item: has_invalid_integer(item, dtype.elementType)
        )
        return coalesce(any_invalid, lit(False))
    field_checks = [
        has_invalid_integer(value[field.name], field.dataType)
        for field in getattr(dtype, "fields", ())
        if _with_text_integers(field.dataType) != field.dataType
    ]
    return reduce(operator.or_, field_checks, lit(False))


def _with_text_integers(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _with_text_integers(f.dataType)) for f in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_text_integers(dtype.elementType))
    return StringType() if isinstance(dtype, LongType) else dtype
