"""Pack each row's string and array columns into a single string to reduce shuffle size.

When shuffled separately, every string and array element carries its own offset and length. These
vary from row to row, so after compression they take more space than most of the values do.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    is_valid_utf8,
    lit,
    nullif,
    octet_length,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_SEPARATOR = "\x1f"
_NULL_MARKER = "\x1e"
# JSON serialization replaces invalid UTF-8 bytes with this character.
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
# The JSON parser rejects very long strings.
_MAX_PACKED_BYTES = 1024**2
_JSON_LOSSLESS_TYPES = ("string", "boolean", "int", "bigint", "float", "double")


def shuffle_packed(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack string and array columns, apply ``shuffle``, then restore the original values.

    ``shuffle`` must not reference string or array columns. Rows that cannot be round-tripped
    losslessly are shuffled unpacked.
    """
    dtypes = {
        field.name: field.dataType for field in df.schema if _can_pack(field.dataType)
    }
    if not dtypes:
        return shuffle(df)
    serialized = {
        f"_text_{i}": _serialize_column(name, dtypes[name])
        for i, name in enumerate(dtypes)
    }
    payload = concat_ws(
        _SEPARATOR, *(coalesce(name, lit(_NULL_MARKER)) for name in serialized)
    )
    is_safe = is_valid_utf8("_joined") & (octet_length("_joined") <= _MAX_PACKED_BYTES)
    for reserved_char in (_SEPARATOR, _NULL_MARKER, _REPLACEMENT):
        is_safe &= ~col("_bare").contains(reserved_char)
    packed = (
        df.withColumns(serialized)
        .withColumns({"_joined": payload, "_bare": concat_ws("", *serialized)})
        .withColumn("_is_safe", is_safe)
        .select(
            *(f"`{name}`" for name in df.columns if name not in dtypes),
            when(~col("_is_safe"), struct(*(f"`{name}`" for name in dtypes))).alias(
                "_apart"
            ),
            when(col("_is_safe"), col("_joined")).alias("_packed"),
        )
    )
    deserialized = {
        name: _deserialize_column(name, dtypes[name], i)
        for i, name in enumerate(dtypes)
    }
    shuffled = shuffle(packed).withColumn("_parts", split("_packed", _SEPARATOR))
    return shuffled.select(
        *(deserialized.get(name, f"`{name}`") for name in df.columns)
    )


def _can_pack(dtype: DataType) -> bool:
    return dtype == StringType() or (
        isinstance(dtype, ArrayType) and _is_json_lossless(dtype)
    )


def _is_json_lossless(dtype: DataType) -> bool:
    if isinstance(dtype, ArrayType):
        return _is_json_lossless(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(_is_json_lossless(field.dataType) for field in dtype)
    return dtype.simpleString() in _JSON_LOSSLESS_TYPES


def _serialize_column(name: str, dtype: DataType) -> Column:
    value = col(f"`{name}`")
    return to_json(value) if isinstance(dtype, ArrayType) else value


def _deserialize_column(name: str, dtype: DataType, index: int) -> Column:
    serialized = nullif(get("_parts", index), lit(_NULL_MARKER))
    value = from_json(serialized, dtype) if isinstance(dtype, ArrayType) else serialized
    return coalesce(col("_apart")[name], value).alias(name)
