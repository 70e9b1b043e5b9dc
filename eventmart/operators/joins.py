"""Null-safe equi-joins and skew-tolerant lookups."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from eventmart.runtime import materialize


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    never_null: Collection[str] = (),
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality on the join keys.

    Keys in ``never_null`` use standard equality, so Spark can reuse a partitioning on them.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key) == col(alias) if key in never_null else col(key).eqNullSafe(col(alias))
        for key, alias in aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_group_aggregates(df: DataFrame, aggregates: DataFrame, key: str) -> DataFrame:
    """Left-join per-key aggregates onto each row, tolerating skewed keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate on the join key does not, so it is materialized first.
    """
    return df.join(materialize(aggregates), key, "left")
