"""Suppression list of erased visitors, applied to every table load in a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.models.visitors import visitor_table
from eventmart.tables.partitioned import PartitionedTable


def erased_visitors(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of visitor IDs that must be excluded from every table under ``root``."""
    return visitor_table(spark, f"{root}/erased_visitors")


def exclude_erased_visitors(df: DataFrame, table: PartitionedTable) -> DataFrame:
    """Filter out erased visitors before loading ``table``. Rows with a null visitor ID are kept."""
    erased_table = erased_visitors(
        table.spark, table.path.rstrip("/").rpartition("/")[0]
    )
    return (
        filter_by_visitors(df, erased_table.read_all(), "anti")
        if erased_table.exists()
        else df
    )


def filter_by_visitors(df: DataFrame, visitors: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on visitor ID. Spark broadcasts ``visitors`` only if it is small.

    The join key is cast because joining on the raw column would leave rows partitioned by visitor
    for the downstream deduplication, preventing AQE from splitting a skewed partition.
    """
    join_key = col("user_pseudo_id").cast("binary")
    return df.join(
        visitors.select(join_key.alias("_listed")), join_key == col("_listed"), how
    )
