"""Base class for checkpointed streaming jobs, and cross-batch deduplication."""

from abc import ABC, abstractmethod
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.dates import storage_date
from eventmart.operators.joins import join_null_safe
from eventmart.runtime import materialize, empty_dataframe, small_scans
from eventmart.tables import files
from eventmart.tables.dated import DateTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    Spark retries interrupted micro-batches, so :meth:`apply` must be idempotent.
    """

    # Name of the landing zone stream that this job consumes.
    reads: Literal["intraday", "daily", "both", "json_lines"] = "intraday"
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query or resume from its checkpoint. ``trigger`` is forwarded to Spark."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.root}/progress")
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.apply)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        with small_scans(self.spark):
            self.start(stream_df, availableNow=True).awaitTermination()
        if files.list_names(self.spark, self.root) == ["progress"]:
            # No data has arrived yet. Apply an empty batch so the tables exist and can be read.
            self.apply(self.prepare(empty_dataframe(self.spark, stream_df.schema)), 0)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. Columns dropped here are pruned from the source scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def _table(self, name: str, partition_by: str, *cluster_by: str) -> DateTable:
        return DateTable(self.spark, f"{self.root}/{name}", partition_by, cluster_by)


def deduplicate_across_batches(
    seen_table: DateTable, df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the distinct rows not seen in earlier batches, with ``storage_date`` added.

    New rows are recorded in the append-only ``seen_table``. Each batch is compared only with
    earlier batches, so a retry returns the same result.
    """
    new_df = materialize(df.distinct().withColumn("storage_date", storage_date()))
    if seen_table.exists():
        seen_df = seen_table.read_partitions(seen_table.partitions_of(new_df)).filter(
            col("batch_id") < batch_id
        )
        new_df = materialize(join_null_safe(new_df, seen_df, df.columns, "anti"))
    seen_table.append_once(new_df, batch_id)
    return new_df
