"""Streaming sources for export files in a landing zone."""

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    instr,
    lit,
    percentile_approx,
    replace,
    substr,
    unix_micros,
    url_decode,
)
from pyspark.sql.types import StructType

from eventmart.schema import (
    DAILY,
    EXPORT_SCHEMA,
    INTRADAY,
    delivery_schema,
    merge_schemas,
)
from eventmart.sources.feeds import infer_merged_schema
from eventmart.tables import files

# By default, Spark silently ignores files more than a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class Landing:
    """A directory with Parquet under ``daily`` and ``intraday``, and JSON Lines under ``json``.

    Files must appear atomically, for example through a rename. A backlog is processed in batches
    of ``max_batch_bytes``. Each file is ingested once, regardless of its age. A stream's schema
    merges the declared schema with the schemas of all files present at startup.
    """

    spark: SparkSession
    root: str
    schema: StructType = field(default_factory=lambda: EXPORT_SCHEMA)
    max_batch_bytes: int = 256 * 1024**3

    def daily(self) -> DataFrame:
        return self._deliveries(DAILY)

    def intraday(self) -> DataFrame:
        return self._deliveries(INTRADAY)

    def both(self) -> DataFrame:
        return self.daily().unionByName(self.intraday())

    def json_lines(self) -> DataFrame:
        """Stream each line as ``json_text``, with its file's relative path as ``file_name``."""
        json_dir = f"{self.root}/json"
        prefix = files.make_folder(self.spark, json_dir).getRawPath() + "/"
        file_uri = col("_metadata.file_path")
        relative_path = substr(file_uri, instr(file_uri, prefix) + len(prefix))
        # Escape "+": it is literal in a file URI, but url_decode would turn it into a space.
        file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
        lines_df = self._reader().text(json_dir)
        return lines_df.select(
            file_name.alias("file_name"), col("value").alias("json_text")
        )

    def replay(self, deliveries_df: DataFrame, num_waves: int = 3) -> Iterator[int]:
        """Replay stored deliveries into the landing zone to backfill a new streaming job.

        Rows are split by export time into waves of roughly equal size. Yields each wave's index
        once its files have landed.
        """
        export_micros = unix_micros("exported_at")
        quantiles = [wave / num_waves for wave in range(1, num_waves + 1)]
        (cutoffs,) = deliveries_df.agg(
            percentile_approx(export_micros, quantiles, 100)
        ).first()
        wave_number = sum(
            ((export_micros > cutoff).cast("int") for cutoff in (cutoffs or [])[:-1]),
            lit(0),
        )
        with files.working_folder(self.spark, f"{self.root}/_replay") as staging_dir:
            waves_df = deliveries_df.withColumn("wave", wave_number)
            waves_df.write.partitionBy("wave", "export_type").parquet(staging_dir)
            replay_id = staging_dir.rpartition("/")[2]
            for wave in range(num_waves):
                for name in files.list_names(self.spark, f"{staging_dir}/wave={wave}"):
                    target = f"{self.root}/{name.removeprefix('export_type=')}/{replay_id}-{wave}"
                    files.move(self.spark, f"{staging_dir}/wave={wave}/{name}", target)
                yield wave

    def _deliveries(self, feed: str) -> DataFrame:
        feed_dir = f"{self.root}/{feed}"
        files.make_folder(self.spark, feed_dir)
        inferred_schema = infer_merged_schema(
            self.spark, files.list_data_entries(self.spark, feed_dir)
        )
        df = (
            self._reader()
            .schema(merge_schemas(delivery_schema(self.schema), inferred_schema))
            .parquet(feed_dir)
        )
        return df.withColumn("export_type", lit(feed))

    def _reader(self):
        return self.spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.max_batch_bytes,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )
