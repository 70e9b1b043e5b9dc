"""Load JSON Lines exports and quarantine invalid lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from eventmart.functions.dates import format_compact_date, parse_compact_date
from eventmart.functions.json_text import (
    has_invalid_integer,
    is_json_object,
    parse_integers_as_text,
)
from eventmart.runtime import materialize, ensure_min_parallelism, run_concurrently
from eventmart.schema import DAILY, EXPORT_SCHEMA
from eventmart.tables.dated import DateTable
from eventmart.tables.partitioned import PartitionedTable

LINE_SCHEMA = "file_name STRING, line_no BIGINT, json_text STRING"


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The dumped lines kept in ``export_lines.parquet``."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{root}/export_lines.parquet")


def classify_lines(lines: DataFrame, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Add a validation ``status`` to each line, and a typed ``record`` if the status is ``ok``.

    Invalid lines get the first status that applies: ``malformed``, ``bad_value`` or ``bad_date``.
    """
    text, record = col("json_text"), col("record")
    status = (
        when(~is_json_object(text), "malformed")
        .when(has_invalid_integer(record, schema), "bad_value")
        .when(parse_compact_date(record["event_date"]).isNull(), "bad_date")
        .otherwise("ok")
    )
    return (
        lines.withColumn("record", parse_integers_as_text(text, schema))
        .withColumn("status", status)
        .withColumn("record", when(col("status") == "ok", record.try_cast(schema)))
    )


class JsonExportStore:
    """Stores valid lines as typed, nested rows by date and quarantines invalid lines by status."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = EXPORT_SCHEMA
    ):
        self.schema = schema
        self.events = DateTable(spark, path, cluster_by=("event_name",))
        self.quarantine = PartitionedTable(spark, self.events.quarantine_path, "status")

    def load(self, lines: DataFrame, batch_id: int = 0) -> None:
        """Load a batch of lines. Writes are idempotent per ``batch_id``.

        ``json_text`` holds the raw line; other columns, such as the file name, are preserved.
        """
        metadata_cols = [name for name in lines.columns if name != "json_text"]
        is_valid = col("status") == "ok"
        parsed = classify_lines(ensure_min_parallelism(lines), self.schema)
        parsed = materialize(
            parsed.withColumn("json_text", when(~is_valid, col("json_text")))
        )
        valid_df = parsed.filter(is_valid).select(*metadata_cols, "record.*")
        valid_df = valid_df.withColumn(
            "event_date", parse_compact_date(col("event_date"))
        )
        invalid_df = parsed.filter(~is_valid).select(
            *metadata_cols, "status", "json_text"
        )
        run_concurrently(
            self.events.spark,
            partial(self.events.append_once, valid_df, batch_id),
            partial(self.quarantine.append_once, invalid_df, batch_id),
        )

    def deliveries(self) -> DataFrame:
        """Return the stored events in the daily feed's format, ready to be flattened."""
        event_date = col("event_date")
        feed_cols = {
            "shard_date": event_date,
            "event_date": format_compact_date(event_date),
            "export_type": lit(DAILY),
        }
        return self.events.read_all().withColumns(feed_cols)
