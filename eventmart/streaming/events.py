"""Streaming jobs that maintain event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from eventmart.operators.dedup import deduplicate_events, dedup_order
from eventmart.operators.flatten import flatten, unnest
from eventmart.plans.merging import upsert_events
from eventmart.schema import MART_LAYOUT
from eventmart.sources.json_lines import JsonExportStore
from eventmart.streaming.job import StreamJob
from eventmart.tables.deltas import add_delta, read_combined

# Batches can arrive out of order, so stored rows keep the columns needed to rank duplicates.
RANKED_LAYOUT = (*MART_LAYOUT, "export_type", "exported_at")


class TodayTable(StreamJob):
    """Maintains flattened intraday events for dashboards, keeping the latest version per date."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.events = self._table("events", "event_date", "event_name")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flatten(stream).select(*RANKED_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        add_delta(self.events, batch, self._latest, batch_id)

    def result(self) -> DataFrame:
        return unnest(read_combined(self.events, self._latest).select(*MART_LAYOUT))

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return deduplicate_events(versions, RANKED_LAYOUT, within=["event_date"])


class LiveMart(StreamJob):
    """Upserts both feeds into the event mart; final rows replace provisional ones on arrival."""

    reads = "both"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.mart = self._table("mart", "event_date", "event_name")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_events(
            self.mart, batch, batch_id, RANKED_LAYOUT, dedup_order(RANKED_LAYOUT)
        )

    def result(self) -> DataFrame:
        return unnest(self.mart.read_all().select(*MART_LAYOUT))


class JsonFileIngest(StreamJob):
    """Loads each JSON file exactly once as it lands."""

    reads = "json_lines"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = JsonExportStore(spark, f"{root}/events")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.load(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the loaded and quarantined row counts and the loaded date range per file."""
        loaded = self.store.events.read_all().select("file_name", "event_date")
        quarantined = self.store.quarantine.read_all().select("file_name")
        lines = loaded.unionByName(quarantined, allowMissingColumns=True)
        return lines.groupBy("file_name").agg(
            count("event_date").alias("loaded_rows"),
            count_if(isnull("event_date")).alias("quarantined_rows"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
