"""Warehouse tables maintained by the refresh plans, and their storage layout."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventmart.schema import MART_LABEL
from eventmart.tables.dated import DateTable

# Each table's files are sorted by its most common filter column.
TABLE_CLUSTERING = {
    "overwrite": "event_name",
    "checkpoint": "event_name",
    "backfill": "event_name",
    "merged": "event_name",
    "mart": "event_name",
    "sessions": "session_source",
    "funnel": "step_no",
    "lifetime_value": "user_pseudo_id",
    "cohorts": "days_since",
    "first_seen": "user_pseudo_id",
    "published": "event_name",
    "held": "event_name",
}


def _table_property(name: str) -> property:
    return property(lambda warehouse: warehouse.table(name))


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables partitioned by ``event_date``, each created on first write."""

    spark: SparkSession
    root: str

    overwrite = _table_property("overwrite")
    checkpoint = _table_property("checkpoint")
    backfill = _table_property("backfill")
    merged = _table_property("merged")
    mart = _table_property("mart")
    sessions = _table_property("sessions")
    funnel = _table_property("funnel")
    lifetime_value = _table_property("lifetime_value")
    cohorts = _table_property("cohorts")
    first_seen = _table_property("first_seen")
    published = _table_property("published")
    held = _table_property("held")

    @property
    def check_results(self) -> str:
        return f"{self.root}/checks"

    def table(self, name: str) -> DateTable:
        path = f"{self.root}/{name}"
        label = MART_LABEL if name == "mart" else name
        return DateTable(
            self.spark, path, cluster_by=(TABLE_CLUSTERING[name],), label=label
        )
