"""Readers for the daily (final) and intraday (provisional) export feeds."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    right,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from eventmart.functions.dates import format_compact_date, parse_compact_date
from eventmart.periods import ALL_DATES, DateWindow, end_of_day
from eventmart.runtime import is_clustered_by, empty_dataframe, small_scans
from eventmart.schema import (
    DAILY,
    EXPORT_SCHEMA,
    INTRADAY,
    delivery_schema,
    merge_schemas,
)
from eventmart.tables import files

# Shard directories are named with the feed prefix followed by the date as YYYYMMDD.
SHARD_PREFIXES = {DAILY: "events_", INTRADAY: "events_intraday_"}


@dataclass(frozen=True)
class Feeds(ABC):
    """Base reader for both feeds under one root, optionally filtered by delivery time.

    Reads return *deliveries*: raw rows in the declared schema, plus ``shard_date``,
    ``exported_at`` and ``export_type``. Fields missing from a file are null.

    ``overrides`` adapts exports with different field names or formats: it maps the dotted
    path of a declared field to the SQL expression that populates it.
    """

    spark: SparkSession
    root: str
    schema: StructType = field(default_factory=lambda: EXPORT_SCHEMA)
    overrides: Mapping[str, str] = field(default_factory=dict)
    exported_after: datetime | None = None
    exported_until: datetime | None = None
    all_fields: bool = False

    def with_all_fields(self) -> Self:
        """Enable schema merging to include undeclared fields from any file in the shards read.

        Without this, structs that are stored intact would lose any fields added by the export.
        """
        if not any(self._paths(feed, ALL_DATES) for feed in (DAILY, INTRADAY)):
            raise FileNotFoundError(f"there are no exports in {self.root}")
        return replace(self, all_fields=True)

    def as_of(self, run_date: date) -> Self:
        """Return a point-in-time view of the feeds as of the end of ``run_date``."""
        return self.until(end_of_day(run_date))

    def until(self, cutoff: datetime) -> Self:
        return replace(self, exported_until=min(cutoff, self.exported_until or cutoff))

    def after(self, cutoff: datetime) -> Self:
        return replace(self, exported_after=max(cutoff, self.exported_after or cutoff))

    def split(self, *cutoff_dates: date) -> list[Self]:
        """Split deliveries into consecutive batches: one per cutoff date, plus the remainder."""
        batches, remaining = [], self
        for cutoff_date in cutoff_dates:
            batches.append(remaining.as_of(cutoff_date))
            remaining = remaining.after(end_of_day(cutoff_date))
        return [*batches, remaining]

    def daily(self, window: DateWindow = ALL_DATES) -> DataFrame:
        return self._widened_for(window)._deliveries(DAILY, window)

    def intraday(self, window: DateWindow = ALL_DATES) -> DataFrame:
        return self._widened_for(window)._deliveries(INTRADAY, window)

    def both(self, window: DateWindow = ALL_DATES) -> DataFrame:
        feeds = self._widened_for(window)
        return feeds.daily(window).unionByName(feeds.intraday(window))

    def _deliveries(self, feed: str, window: DateWindow) -> DataFrame:
        df = self._scan(feed, window)
        columns = {"export_type": lit(feed)}
        for path, expression in self.overrides.items():
            name, _, nested_path = path.partition(".")
            value = expr(expression)
            parent_col = columns.get(name, df[name])
            columns[name] = (
                parent_col.withField(nested_path, value) if nested_path else value
            )
        return df.withColumns(columns)

    def _widened_for(self, window: DateWindow) -> Self:
        if not self.all_fields:
            return self
        paths = []
        for feed in (INTRADAY, DAILY):
            # If no shards match, use the latest so that fields referenced by overrides resolve.
            paths += self._paths(feed, window) or self._paths(feed, ALL_DATES)[-1:]
        inferred = infer_merged_schema(self.spark, paths)
        payload = StructType(
            [f for f in inferred if f.name not in ("shard_date", "exported_at")]
        )
        return replace(
            self, schema=merge_schemas(self.schema, payload), all_fields=False
        )

    def _landed_in_span(self) -> Column:
        exported_at = col("exported_at")
        in_range = lit(True)
        if self.exported_after:
            in_range &= exported_at > self.exported_after
        if self.exported_until:
            in_range &= exported_at <= self.exported_until
        return in_range

    @abstractmethod
    def _scan(self, feed: str, window: DateWindow) -> DataFrame:
        """Read one feed, filtered by shard date and delivery time."""

    @abstractmethod
    def _paths(self, feed: str, window: DateWindow) -> list[str]:
        """List the paths that may contain the feed's shards in ``window``, oldest first."""


class FeedTables(Feeds):
    """Feeds stored as ``export_daily.parquet`` and ``export_intraday.parquet``.

    Each is a file or a directory, optionally partitioned by ``shard_date``.
    """

    def _scan(self, feed: str, window: DateWindow) -> DataFrame:
        reader = self.spark.read.schema(delivery_schema(self.schema))
        df = reader.parquet(f"{self.root}/export_{feed}.parquet").filter(
            self._landed_in_span()
        )
        return df if window == ALL_DATES else df.filter(window.covers("shard_date"))

    def _paths(self, feed: str, window: DateWindow) -> list[str]:
        return [
            path
            for path in files.list_data_entries(
                self.spark, f"{self.root}/export_{feed}.parquet"
            )
            if not (match := re.search(r"/shard_date=([0-9-]{10})$", path))
            or date.fromisoformat(match[1]) in window
        ]


class ShardFolders(Feeds):
    """Feeds stored as one directory per day: ``events_YYYYMMDD`` and ``events_intraday_YYYYMMDD``.

    Directories are pruned by name before reading. A missing ``exported_at`` defaults to the file
    modification time. Copying a file changes that time, so it is never used to exclude rows
    from a run for an earlier date.
    """

    def folders(self, feed: str, window: DateWindow = ALL_DATES) -> list[str]:
        # Treating a mistyped root as an empty feed would make a refresh clear its whole window.
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no folder {self.root}")
        return [
            f"{self.root}/{name}"
            for name in files.list_names(self.spark, self.root)
            if (shard_date := _shard_date(feed, name)) and shard_date in window
        ]

    def write(self, deliveries: DataFrame) -> None:
        """Write deliveries as new shards in a single pass. Fail if a shard already exists."""
        prefix = when(col("export_type") == DAILY, SHARD_PREFIXES[DAILY])
        shard = concat(
            prefix.otherwise(SHARD_PREFIXES[INTRADAY]),
            format_compact_date(col("shard_date")),
        )
        df = deliveries.withColumn("shard", shard).drop("shard_date", "export_type")
        if not is_clustered_by(df, "shard"):
            df = df.hint("rebalance", "shard")
        with files.working_folder(self.spark, f"{self.root}/_incoming") as staging_dir:
            with small_scans(self.spark):
                df.write.partitionBy("shard").parquet(staging_dir)
            for name in files.list_names(self.spark, staging_dir):
                if name.startswith("shard="):
                    target = f"{self.root}/{name.removeprefix('shard=')}"
                    files.move(self.spark, f"{staging_dir}/{name}", target)

    def _scan(self, feed: str, window: DateWindow) -> DataFrame:
        schema = delivery_schema(self.schema)
        paths = self.folders(feed, window)
        if not paths:
            return empty_dataframe(self.spark, schema)
        dir_name = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        metadata_cols = {
            "shard_date": parse_compact_date(right(dir_name, lit(8))),
            "exported_at": coalesce("exported_at", "_metadata.file_modification_time"),
        }
        df = self.spark.read.schema(schema).parquet(*paths)
        df = df.filter(self._landed_in_span() | isnull("exported_at")).withColumns(
            metadata_cols
        )
        return (
            df.filter(df.exported_at > self.exported_after)
            if self.exported_after
            else df
        )

    def _paths(self, feed: str, window: DateWindow) -> list[str]:
        return self.folders(feed, window)


def infer_merged_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    """Infer the merged Parquet schema of ``paths``. Later paths take precedence on conflicts."""
    if not paths:
        return StructType()
    try:
        reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return reader.parquet(*paths).schema.toNullable()
    except (PySparkException, Py4JJavaError) as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return StructType()
        if len(paths) == 1 or "CANNOT_MERGE" not in str(exc):
            raise
    mid = len(paths) // 2
    return merge_schemas(
        infer_merged_schema(spark, paths[mid:]), infer_merged_schema(spark, paths[:mid])
    )


def _shard_date(feed: str, dir_name: str) -> date | None:
    match = re.fullmatch(SHARD_PREFIXES[feed] + "([0-9]{8})", dir_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None
