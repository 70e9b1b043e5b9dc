"""Helpers for building small test inputs. All visitors, accounts and pages are synthetic."""

from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from eventmart.schema import FLAT_COLUMNS, delivery_schema
from eventmart.sources.feeds import FeedTables
from eventmart.tables.partitioned import PartitionedTable

TODAY = date(2024, 1, 30)
MICROS_PER_MINUTE = 60_000_000

DELIVERY_SCHEMA = to_arrow_schema(delivery_schema())

_FLAT_TYPES = {
    "event_date": pa.date32(),
    "event_timestamp": pa.int64(),
    "event_bundle_sequence_id": pa.int64(),
    "event_previous_timestamp": pa.int64(),
    "is_active_user": pa.bool_(),
    "ga_session_id": pa.int64(),
    "engagement_time_msec": pa.int64(),
    "purchase_revenue": pa.float64(),
}
FLAT_SCHEMA = pa.schema(
    [(name, _FLAT_TYPES.get(name, pa.string())) for name in FLAT_COLUMNS]
)


def day(offset: int) -> date:
    """Return a date relative to ``TODAY``; ``day(-1)`` is yesterday."""
    return TODAY + timedelta(days=offset)


def datetime_at(base_date: date, hours: float = 0) -> datetime:
    return datetime.combine(base_date, time.min, UTC) + timedelta(hours=hours)


def micros_at(base_date: date, hours: float = 0) -> int:
    return int(datetime_at(base_date, hours).timestamp()) * 1_000_000


def param(key: str | None, text: str | None = None, number: int | None = None) -> dict:
    return {"key": key, "value": {"string_value": text, "int_value": number}}


def make_delivery(
    offset: int, visitor: str | None = "ann", late_days: int = 0, **fields
) -> dict:
    """Build a raw page view at noon on ``day(offset)``, exported ``late_days`` later at 20:00."""
    return {
        "shard_date": day(offset),
        "exported_at": datetime_at(day(offset + late_days), 20),
        "event_date": f"{day(offset):%Y%m%d}",
        "event_timestamp": micros_at(day(offset), 12),
        "event_name": "page_view",
        "event_bundle_sequence_id": 1,
        "user_pseudo_id": visitor,
        "event_params": [param("ga_session_id", number=1)],
    } | fields


def write_feeds(
    spark: SparkSession, output_dir: Path, daily=(), intraday=()
) -> FeedTables:
    output_dir.mkdir(exist_ok=True)
    for name, rows in {"daily": daily, "intraday": intraday}.items():
        write_deliveries(output_dir / f"export_{name}.parquet", rows)
    return FeedTables(spark, str(output_dir))


def write_deliveries(path: Path, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), DELIVERY_SCHEMA), path)


def mart(spark: SparkSession, *events: dict) -> DataFrame:
    """Build flattened events, defaulting to consented page views a second apart in one session."""
    defaults = {
        "event_date": TODAY,
        "user_pseudo_id": "ann",
        "event_name": "page_view",
        "event_bundle_sequence_id": 1,
        "analytics_storage_consent": "Granted",
        "ga_session_id": 1,
    }
    rows = [
        defaults | {"event_timestamp": micros_at(TODAY) + i * 1_000_000} | event
        for i, event in enumerate(events)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, FLAT_SCHEMA))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns or ["*"]).collect()
    return sorted(
        (row[0] if len(row) == 1 else tuple(row) for row in rows), key=_nulls_first
    )


def _nulls_first(value):
    if isinstance(value, tuple):
        return tuple(map(_nulls_first, value))
    return value is not None, value


def data_files(table: PartitionedTable, partition: object = "*") -> set[Path]:
    """Return data file paths. Names are unique per write, so equal sets mean unchanged data."""
    return set(Path(table.path).glob(f"{table.partition_by}={partition}/*.parquet"))
