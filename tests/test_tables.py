from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from eventmart.tables import deltas
from eventmart.tables.compaction import compact
from eventmart.tables.dated import DateTable
from eventmart.tables.merge import merge_aggregates_once, upsert
from eventmart.tables.notes import TableMetadata
from tests.rows import data_files, day, values

SCHEMA = pa.schema(
    {"event_date": pa.date32(), "name": pa.string(), "amount": pa.int64()}
)


@pytest.fixture
def table(spark, tmp_path) -> DateTable:
    return DateTable(spark, str(tmp_path / "table"), cluster_by=("name",))


@pytest.fixture
def rows(spark):
    def make_df(*row_tuples):
        records = [
            dict(zip(SCHEMA.names, (day(offset), *rest)))
            for offset, *rest in row_tuples
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))

    return make_df


def crash_during_swap(monkeypatch) -> None:
    """Patch the partition swap to fail after deleting the old files but before adding the new ones."""
    original_swap = DateTable._swap_in

    def failing_swap(table, new_df, partitions):
        original_swap(table, new_df.limit(0), partitions)
        raise InterruptedError

    monkeypatch.setattr(DateTable, "_swap_in", failing_swap)


def add_up(parts):
    return parts.groupBy("event_date", "name").agg(F.sum("amount").alias("amount"))


def test_append_partitions_by_date_and_sorts_by_clustering_column(table, rows):
    table.append(
        rows((0, "b", 1), (-1, "z", 1), (0, "c", 1), (0, "a", 1), (0, None, 1))
    )
    (file,) = data_files(table, day(0))
    assert pq.read_table(file)["name"].to_pylist() == [None, "a", "b", "c"]


def test_read_requires_start_date_and_prunes_partitions(table, rows):
    table.append(rows((-2, "a", 1), (-1, "b", 1), (0, "c", 1)))
    window_df = table.read(day(-1), day(-1))
    assert values(window_df, "name") == ["b"]
    assert len(window_df.inputFiles()) == 1
    assert values(table.read(day(5))) == []
    with pytest.raises(ValueError, match="start date"):
        table.read(None)


def test_replace_window_clears_partitions_without_new_rows_and_preserves_older_files(
    table, rows
):
    table.replace_window(
        rows(*((offset, "old", 1) for offset in (-4, -3, -2, 9))), None
    )
    older_files = data_files(table, day(-4))
    for _ in range(2):
        table.replace_window(rows((-3, "new", 1)), day(-3))
        assert values(table.read_all()) == [(day(-4), "old", 1), (day(-3), "new", 1)]
    assert data_files(table, day(-4)) == older_files
    assert table.newest_date() == day(-3)
    assert table.spark.read.parquet(table.path).count() == 2


def test_row_before_window_fails_write_and_leaves_table_unchanged(table, rows):
    table.append(rows((-4, "old", 1), (0, "old", 1)))
    files_before = data_files(table)
    with pytest.raises(SparkRuntimeException, match="outside the window"):
        table.replace_window(
            rows((-4, "stray", 1), (-1, "new", 1)).repartition(2), day(-3)
        )
    assert data_files(table) == files_before


def test_write_rejects_directory_with_unmanaged_data(table, rows):
    rows((0, "foreign", 1)).write.partitionBy("event_date").parquet(table.path)
    files_before = data_files(table)
    with pytest.raises(FileExistsError):
        table.replace_window(rows((-1, "ours", 1)), None)
    assert data_files(table) == files_before


def test_schema_evolution_allows_new_columns_and_struct_fields_but_rejects_type_changes(
    table, rows
):
    table.append(
        rows((-1, "old", 1)).withColumn("device", struct(lit("tv").alias("kind")))
    )
    extended_struct = struct(lit("pc").alias("kind"), lit("pt").alias("language"))
    evolved_df = rows((0, "new", 2)).withColumns(
        {"device": extended_struct, "extra": lit(7)}
    )
    table.append(evolved_df.drop("amount"))
    assert values(table.read_all(), "name", "amount", "extra", "device.language") == [
        ("new", None, 7, "pt"),
        ("old", 1, None, None),
    ]
    with pytest.raises(TypeError, match="amount"):
        table.append(rows((0, "bad", 1)).withColumn("amount", lit("one")))


def test_append_does_not_commit_orphaned_task_output(table, rows):
    # Simulate the output of a task that finished just before its process was killed.
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202401300000_0001_m_000000"
    rows((0, "killed", 1)).write.partitionBy("event_date").parquet(orphaned_task_dir)
    table.append(rows((0, "new", 1)))
    assert values(table.read_all(), "name") == ["new"]


def test_append_once_does_not_duplicate_rows_on_batch_retry(table, rows):
    table.append_once(rows((0, "a", 1)), 0)
    table.append_once(rows((0, "b", 1)), 1)
    table.append_once(rows((0, "b", 1), (0, "b", 1), (-1, "c", 1)), 1)
    assert values(table.read_all(), "name") == ["a", "b", "b", "c"]


def test_upsert_writes_only_changed_partitions(table, rows):
    table.append(
        rows((-4, "same", 1), (-3, "wins", 1), (-2, None, 5), (-1, "other", 1))
    )
    unchanged_files = data_files(table) - data_files(table, day(-2))
    incoming_df = rows((-4, "same", 1), (-3, "wins", 2), (0, None, 5))
    written_partitions = upsert(table, incoming_df, ["name"], ["amount"])
    assert written_partitions == [str(day(-2)), str(day(0))]
    assert data_files(table) - data_files(table, day(0)) == unchanged_files
    assert values(table.read(day(-3))) == [
        (day(-3), "wins", 1),
        (day(-1), "other", 1),
        (day(0), None, 5),
    ]
    assert upsert(table, incoming_df, ["name"], ["amount"]) == []


def test_upsert_appends_new_keys_and_can_be_retried_after_partial_write(
    table, rows, monkeypatch
):
    table.append(rows((-9, "old", 1)))
    files_before = data_files(table)
    original_append = DateTable.append
    incoming_df = rows((-9, "backdated", 1), (-1, "a", 1), (-1, "b", 1))

    def failing_append(target, batch_df):
        original_append(target, batch_df.filter("name = 'a'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DateTable, "append", failing_append)
        upsert(table, incoming_df, ["name"])
    upsert(table, incoming_df, ["name"])
    assert values(table.read_all(), "name") == ["a", "b", "backdated", "old"]
    assert files_before < data_files(table, day(-9))


def test_aggregate_merge_applies_batch_exactly_once_after_swap_failure(
    table, rows, monkeypatch
):
    merge_aggregates_once(table, rows((0, "a", 1), (0, "b", 1)), add_up, batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_during_swap(patch)
        merge_aggregates_once(table, rows((0, "a", 10)), add_up, batch_id=1)
    for _ in range(2):
        merge_aggregates_once(table, rows((0, "a", 10)), add_up, batch_id=1)
        assert values(table.read_all(), "name", "amount") == [("a", 11), ("b", 1)]
    with pytest.raises(ValueError, match="past batch 0"):
        merge_aggregates_once(table, rows((0, "a", 1)), add_up, batch_id=0)


def test_compaction_preserves_duplicates_sorts_rows_and_skips_compacted_partitions(
    table, rows
):
    table.append(rows((-1, "alone", 1), (0, "b", 1)))
    table.append(rows((0, "a", 1), (0, "b", 1)))
    already_compact_files = data_files(table, day(-1))
    assert compact(table) == [str(day(0))]
    (file,) = data_files(table, day(0))
    assert pq.read_table(file)["name"].to_pylist() == ["a", "b", "b"]
    assert data_files(table, day(-1)) == already_compact_files
    assert compact(table) == []
    assert not any(Path(table.path, "_rewrites").iterdir())


def test_compaction_recovers_from_swap_failure_without_data_loss(
    table, rows, monkeypatch
):
    for name in "ab":
        table.append(rows((0, name, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_during_swap(patch)
        compact(table)
    assert not data_files(table)
    assert values(table.read_all(), "name") == ["a", "b"]
    table.append(rows((0, "c", 1)))
    compact(table)
    assert values(table.spark.read.parquet(table.path), "name") == ["a", "b", "c"]


def test_metadata_recovers_from_truncated_write(spark, tmp_path):
    metadata = TableMetadata(spark, str(tmp_path))
    metadata.update(step="one")
    # Simulate the next update being interrupted mid-write.
    (tmp_path / "_notes.0.json").write_text('{"version": 2, "st')
    assert metadata.get("step") == "one"
    metadata.update(step="two")
    assert metadata.get("step") == "two"


def test_full_overwrite_can_drop_columns_and_change_types(table, rows):
    table.append(rows((-5, "old", 1), (0, "old", 1)))
    table.replace_window(
        rows((0, "new", 1)).drop("name").withColumn("amount", lit("one")), None
    )
    assert values(table.read_all()) == [(day(0), "one")]


def test_deltas_apply_exactly_once_across_retries_and_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(deltas, "SETTLE_EVERY_BATCHES", 3)
    for batch_id in (0, 1, 2, 3, 3):
        deltas.add_delta(table, rows((0, "a", 10**batch_id)), add_up, batch_id)
    assert values(deltas.read_combined(table, add_up), "amount") == [1111]
    assert values(table.read_all(), "amount") == [111, 1000]
    with pytest.raises(ValueError, match="past batch 2"):
        deltas.add_delta(table, rows((0, "a", 1)), add_up, 2)
