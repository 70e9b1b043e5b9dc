"""A partitioned Parquet table whose data is modified only through Spark's DataFrameWriter."""

import secrets
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from eventmart.runtime import (
    is_clustered_by,
    described_as,
    fits_one_task,
    empty_dataframe,
    small_scans,
)
from eventmart.schema import find_type_changes, merge_schemas
from eventmart.tables import files
from eventmart.tables.notes import TableMetadata

# Optional column that assigns rows to output files: at most one file per partition and value.
FILE_NUMBER = "_file_number"
# Marker column for rows that are already grouped by partition and are written without a shuffle.
TASK = "_task"
# In a rewrite, this column lists the partitions affected by each row.
CHANGED_PARTITIONS = "_changed_partitions"
# Number of hash buckets for the clustering columns. Different buckets rarely share a file.
CLUSTER_GROUPS = 128
# Tables are compressed with Zstandard unless this session config specifies a codec.
COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"


def mark_prepartitioned(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as having few table partitions per task, so writes skip the shuffle."""
    return df.withColumn(TASK, spark_partition_id())


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned on a date or a small integer, with its files sorted by ``cluster_by``.

    Partitions are identified by their value as a string. Writes overwrite individual partitions,
    never the table directory, and reject a directory whose partitions were not written by this
    class. Concurrent writers are not supported. Spark job descriptions for writes use ``label``,
    falling back to the directory name.
    """

    spark: SparkSession
    path: str
    partition_by: str = "event_date"
    cluster_by: tuple[str, ...] = ()
    label: str | None = None

    @property
    def notes(self) -> TableMetadata:
        return TableMetadata(self.spark, self.path)

    @property
    def quarantine_path(self) -> str:
        """The sibling directory that stores rows rejected during a load."""
        return f"{self.path.rstrip('/')}_quarantine"

    def exists(self) -> bool:
        return self.notes.get("schema") is not None

    def schema(self) -> StructType:
        """Return the merged schema of all writes. Columns missing from older files read as null."""
        stored_json = self.notes.get("schema")
        if stored_json is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(stored_json)

    def partitions(self) -> list[str]:
        """List every partition ever written, including those that are now empty."""
        pending = self.notes.get("pending_rewrite", {})
        return sorted({*self._partition_folders(), *pending.get("partitions", ())})

    def has_rows(self, partition: str) -> bool:
        return files.find_data_file(self.spark, self._folder(partition)) is not None

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return df.agg(collect_set(col(self.partition_by).cast("string"))).first()[0]

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return col(self.partition_by).cast("string").isin(*partitions)

    def read_all(self) -> DataFrame:
        return self.read_partitions(self.partitions())

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in any others.

        Partitions with a pending rewrite are read from staging, so it never appears half applied.
        """
        schema, requested = self.schema(), set(partitions)
        pending = requested.intersection(
            self.notes.get("pending_rewrite", {}).get("partitions", ())
        )
        committed = requested.intersection(self._partition_folders()) - pending
        if committed:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(*map(self._folder, sorted(committed)))
        else:
            df = empty_dataframe(self.spark, schema)
        if pending:
            df = df.unionByName(self._saved_rows(pending), allowMissingColumns=True)
        return df.select(*schema.names)

    def declare(self, schema: StructType) -> None:
        """Create the table if it does not exist, and add any new columns to its schema."""
        schema = StructType([field for field in schema if field.name != TASK])
        stored_json = self.notes.get("schema")
        if stored_json is None and self.partitions():
            raise FileExistsError(
                f"{self.path} holds partitions that belong to something else"
            )
        if stored_json is not None:
            stored_schema = StructType.fromJson(stored_json)
            if type_conflicts := find_type_changes(stored_schema, schema):
                raise TypeError(
                    f"{self.path} stores other types for {', '.join(type_conflicts)}"
                )
            schema = merge_schemas(schema, stored_schema)
        schema_json = schema.toNullable().jsonValue()
        if schema_json != stored_json:
            self.notes.update(schema=schema_json)

    def cluster_group(self) -> Column:
        return pmod(xxhash64(lit(0), *self.cluster_by), lit(CLUSTER_GROUPS))

    def in_place_if_grouped(self, df: DataFrame) -> DataFrame:
        """Mark a large batch to skip the write shuffle if it is already clustered by partition.

        The check scans the partition column, so it is best suited to DataFrames read from files.
        """
        return mark_prepartitioned(df) if is_clustered_by(df, self.partition_by) else df

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` to match the table's file layout."""
        if FILE_NUMBER in df.columns:
            partitioned_df = df.repartition(self.partition_by, FILE_NUMBER).drop(
                FILE_NUMBER
            )
        elif TASK in df.columns:
            partitioned_df = df.drop(TASK)
        elif not self.cluster_by or fits_one_task(df):
            # Rebalancing gives a small partition one file and splits a large one across tasks.
            partitioned_df = df.hint("rebalance", self.partition_by)
        else:
            # Bucketing keeps a rare key in few of a large partition's files; hot keys still split.
            bucketed_df = df.withColumn("_group", self.cluster_group())
            partitioned_df = bucketed_df.hint(
                "rebalance", self.partition_by, "_group"
            ).drop("_group")
        return partitioned_df.sortWithinPartitions(self.partition_by, *self.cluster_by)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self.recover()
        # Appends stage their files under an attempt ID, 0 by default. Reusing the ID would also
        # commit any files left there by a killed append.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._write(df, "append", attempt_options)

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append idempotently by increasing ``batch_id``. A retry replaces that batch's rows."""
        df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        self.declare(df.schema)
        self.recover()
        if batch_id > self.notes.get("last_batch_id", -1):
            self.notes.update(last_batch_id=batch_id)
            self.append(df)
        elif partitions := self.partitions_of(df):
            other_batches_df = self.read_partitions(partitions).filter(
                ~col("batch_id").eqNullSafe(batch_id)
            )
            self.rewrite(
                other_batches_df.unionByName(df, allowMissingColumns=True), partitions
            )

    def replace(
        self, df: DataFrame, partitions: Collection[str] = (), declare: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        Spark stages the new files and commits them once every task has succeeded. An interrupted
        commit is repaired by retrying the call, so ``df`` must not be derived from this table;
        use :meth:`rewrite` for that. If ``declare`` is false, the caller must record the schema.
        """
        self.recover()
        self._swap_in(df, partitions, declare)

    def rewrite(
        self, df: DataFrame, partitions: Collection[str] | None = None, **metadata: Any
    ) -> list[str]:
        """Overwrite ``partitions`` with rows derived from their current contents.

        These rows cannot be recomputed after a partial overwrite, so they are first written to a
        hidden staging directory, from which :meth:`recover` can resume. ``metadata`` is stored in
        the same update that commits the rewrite. ``partitions`` defaults to those listed in the
        ``CHANGED_PARTITIONS`` column. Returns the overwritten partitions.
        """
        with files.working_folder(self.spark, f"{self.path}/_rewrites") as staging_dir:
            self._save(df, staging_dir)
            if partitions is None:
                staged_df = self.spark.read.schema(df.schema).parquet(staging_dir)
                changed_df = staged_df.select(
                    explode(CHANGED_PARTITIONS).alias(self.partition_by)
                )
                partitions = self.partitions_of(changed_df)
            pending = {
                "folder": staging_dir.removeprefix(self.path),
                "schema": df.drop(CHANGED_PARTITIONS).schema.jsonValue(),
                "partitions": sorted(partitions),
            }
            self.notes.update(pending_rewrite=pending, **metadata)
            self.recover()
        return pending["partitions"]

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` as temporary Parquet, so each pass reads only the columns it needs."""
        with files.working_folder(self.spark, f"{self.path}/_rewrites") as staging_dir:
            self._save(df, staging_dir)
            yield self.spark.read.schema(df.schema).parquet(staging_dir)

    def recover(self) -> None:
        """Complete any pending rewrite. Call this before reading the input for another rewrite."""
        pending = self.notes.get("pending_rewrite")
        if pending is None:
            return
        if partitions := pending["partitions"]:
            self._swap_in(self._saved_rows(partitions), partitions)
        self.notes.update(pending_rewrite=None)

    def _save(self, df: DataFrame, staging_dir: str) -> None:
        with small_scans(self.spark):
            df.write.parquet(staging_dir, compression=self._codec())

    def _saved_rows(self, partitions: Collection[str]) -> DataFrame:
        pending = self.notes.get("pending_rewrite")
        reader = self.spark.read.schema(StructType.fromJson(pending["schema"]))
        return reader.parquet(self.path + pending["folder"]).filter(
            self.is_in(partitions)
        )

    def _swap_in(
        self, df: DataFrame, partitions: Collection[str], declare: bool = True
    ) -> None:
        partition_dirs = [
            self._folder(name)
            for name in self._partition_folders()
            if name in partitions
        ]
        old_files = {
            path: files.find_data_file(self.spark, path) for path in partition_dirs
        }
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"}, declare)
        for path, old_file in old_files.items():
            # File names are unique per write, so a remaining file means no overwrite happened here.
            if old_file and files.exists(self.spark, old_file):
                self._overwrite_with_no_rows(path)

    def _partition_folders(self) -> list[str]:
        prefix = f"{self.partition_by}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_by}={partition}"

    def _codec(self) -> str:
        return self.spark.conf.get(COMPRESSION_CODEC_KEY, "zstd")

    def _write(
        self, df: DataFrame, mode: str, options: dict, declare: bool = True
    ) -> None:
        df = self.arrange(df)
        if declare:
            self.declare(df.schema)
        writer = df.write.partitionBy(self.partition_by).options(**options).mode(mode)
        table_name = self.label or self.path.rstrip("/").rpartition("/")[2]
        with described_as(self.spark, f"{mode} {table_name}"), small_scans(self.spark):
            writer.parquet(self.path, compression=self._codec())

    def _overwrite_with_no_rows(self, partition_dir: str) -> None:
        # Dynamic overwrite skips partitions with no new rows, so truncating requires static mode.
        writer = empty_dataframe(self.spark, self.schema()).write.partitionBy(
            self.partition_by
        )
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            partition_dir
        )
