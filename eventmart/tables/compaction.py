"""Small-file compaction for partitions fragmented by repeated appends."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    regexp_extract,
    xxhash64,
)

from eventmart.tables.partitioned import FILE_NUMBER, PartitionedTable

TARGET_FILE_BYTES = 256 * 1024**2


def file_statistics(table: PartitionedTable) -> DataFrame:
    """Return ``files`` and ``bytes`` per ``partition`` from a listing, without opening files."""
    files_df = table.spark.read.format("binaryFile").load(table.path)
    partition = regexp_extract("path", f".*/{table.partition_by}=([^/]+)/", 1)
    return files_df.groupBy(partition.alias("partition")).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: PartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact and cluster partitions with too many files for their size; return their names."""
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.path}")
    table.recover()
    target_file_counts = {
        partition: target_count
        for partition, file_count, size_bytes in file_statistics(table).collect()
        if file_count > (target_count := math.ceil(size_bytes / target_file_bytes))
    }
    if not target_file_counts:
        return []

    table.rewrite(_assign_file_numbers(table, target_file_counts), target_file_counts)
    return sorted(target_file_counts)


def _assign_file_numbers(
    table: PartitionedTable, file_counts: dict[str, int]
) -> DataFrame:
    """Assign each partition's rows to evenly sized output files, ordered by cluster group."""
    # File path and row index are unique and stable, so even exact duplicates distribute evenly.
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    existing_df = table.read_partitions(file_counts)
    hashed_df = existing_df.withColumns(
        {"_group": table.cluster_group(), "_draw": row_hash}
    )
    keys = [table.partition_by, "_group"]
    window = Window.partitionBy(table.partition_by)
    file_count_map = map_from_arrays(
        lit(list(file_counts)), lit(list(file_counts.values()))
    )
    range_cols = {
        "_before": F.sum("_rows").over(window.orderBy("_group")) - col("_rows"),
        "_all": F.sum("_rows").over(window),
        "_files": file_count_map[col(table.partition_by).cast("string")],
    }
    ranges_df = (
        hashed_df.groupBy(*keys).agg(count("*").alias("_rows")).withColumns(range_cols)
    )
    file_number = expr("(_before + pmod(_draw, _rows)) * _files div _all").alias(
        FILE_NUMBER
    )
    # Safe to broadcast: the number of rows per compacted partition is bounded.
    return hashed_df.join(broadcast(ranges_df), keys).select(
        *existing_df.columns, file_number
    )
