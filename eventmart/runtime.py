"""Utilities for Spark session setup, shared storage and concurrent job execution."""

import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id
from pyspark.sql.types import StructType

T = TypeVar("T")

# Parquet has no statistics for Spark's default timestamp encoding, which prevents data skipping.
PRUNABLE_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_DEFAULTS = {
    **PRUNABLE_TIMESTAMPS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Runs and micro-batches repeat their plans; the default of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Events take many times their Parquet size in memory, so sorting a much larger split would spill.
SORTED_SCAN_BYTES = 16 * 1024**2
# Approximate size of events shuffled by key, relative to Zstandard-compressed Parquet.
SHUFFLE_EXPANSION_FACTOR = 6

# Per session: the ``small_scans`` reference count and the exit stack that restores the config.
_small_scans: dict[SparkSession, tuple[int, ExitStack]] = {}
_small_scans_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings."""
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName("eventmart")
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out and get a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="eventmart-")
    if (
        not checkpoint_dir
        or urlparse(shared_dir).path.strip("./") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so the optimizer gets accurate size statistics.

    Use this instead of :func:`materialize` for iterative joins. A checkpoint inherits its plan's
    size estimate, which every join multiplies, so big-integer arithmetic would dominate planning
    time after a dozen iterations.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits. Use before work far costlier than the shuffle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() < cores else rows


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``64m``, in bytes."""
    number, unit = re.match(r"(\d+)([kmgt]?)", spark.conf.get(key).lower()).groups()
    return int(number) << 10 * " kmgt".index(unit)


def fits_one_task(rows: DataFrame, expansion_factor: int = 1) -> bool:
    """Check if total input size times ``expansion_factor`` is below the advisory partition size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    advisory_bytes = get_conf_bytes(rows.sparkSession, ADVISORY_PARTITION_SIZE_KEY)
    return sum(int(str(size)) for size in sizes) * expansion_factor < advisory_bytes


def is_clustered_by(rows: DataFrame, column: str) -> bool:
    """Check if a large input is clustered well enough to partition by ``column`` without a shuffle.

    True if the write would produce at most two files per task plus two per distinct value.
    """
    if fits_one_task(rows, SHUFFLE_EXPANSION_FACTOR):
        return False
    split_values = (
        rows.select(column).withColumn("_split", spark_partition_id()).distinct()
    )
    max_files = 2 * (count_distinct("_split") + count_distinct(column))
    with small_scans(rows.sparkSession):
        return split_values.agg(count("*") <= max_files).first()[0]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_row = spark.range(1).select(lit(None).cast(schema).alias("row"))
    return null_row.select("row.*").limit(0)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort its split in memory.

    Contexts may overlap across threads; the original setting is restored when the last one exits.
    """
    with _small_scans_lock:
        ref_count, stack = _small_scans.get(spark, (0, ExitStack()))
        if (
            not ref_count
            and get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY) > SORTED_SCAN_BYTES
        ):
            stack.enter_context(
                configured(spark, {MAX_PARTITION_BYTES_KEY: str(SORTED_SCAN_BYTES)})
            )
        _small_scans[spark] = ref_count + 1, stack
    try:
        yield
    finally:
        with _small_scans_lock:
            ref_count, stack = _small_scans.pop(spark)
            if ref_count > 1:
                _small_scans[spark] = ref_count - 1, stack
            else:
                stack.close()


@contextmanager
def described_as(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description shown in the event log for Spark jobs started in this context.

    Nested descriptions are joined with a colon, outermost first.
    """
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(f"{previous}: {description}" if previous else description)
    try:
        yield
    finally:
        sc.setJobDescription(previous)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
