"""Build a job history from Spark event logs so the cost checks can monitor refreshes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    timestamp_millis,
    when,
)

from eventmart.runtime import configured, materialize
from eventmart.tables import files

_LOG_SCHEMA = """
    Event STRING, executionId BIGINT, time BIGINT, description STRING,
    physicalPlanDescription STRING, errorMessage STRING,
    Properties STRUCT<`spark.sql.execution.id`: STRING>,
    `Stage ID` BIGINT, `Stage Info` STRUCT<`Stage ID`: BIGINT>,
    `Task Metrics` STRUCT<
        `Executor Run Time`: BIGINT,
        `Input Metrics`: STRUCT<`Bytes Read`: BIGINT, `Records Read`: BIGINT>,
        `Output Metrics`: STRUCT<`Bytes Written`: BIGINT, `Records Written`: BIGINT>,
        `Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT>>
"""

# Maps each job metric to its field path in a TaskEnd event's metrics.
TASK_METRICS = {
    "bytes_read": "`Input Metrics`.`Bytes Read`",
    "rows_read": "`Input Metrics`.`Records Read`",
    "bytes_written": "`Output Metrics`.`Bytes Written`",
    "rows_written": "`Output Metrics`.`Records Written`",
    "bytes_shuffled": "`Shuffle Write Metrics`.`Shuffle Bytes Written`",
    "task_millis": "`Executor Run Time`",
}

# Vectored reads bypass the file system's byte counters. Set this when measuring bytes read.
READ_METRICS_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}

# A log file is named after its application, with a part number if logs are rolled.
_APPLICATION_PATTERN = r"^(?:events_\d+_)?([^.]+)"
# The table name is the last output path segment, ignoring rewrite and partition subdirectories.
_DESTINATION_PATTERN = (
    r"\) Execute InsertIntoHadoopFsRelationCommand\n.*\nArguments: [^,]*?"
    r"([^/,]+)(?:/_rewrites/\w+|/\w+=[^/,]+)?,"
)


@contextmanager
def recording(spark: SparkSession, folder: str) -> Iterator[None]:
    """Log this context's Spark events to ``folder``, even if cluster event logging is disabled."""
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        sc.applicationId(),
        sc.applicationAttemptId(),
        files.make_folder(spark, folder),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        with configured(spark, READ_METRICS_CONF):
            yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def read_job_history(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one row per SQL execution in the event logs under ``log_dir``.

    The warehouse job history columns come first, followed by the task metrics. Bytes read are
    reported as bytes billed, which is null for failed or unfinished executions.
    """
    events = materialize(_relevant_events(spark, log_dir))
    metric_sums = [F.sum(name).alias(name) for name in TASK_METRICS]
    stages = (
        events.filter("stage IS NOT NULL")
        .groupBy("application", "stage")
        .agg(F.min("execution").alias("execution"), *metric_sums)
    )
    executions = (
        events.filter("stage IS NULL")
        .unionByName(stages, allowMissingColumns=True)
        .groupBy("application", "execution")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("started", "succeeded", "query", "destination")
            ),
            *metric_sums,
        )
        .filter("started IS NOT NULL")
        .fillna(0, list(TASK_METRICS))
    )
    return executions.select(
        concat_ws(":", "application", "execution").alias("job_id"),
        timestamp_millis("started").alias("creation_time"),
        lit("QUERY").alias("job_type"),
        "query",
        when(col("succeeded"), col("bytes_read")).alias("total_bytes_billed"),
        col("destination").alias("destination_table"),
        *TASK_METRICS,
    )


def _relevant_events(spark: SparkSession, log_dir: str) -> DataFrame:
    events = (
        spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True).json(log_dir)
    )
    event_type = substring_index("Event", "SparkListener", -1)
    stage_execution_id = col("Properties.`spark.sql.execution.id`").cast("long")
    destination = regexp_extract("physicalPlanDescription", _DESTINATION_PATTERN, 1)
    no_error = coalesce("errorMessage", lit("")) == ""
    is_relevant = event_type.isin(
        "SQLExecutionStart", "SQLExecutionEnd", "StageSubmitted", "TaskEnd"
    )
    return events.filter(is_relevant).select(
        regexp_extract("_metadata.file_name", _APPLICATION_PATTERN, 1).alias(
            "application"
        ),
        coalesce("executionId", stage_execution_id).alias("execution"),
        coalesce("`Stage ID`", "`Stage Info`.`Stage ID`").alias("stage"),
        when(event_type == "SQLExecutionStart", col("time")).alias("started"),
        ((event_type == "SQLExecutionEnd") & no_error).alias("succeeded"),
        col("description").alias("query"),
        nullif(destination, lit("")).alias("destination"),
        *(
            col(f"`Task Metrics`.{path}").alias(name)
            for name, path in TASK_METRICS.items()
        ),
    )
