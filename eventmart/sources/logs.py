"""Readers for the warehouse job history and the scheduler's refresh run log."""

from pyspark.sql import DataFrame, SparkSession

JOB_SCHEMA = (
    "job_id STRING, creation_time TIMESTAMP, job_type STRING, query STRING, "
    "total_bytes_billed BIGINT, destination_table STRING"
)
RUN_SCHEMA = "run_id BIGINT, started_at TIMESTAMP, run_kind STRING, lookback_days INT, status STRING"


def read_jobs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(JOB_SCHEMA).parquet(f"{root}/warehouse_jobs.parquet")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(f"{root}/refresh_runs.parquet")


def filter_successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("status = 'SUCCEEDED'")
