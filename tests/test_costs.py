from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from eventmart.checks.cost import job_cost
from eventmart.checks.suite import results_table
from eventmart.checks.thresholds import Thresholds
from eventmart.plans import queries
from eventmart.plans.actions import run_actions
from eventmart.plans.settings import Settings
from eventmart.runtime import described_as
from eventmart.sources.event_log import read_job_history, recording
from eventmart.sources.feeds import FeedTables
from eventmart.statements import load_statement
from tests.compare import run_sql
from tests.rows import TODAY, values


def test_event_log_records_io_metrics_per_job(spark, awkward_dir, tmp_path):
    daily_df = FeedTables(spark, awkward_dir).daily()
    log_dir = str(tmp_path / "log")
    with recording(spark, log_dir):
        with described_as(spark, "copy the feed"):
            daily_df.repartition(2).write.parquet(str(tmp_path / "copy"))
        with described_as(spark, "read the copy"):
            spark.read.schema(daily_df.schema).parquet(str(tmp_path / "copy")).toArrow()
        with described_as(spark, "fail"), pytest.raises(SparkRuntimeException):
            daily_df.selectExpr("raise_error(event_name)").collect()
    history_df = read_job_history(spark, log_dir)
    jobs = {job.query: job for job in history_df.collect()}

    copy_job = jobs["copy the feed"]
    output_bytes = sum(file.stat().st_size for file in tmp_path.glob("copy/*.parquet"))
    assert copy_job.destination_table == "copy"
    assert copy_job.rows_read == copy_job.rows_written == daily_df.count()
    assert copy_job.bytes_written == output_bytes
    assert jobs["read the copy"].total_bytes_billed == pytest.approx(
        output_bytes, rel=0.25
    )
    assert (jobs["fail"].total_bytes_billed, jobs["fail"].destination_table) == (
        None,
        None,
    )

    report_df = job_cost(
        history_df, datetime.now(UTC), Thresholds(job_pattern="%copy%")
    )
    assert values(report_df, "query") == ["copy the feed", "read the copy"]


def test_job_history_includes_refresh_runs(spark, awkward_dir):
    history_df = queries.scan_job_history(spark, awkward_dir)
    assert job_cost(history_df, datetime.now(UTC)).filter("gib_billed > 0").count() == 2
    write_jobs_df = history_df.filter("rows_written > 0")
    tables_per_run = ["mart", "mart_quarantine", "sessions"]
    assert values(write_jobs_df, "destination_table") == sorted(tables_per_run * 2)


def test_load_strategy_cost_increases_with_coverage(spark, sample_dir):
    input_dir = sample_dir("sf0.1")
    costs = queries.strategy_cost_comparison(spark, input_dir).collect()
    rows_written = {row.strategy: row.rows_written for row in costs}
    bytes_read = {row.strategy: row.bytes_read for row in costs}
    assert (
        0
        < bytes_read["checkpoint"]
        < bytes_read["overwrite"]
        < bytes_read["merge"]
        <= 0.8 * bytes_read["full_refresh"]
    )
    assert (
        0
        < rows_written["checkpoint"]
        < rows_written["overwrite"]
        < rows_written["merge"]
    )
    assert rows_written["full_refresh"] >= len(
        run_sql(input_dir, load_statement("plans", "full_refresh"))
    )


def test_validation_reports_mart_jobs_from_event_log(
    spark, awkward_dir, tables, tmp_path
):
    settings = Settings(
        awkward_dir, tables.root, job_history=f"{tmp_path}/log", run_date=TODAY
    )
    with recording(spark, settings.job_history):
        run_actions(spark, settings, tags=["two-tier", "validation"])
    report_df = results_table(spark, tables.check_results, "job_cost").read_all()
    assert values(report_df.filter("gib_billed > 0"), "query") == [
        "overwrite stg_web__events"
    ]
