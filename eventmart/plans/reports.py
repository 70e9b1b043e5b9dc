"""Reports: models that span all dates, fully rebuilt from the stored mart and never from a feed."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, lit, struct

from eventmart.functions.dates import date_literal
from eventmart.models import queries as models
from eventmart.plans.overwrite import get_latest_run_date
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import run_concurrently, small_scans
from eventmart.schema import SESSION_KEY
from eventmart.tables.dated import DateTable

STANDARD_REPORTS = {
    "daily_revenue": models.daily_revenue,
    "channel_performance": models.channel_performance,
    "page_performance": models.page_performance,
    "consent_reconciliation": models.consent_reconciliation,
    "active_visitors": models.active_visitors,
    "whole_sessions": models.whole_sessions,
    "person_lifetime_value": models.person_lifetime_value,
}
REPORTS = STANDARD_REPORTS | {
    "session_facts": models.session_view,
    "session_first_event": models.session_first_event,
    "session_source_change": models.session_source_change,
    "registration_attribution": models.registration_attribution,
    "offline_conversion_sessions": models.offline_conversion_sessions,
    "infer_missing_sessions": models.infer_missing_sessions,
    "conversion_funnel": models.conversion_funnel,
    "lifetime_value": models.lifetime_value,
    "cohort_retention": models.cohort_retention,
    "consent_history": models.consent_history,
    "page_purchase_chance": models.page_purchase_chance,
}


def build_reports(
    warehouse: Warehouse, names: Collection[str] = tuple(STANDARD_REPORTS)
) -> None:
    """Build the named reports concurrently, overwriting their existing contents."""
    if unknown := set(names).difference(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(REPORTS)}"
        )
    mart = warehouse.mart
    if not mart.exists():
        raise FileNotFoundError(f"there is no mart at {mart.path}")
    mart.require_finished()
    as_of = date_literal(get_latest_run_date(mart) or datetime.now(UTC).date())

    def build_report(name: str) -> None:
        report_df = REPORTS[name](warehouse.spark, warehouse.root)
        table = report_table(warehouse, name, report_df.columns[0])
        table.replace_window(report_df.withColumn(table.partition_by, as_of), None)

    # Use small scans throughout: some models sort the mart in separate steps before the write.
    with small_scans(warehouse.spark):
        run_concurrently(
            warehouse.spark, *(partial(build_report, name) for name in set(names))
        )


def report_table(warehouse: Warehouse, name: str, *cluster_by: str) -> DateTable:
    """Return a report's table, whose single partition is the date of the mart run it reflects."""
    return DateTable(
        warehouse.spark, f"{warehouse.root}/reports/{name}", "as_of", cluster_by
    )


def stored_reports(warehouse: Warehouse) -> list[str]:
    return [name for name in REPORTS if report_table(warehouse, name).exists()]


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    table = report_table(warehouse, name)
    return table.read_all().drop(table.partition_by)


def control_totals(warehouse: Warehouse, name: str) -> DataFrame:
    """Return a stored report's row count and the sum of each count column, for reconciliation."""
    report_df = read_report(warehouse, name)
    column_totals = [
        struct(
            lit(name).alias("model_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(column), lit(0)).alias("total"),
        )
        for column, dtype in report_df.dtypes
        if dtype == "bigint" and column not in SESSION_KEY
    ]
    return report_df.agg(array(*column_totals).alias("lines")).select(inline("lines"))
