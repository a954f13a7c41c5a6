"""Export reports for downstream users and tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import dashboard, standard
from starloom.session import run_concurrently
from starloom.sources.store import Snapshot, TableStore
from starloom.star import Star
from starloom.warehouse.storage import Warehouse

STANDARD_REPORTS = {
    "monthly_growth_by_cohort": standard.monthly_growth,
    "attribute_value": standard.attribute_value,
    "catalog_cleanup": standard.clean_catalog,
    "top_product_types_by_cohort": standard.top_product_types,
    "ytd_revenue_by_cohort_channel": standard.ytd_revenue,
}
DAILY_SUMMARY = "daily_summary"


def export_warehouse_reports(
    spark: SparkSession, location: str, output: str
) -> Snapshot:
    """Export the standard reports from the latest warehouse version. Safe to run during a load."""
    return export_reports(Warehouse(spark, location).star(), TableStore(spark, output))


def export_reports(star: Star, output: TableStore) -> Snapshot:
    """Write each standard report to its own folder, atomically replacing the previous export."""
    draft = output.draft()

    def write_report(name: str) -> None:
        draft.replace(name, STANDARD_REPORTS[name](star))

    run_concurrently(
        output.spark, *(partial(write_report, name) for name in STANDARD_REPORTS)
    )
    return draft.publish()


def refresh_dashboard(star: Star, output: TableStore) -> DataFrame:
    """Rebuild the summary table that the dashboard imports and return the stored result."""
    return output.replace(DAILY_SUMMARY, dashboard.daily_summary(star))
