"""End-to-end jobs that run on a data directory and return a view of their published output.

Each job builds its own warehouse or report store at `output`, which defaults to scratch space.
The data directory is never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_revenue
from starloom.operators.frames import union_and_sum, union_all
from starloom.plans import exports
from starloom.plans.refresh import MUTABLE_ATTRIBUTES, refresh_masters
from starloom.plans.repair import QUARANTINED_FACTS, repair_orphans
from starloom.quality.constraints import profile_columns
from starloom.schema import DIM_ARTICLE, DIM_CUSTOMER, FACT_SALES, REVENUE, STAR_TABLES
from starloom.scratch import materialize
from starloom.sources.store import get_output_store
from starloom.sources.tables import read_star
from starloom.star import Star

log = logging.getLogger(__name__)


def analysis_report_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five standard reports and return each stored report's row count and revenue."""
    snapshot = exports.export_reports(
        read_star(spark, data_dir), get_output_store(spark, output)
    )

    def compute_control_totals(name: str) -> DataFrame:
        report = snapshot.read(name)
        revenue = (
            sum_revenue("revenue")
            if "revenue" in report.columns
            else F.lit(None).cast(REVENUE)
        )
        return report.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            revenue.alias("revenue"),
        )

    return union_all(compute_control_totals(name) for name in exports.STANDARD_REPORTS)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the dashboard's daily summary table and return the stored result.

    The grain is one row per day, cohort, channel and tone. Any of these may be unknown, so sales
    and revenue totals reconcile with the fact table.
    """
    return exports.refresh_dashboard(
        read_star(spark, data_dir), get_output_store(spark, output)
    )


def _row_counts(star: Star, name: str) -> DataFrame:
    return union_all(
        star.table(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias(name)
        )
        for table in STAR_TABLES
    )
