"""Standard reports and dashboard queries that run on the star schema in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import dashboard, standard
from starloom.sources.tables import read_star

# Default dashboard filters: the younger generations in the summer of 2018.
OPENING_FROM = date(2018, 6, 1)
OPENING_TO = date(2018, 9, 30)
DEFAULT_COHORTS = ("Gen Z", "Millennial")


def monthly_growth_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers, revenue and month-over-month growth for each generation.

    Returns one row per month and cohort with sales, ordered by cohort, then month descending. Fact
    rows with an unknown date or cohort are excluded. `growth_pct` is null in a cohort's first month
    and after a month with zero revenue.
    """
    return standard.monthly_growth(read_star(spark, data_dir))


def attribute_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product groups and types with the highest sales value.

    Labels are normalized first so that spelling variants are grouped together. Only combinations
    with more than 50 sales are included. `avg_ticket` is the mean price per line, not per basket.
    """
    return standard.attribute_value(read_star(spark, data_dir))


def catalog_cleanup(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Return the catalogue with main tones and cleaned department names.

    Returns one row per article that has a colour. The main tone is the colour's first word, so
    'Light Sand' maps to LIGHT; it is null if the name does not start with an unaccented letter.
    """
    return standard.clean_catalog(read_star(spark, data_dir), preview)


def top_product_types_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling product types for each generation.

    Types are ranked by revenue over all dates. Ties share a rank, so a cohort can have more than
    three rows. Articles without a type are ranked together as a separate type.
    """
    return standard.top_product_types(read_star(spark, data_dir))


def ytd_revenue_by_cohort_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date revenue by generation and channel.

    Each group has one row per month with sales, latest first. The running total resets in January.
    """
    return standard.ytd_revenue(read_star(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, active customers and average ticket.

    Fact rows with no matching dimension row are included, so other reports can have lower totals.
    """
    return dashboard.headline_kpis(read_star(spark, data_dir))


def revenue_by_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and sales volume by main colour tone.

    Feeds the dashboard's treemap. Colours with no extractable tone are grouped under a null tone.
    Articles without a colour are excluded from both the rows and the share denominator.
    """
    return dashboard.revenue_by_tone(read_star(spark, data_dir))


def ytd_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date revenue for the store and online channels.

    Feeds the dashboard's area chart. Sales to unknown customers are included.
    """
    return dashboard.ytd_revenue_by_channel(read_star(spark, data_dir))


def sliced_dashboard(
    spark: SparkSession,
    data_dir: str,
    date_from: date | None = OPENING_FROM,
    date_to: date | None = OPENING_TO,
    cohorts: Sequence[str] | None = DEFAULT_COHORTS,
) -> DataFrame:
    """Build all dashboard panels, filtered by date range and cohort.

    The 'total', 'month', 'channel' and 'tone' panels aggregate the same fact rows, so each sums to
    the same revenue. Pass `None` to disable a slicer.
    """
    return dashboard.build_panels(
        read_star(spark, data_dir).sliced(date_from, date_to, cohorts)
    )


def sliced_monthly_growth(
    spark: SparkSession,
    data_dir: str,
    date_from: date | None = OPENING_FROM,
    date_to: date | None = OPENING_TO,
    cohorts: Sequence[str] | None = DEFAULT_COHORTS,
) -> DataFrame:
    """Compute growth between consecutive calendar months, filtered by date range and cohort.

    Every selected month and cohort has a row, zero-filled where there were no sales.
    """
    return standard.sliced_growth(
        read_star(spark, data_dir), date_from, date_to, cohorts
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs for every combination of the month, cohort and channel slicers.

    Distinct customer counts are not additive across months or channels, so they are precomputed for
    dashboards. The `by_` flags distinguish a disabled slicer from an unknown value; both are null.
    """
    return dashboard.kpi_cube(read_star(spark, data_dir))
