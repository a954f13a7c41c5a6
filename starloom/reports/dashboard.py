"""Dashboard datasets. Pass `star.sliced(...)` to apply the dashboard's slicers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.dates import month_start
from starloom.functions.money import (
    safe_divide,
    sales_measures,
    rollup_measures,
    sum_revenue,
)
from starloom.functions.text import extract_main_tone
from starloom.operators.joins import join_lookup_tables
from starloom.operators.series import with_year_to_date
from starloom.operators.totals import aggregate_sales
from starloom.star import Star


def headline_kpis(star: Star) -> DataFrame:
    """Return one row with total revenue, active customers, average line price and sales count."""
    return (
        star.facts.groupBy("customer_sk")
        .agg(*sales_measures())
        .agg(*_kpi_aggregates())
        .fillna({"n_sales": 0})
        .select(
            F.col("revenue").alias("total_revenue"),
            "active_customers",
            "avg_ticket",
            "n_sales",
        )
    )


def revenue_by_tone(star: Star) -> DataFrame:
    """Compute revenue, sales count and revenue share by main colour tone for the treemap."""
    articles_with_colour = star.articles.filter(F.col("colour_group_name").isNotNull())
    tone_sales = aggregate_sales(
        star.facts,
        {"article_sk": _get_article_tones(articles_with_colour)},
        ["main_tone"],
    )
    # Include both measures in the total so Spark reuses the per-tone shuffle instead of rescanning.
    share = safe_divide(
        "revenue", tone_sales.select(F.struct(*rollup_measures())).scalar()["revenue"]
    )
    return tone_sales.select(
        "main_tone", "revenue", "n_sales", share.alias("revenue_share")
    )


def ytd_revenue_by_channel(star: Star) -> DataFrame:
    """Compute monthly and year-to-date revenue by channel for the area chart."""
    monthly_revenue = (
        star.dated_facts("year", "month")
        .join(star.channel_ids(), "channel_sk")
        .groupBy("year", "month", "sales_channel_id")
        .agg(sum_revenue("price").alias("revenue"))
    )
    return with_year_to_date(monthly_revenue, "year", "month", by=["sales_channel_id"])


def build_panels(star: Star) -> DataFrame:
    """Compute headline KPIs overall and by month, channel and tone in one fact table scan."""
    month = F.format_string("%04d-%02d", F.year("full_date"), F.month("full_date"))
    enriched_facts = (
        join_lookup_tables(
            star.facts, {"article_sk": _get_article_tones(star.articles)}, how="left"
        )
        .join(star.calendar(month.alias("month")), "date_sk", "left")
        .join(star.channel_ids(), "channel_sk", "left")
        .withColumn("channel", F.col("sales_channel_id").cast("string"))
        .withColumnRenamed("main_tone", "tone")
    )
    panel_cols = ("month", "channel", "tone")
    grouping_sets = [["customer_sk"], *(["customer_sk", name] for name in panel_cols)]
    panel = first_matching_label(
        {name: F.grouping(name) == 0 for name in panel_cols}, otherwise="total"
    )
    label = F.when(F.col("panel") == "total", "all").otherwise(F.coalesce(*panel_cols))
    return (
        enriched_facts.groupingSets(grouping_sets, "customer_sk", *panel_cols)
        .agg(panel.alias("panel"), *sales_measures())
        .groupBy("panel", label.alias("label"))
        .agg(*_kpi_aggregates())
    )


def kpi_cube(star: Star) -> DataFrame:
    """Compute headline KPIs for every subset of the month, cohort and channel slicers.

    Each customer belongs to one cohort, so distinct customer counts are additive across cohorts.
    Only month and channel are therefore rolled up per customer; cohort is rolled up on the much
    smaller aggregate.
    """
    per_customer = (
        star.facts.join(
            star.calendar(month_start("full_date").alias("month")), "date_sk", "left"
        )
        .join(star.channel_ids(), "channel_sk", "left")
        .groupBy("customer_sk", "month", "sales_channel_id")
        .agg(*sales_measures())
        # Repartition by customer so the join and the following rollup share one shuffle.
        .repartition("customer_sk")
        .join(star.cohorts(keep_unknown=True), "customer_sk", "left")
    )
    group_cols = ["by_month", "by_channel", "month", "cohort", "sales_channel_id"]
    per_cohort = (
        per_customer.transform(_expand_for_rollup, "month", "by_month")
        .transform(_expand_for_rollup, "sales_channel_id", "by_channel")
        .groupBy("customer_sk", *group_cols)
        .agg(*rollup_measures())
        .groupBy(*group_cols)
        .agg(*_kpi_aggregates())
    )
    return (
        per_cohort.transform(_expand_for_rollup, "cohort", "by_cohort")
        .groupBy(
            "by_month", "by_cohort", "by_channel", "month", "cohort", "sales_channel_id"
        )
        .agg(*rollup_measures(), F.sum("active_customers").alias("active_customers"))
        .withColumn("avg_ticket", safe_divide("revenue", "n_sales"))
    )


def daily_summary(star: Star) -> DataFrame:
    """Aggregate sales, revenue and active customers by day, cohort, channel and tone.

    Fact rows with no matching dimension row are included.
    """
    return (
        join_lookup_tables(
            star.facts, {"article_sk": _get_article_tones(star.articles)}, how="left"
        )
        .join(star.calendar("full_date"), "date_sk", "left")
        .join(star.channel_ids(), "channel_sk", "left")
        .groupBy("customer_sk", "full_date", "sales_channel_id", "main_tone")
        .agg(*sales_measures())
        .join(star.cohorts(keep_unknown=True), "customer_sk", "left")
        .groupBy("full_date", "cohort", "sales_channel_id", "main_tone")
        .agg(*rollup_measures(), F.count("customer_sk").alias("active_customers"))
    )


def _get_article_tones(articles: DataFrame) -> DataFrame:
    return articles.select("article_sk", extract_main_tone().alias("main_tone"))


def _kpi_aggregates() -> list[Column]:
    """Return headline KPI aggregate expressions. Each group must have one row per customer."""
    return [
        *rollup_measures(),
        F.count("customer_sk").alias("active_customers"),
        safe_divide(F.sum("revenue"), F.sum("n_sales")).alias("avg_ticket"),
    ]


def _expand_for_rollup(rows: DataFrame, slicer: str, flag: str) -> DataFrame:
    """Emit each row twice: once with `flag` true, and once with `flag` false and `slicer` null."""
    expanded = rows.withColumn(flag, F.explode(F.lit([True, False])))
    return expanded.withColumn(slicer, F.when(F.col(flag), F.col(slicer)))
