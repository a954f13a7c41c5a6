"""The five standard reports. Pass `star.sliced(...)` to filter a report by date or cohort.

Facts are joined to the customer and article dimensions either after pre-aggregation by join key or
through `aggregate_sales`, so very active customers and best sellers do not cause skewed tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import (
    growth_pct,
    safe_divide,
    rollup_measures,
    sum_revenue,
)
from starloom.functions.text import (
    extract_main_tone,
    normalize_label,
    title_case,
    remove_special_characters,
)
from starloom.operators.frames import create_local_dataframe
from starloom.operators.series import (
    fill_missing_months,
    top_n_per_group,
    with_year_to_date,
)
from starloom.operators.totals import aggregate_sales
from starloom.star import Star

PREVIEW_ROWS = 100


def aggregate_customer_months(star: Star) -> DataFrame:
    """Aggregate `revenue` by customer and purchase `month`, for customers with a `cohort`."""
    return (
        star.monthly_facts()
        .groupBy("customer_sk", "month")
        .agg(sum_revenue("price").alias("revenue"))
        .join(star.cohorts(), "customer_sk")
    )


def monthly_growth(star: Star, fill_gaps: bool = False) -> DataFrame:
    """Return active customers, revenue and revenue growth by cohort and month.

    Growth is relative to the cohort's previous month with sales. With `fill_gaps`, months
    without sales are zero-filled, so growth is relative to the previous calendar month.
    """
    monthly_df = _aggregate_cohort_months(star)
    return _with_growth(
        fill_missing_months(monthly_df, by=["cohort"]) if fill_gaps else monthly_df
    )


def sliced_growth(
    star: Star,
    date_from: date | None = None,
    date_to: date | None = None,
    cohorts: Sequence[str] | None = None,
) -> DataFrame:
    """Return `monthly_growth` with slicers applied and a row per selected month and cohort."""
    monthly_df = _aggregate_cohort_months(star.sliced(date_from, date_to, cohorts))
    cohorts_df = (
        create_local_dataframe(monthly_df.sparkSession, zip(cohorts), "cohort string")
        if cohorts
        else None
    )
    return _with_growth(
        fill_missing_months(monthly_df, ["cohort"], date_from, date_to, cohorts_df)
    )


def _aggregate_cohort_months(star: Star) -> DataFrame:
    return (
        aggregate_customer_months(star)
        .groupBy("month", "cohort")
        .agg(
            F.count("*").alias("active_customers"),
            sum_revenue("revenue").alias("revenue"),
        )
    )


def _with_growth(monthly_df: DataFrame) -> DataFrame:
    prev_revenue = F.lag("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    return (
        monthly_df.withColumn("prev_revenue", prev_revenue)
        .withColumn("growth_pct", growth_pct("revenue", "prev_revenue"))
        .orderBy("cohort", F.desc("month"))
    )


def attribute_value(star: Star, min_sales: int = 50) -> DataFrame:
    """Return product groups and types with more than `min_sales` sales, highest revenue first."""
    label_cols = ["product_group_name", "product_type_name"]
    labels_df = star.articles.dropna(subset="product_group_name").select(
        "article_sk", *label_cols
    )
    # Aggregate first so labels are normalized once per distinct value rather than once per article.
    return (
        aggregate_sales(star.facts, {"article_sk": labels_df}, label_cols)
        .groupBy(
            normalize_label("product_group_name").alias("product_group"),
            title_case(F.trim("product_type_name")).alias("product_type"),
        )
        .agg(*rollup_measures())
        .filter(F.col("n_sales") > min_sales)
        .withColumn("avg_ticket", safe_divide("revenue", "n_sales"))
        .select("product_group", "product_type", "avg_ticket", "revenue", "n_sales")
        .orderBy(F.desc("revenue"), "product_group", F.asc_nulls_last("product_type"))
    )


def clean_catalog(star: Star, preview: bool = False) -> DataFrame:
    """Return articles that have a colour, with their main tone and sanitized department name.

    With `preview`, return only the first 100 articles by surrogate key.
    """
    cleaned_df = star.articles.filter(F.col("colour_group_name").isNotNull()).select(
        "article_sk",
        "article_id_nk",
        F.col("colour_group_name").alias("colour"),
        F.col("department_name").alias("department"),
        extract_main_tone().alias("main_tone"),
        remove_special_characters("department_name").alias("clean_department"),
    )
    return (
        cleaned_df.orderBy("article_sk").limit(PREVIEW_ROWS) if preview else cleaned_df
    )


def top_product_types(star: Star, top: int = 3) -> DataFrame:
    """Return the `top` product types by revenue for each cohort, including ties."""
    product_types_df = star.articles.select(
        "article_sk", normalize_label("product_type_name").alias("product_type")
    )
    lookups = {"customer_sk": star.cohorts(), "article_sk": product_types_df}
    revenue_df = aggregate_sales(star.facts, lookups, ["cohort", "product_type"]).drop(
        "n_sales"
    )
    ranked_df = top_n_per_group(revenue_df, "revenue", by=["cohort"], top=top)
    return ranked_df.orderBy("cohort", "revenue_rank", F.asc_nulls_last("product_type"))


def ytd_revenue(star: Star) -> DataFrame:
    """Return monthly and year-to-date revenue by cohort and channel, latest month first."""
    segment_cols = ["cohort", "sales_channel_id"]
    sales_df = star.dated_facts("year", "month").join(star.channel_ids(), "channel_sk")
    monthly_df = aggregate_sales(
        sales_df, {"customer_sk": star.cohorts()}, ["year", "month", *segment_cols]
    )
    ytd_df = with_year_to_date(
        monthly_df.drop("n_sales"), "year", "month", by=segment_cols
    )
    return ytd_df.orderBy(F.desc("year"), F.desc("month"), *segment_cols)
