"""Revenue and sales volume by product attribute: range, group, type and colour tone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import (
    growth_pct,
    safe_divide,
    sales_measures,
    rollup_measures,
)
from starloom.functions.text import extract_main_tone, normalize_label
from starloom.operators.joins import join_lookup_tables
from starloom.operators.ranking import dense_ranks
from starloom.operators.series import fill_missing_months
from starloom.operators.totals import aggregate_sales
from starloom.schema import ARTICLE_TEXT_COLUMNS
from starloom.scratch import materialize
from starloom.star import Star


def top_attributes(star: Star, top: int = 3) -> DataFrame:
    """Return the top labels by revenue or volume for each cohort, channel and attribute."""
    segment_cols = ["cohort", "sales_channel_id"]
    labels = star.articles.select(
        "article_sk",
        *(normalize_label(name).alias(name) for name in ARTICLE_TEXT_COLUMNS),
    )
    totals = materialize(
        join_lookup_tables(star.facts, {"customer_sk": star.cohorts()}).join(
            star.channel_ids(), "channel_sk"
        )
        # Pre-aggregate by article so unpivoting the five attributes does not fan out every sale.
        .groupBy("article_sk", *segment_cols)
        .agg(*sales_measures())
        .join(labels, "article_sk")
        .unpivot(
            [*segment_cols, "n_sales", "revenue"],
            list(ARTICLE_TEXT_COLUMNS),
            "attribute",
            "label",
        )
        .filter(F.col("label").isNotNull())
        .groupBy(*segment_cols, "attribute", "label")
        .agg(*rollup_measures())
        .withColumn("rivals", F.struct(*segment_cols, "attribute")),
        "labels",
    )
    # Rank every label: a top label in one measure also reports its rank in the other, however low.
    ranked = totals
    for measure, rank_col in (("revenue", "revenue_rank"), ("n_sales", "volume_rank")):
        ranks = dense_ranks(totals, measure, ["rivals"])
        join_key = F.struct("rivals", measure)
        rank_lookup = ranks.select(
            join_key.alias("level"), F.col("rank").alias(rank_col)
        )
        ranked = ranked.withColumn("level", join_key).join(rank_lookup, "level")
    return ranked.filter(F.least("revenue_rank", "volume_rank") <= top).drop(
        "level", "rivals"
    )


def seasonal_index(star: Star) -> DataFrame:
    """Compute the ratio of seasonal to overall daily revenue per cohort and product group."""
    seasons = star.calendar("season").filter(F.col("season").isNotNull())
    season_lengths = seasons.groupBy("season").agg(F.count("*").alias("n_days"))
    total_days = star.dates.select(F.count("season")).scalar()
    total_revenue = F.sum("revenue").over(Window.partitionBy("cohort", "product_group"))
    product_groups = star.labels("product_group_name", "product_group")
    lookups = {"customer_sk": star.cohorts(), "article_sk": product_groups}
    sales = star.facts.join(seasons, "date_sk")
    return (
        aggregate_sales(sales, lookups, ["cohort", "product_group", "season"])
        .join(season_lengths, "season")
        .select(
            "cohort",
            "product_group",
            "season",
            "revenue",
            "n_days",
            safe_divide(
                safe_divide("revenue", "n_days"), safe_divide(total_revenue, total_days)
            ).alias("seasonal_index"),
        )
    )


def calendar_growth(star: Star) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each product type.

    Months without sales count as zero.
    """
    lookups = {"article_sk": star.labels("product_type_name", "product_type")}
    monthly = aggregate_sales(
        star.monthly_facts(), lookups, ["product_type", "month"]
    ).drop("n_sales")

    def compute_growth(lag_months: int) -> Column:
        window = Window.partitionBy("product_type").orderBy("month")
        return growth_pct("revenue", F.lag("revenue", lag_months).over(window))

    filled = fill_missing_months(monthly, by=["product_type"])
    return filled.withColumns(
        {"mom_pct": compute_growth(1), "yoy_pct": compute_growth(12)}
    )


def tone_affinity(star: Star) -> DataFrame:
    """Compute each colour tone's share of a cohort's sales and its lift over all customers."""
    tones = star.articles.filter(F.col("colour_group_name").isNotNull()).select(
        "article_sk", extract_main_tone().alias("main_tone")
    )
    lookups = {"customer_sk": star.cohorts(), "article_sk": tones}
    by_tone = aggregate_sales(star.facts, lookups, ["cohort", "main_tone"]).drop(
        "revenue"
    )
    counts = materialize(by_tone, "tones")
    cohort_totals = counts.groupBy("cohort").agg(F.sum("n_sales").alias("of_cohort"))
    tone_total = F.sum("n_sales").over(Window.partitionBy("main_tone"))
    grand_total = counts.select(F.sum("n_sales")).scalar()
    return (
        counts.join(cohort_totals, "cohort")
        .withColumn("share_in_cohort", safe_divide("n_sales", "of_cohort"))
        .withColumn(
            "lift", safe_divide("share_in_cohort", safe_divide(tone_total, grand_total))
        )
        .drop("of_cohort")
    )


def revenue_rollup(star: Star) -> DataFrame:
    """Roll up revenue by range, group and type, with a grand total and share of parent revenue."""
    levels = {
        "index_name": "index_name",
        "product_group": "product_group_name",
        "product_type": "product_type_name",
    }
    hierarchy = star.articles.select(
        "article_sk",
        *(normalize_label(column).alias(level) for level, column in levels.items()),
    )
    depth = sum(1 - F.grouping(level) for level in levels)
    # Children add up to their parent, so parent revenue is the sum over a node and its siblings.
    parent_keys = [
        F.when(F.col("depth") > i, F.col(level)) for i, level in enumerate(levels, 1)
    ]
    parent_revenue = F.sum("revenue").over(Window.partitionBy("depth", *parent_keys))
    share = F.when(F.col("depth") > 0, safe_divide("revenue", parent_revenue))
    return (
        star.facts.groupBy("article_sk")
        .agg(*sales_measures())
        .join(hierarchy, "article_sk")
        .rollup(*levels)
        .agg(depth.alias("depth"), F.count("*").alias("n_articles"), *rollup_measures())
        .withColumn("share_of_parent", share)
        .select("depth", *levels, "n_articles", "n_sales", "revenue", "share_of_parent")
    )
