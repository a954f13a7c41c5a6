"""Revenue forecasting and price elasticity of demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import (
    coalesce_to_zero,
    safe_divide,
    sales_measures,
    sum_revenue,
)
from starloom.star import Star

# Weekday and month factors are smoothed with a prior equivalent to this many average days.
_PRIOR_DAYS = 3
_EPSILON = 1e-9


def forecast_revenue(
    star: Star, first_day: date, last_day: date, half_life_days: float = 120
) -> DataFrame:
    """Forecast daily revenue per channel from `first_day` to `last_day`, with actuals to date.

    The forecast is level * weekday factor * month factor, all estimated from data before
    `first_day`. The level is exponentially weighted towards recent days. Facts are aggregated by
    channel and day first, so window partition sizes are bounded by the number of days.
    """
    day = F.col("day")
    channel_window = Window.partitionBy("sales_channel_id")
    is_history = day < first_day
    weight = F.when(
        is_history, F.pow(0.5, F.datediff(F.lit(first_day), day) / half_life_days)
    )
    seasonality = F.col("weekday_factor") * F.col("month_factor")
    level = safe_divide(
        F.sum(weight * F.col("seen")).over(channel_window),
        F.sum(weight * seasonality).over(channel_window),
    )
    return (
        _daily_revenue(star, last_day)
        .withColumn(
            "seen", F.when(is_history, F.greatest("revenue", F.lit(0)).cast("double"))
        )
        .withColumn("weekday_factor", _seasonal_factor(F.col("seen"), F.dayofweek(day)))
        .withColumn(
            "month_factor",
            _seasonal_factor(safe_divide("seen", "weekday_factor"), F.month(day)),
        )
        .withColumn("forecast_revenue", level * seasonality)
        .filter(~is_history & F.col("forecast_revenue").isNotNull())
        .select(
            "sales_channel_id",
            day.alias("forecast_date"),
            F.col("revenue").alias("actual_revenue"),
            "forecast_revenue",
        )
    )


def price_elasticity(star: Star) -> DataFrame:
    """Estimate the price elasticity of monthly sales volume for each product group.

    The elasticity is the least-squares slope of log volume on log price. Both are demeaned per
    article (article fixed effects), so only within-article variation contributes.
    """
    article_window = Window.partitionBy("article_sk")
    log_price = F.log(safe_divide("revenue", "n_sales"))
    log_volume = F.log("n_sales")
    x, y = F.col("x"), F.col("y")
    slope = F.when(F.sum(x * x) >= _EPSILON, safe_divide(F.sum(x * y), F.sum(x * x)))
    return (
        star.monthly_facts()
        .filter(F.col("price") > 0)
        .groupBy("article_sk", "month")
        .agg(*sales_measures())
        .join(star.labels("product_group_name", "product_group"), "article_sk")
        .withColumns(
            {
                "x": log_price - F.avg(log_price).over(article_window),
                "y": log_volume - F.avg(log_volume).over(article_window),
                "months": F.count("*").over(article_window),
                "is_first": F.col("month") == F.min("month").over(article_window),
            }
        )
        .filter(F.col("months") > 1)
        .groupBy("product_group")
        .agg(
            F.count_if("is_first").alias("n_articles"),
            F.count("*").alias("n_observations"),
            F.when(F.abs(slope) < _EPSILON, 0.0).otherwise(slope).alias("elasticity"),
        )
    )


def _daily_revenue(star: Star, last_day: date) -> DataFrame:
    """Return daily `revenue` from each channel's first sale to `last_day`, zero-filling gaps."""
    next_sale_date = F.lead("full_date").over(
        Window.partitionBy("sales_channel_id").orderBy("full_date")
    )
    return (
        star.dated_facts("full_date")
        .join(star.channel_ids(), "channel_sk")
        .filter(F.col("full_date") <= last_day)
        .groupBy("sales_channel_id", "full_date")
        .agg(sum_revenue("price").alias("revenue"))
        .withColumn(
            "quiet_until", F.coalesce(F.date_sub(next_sale_date, 1), F.lit(last_day))
        )
        .withColumn("day", F.explode(F.sequence("full_date", "quiet_until")))
        .withColumn(
            "revenue",
            coalesce_to_zero(
                F.when(F.col("day") == F.col("full_date"), F.col("revenue"))
            ),
        )
    )


def _seasonal_factor(revenue: Column, period: Column) -> Column:
    """Return the ratio of period to channel mean revenue, shrunk towards 1 for small samples."""
    channel_window = Window.partitionBy("sales_channel_id")
    period_window = Window.partitionBy("sales_channel_id", period)
    normalized_total = safe_divide(
        F.sum(revenue).over(period_window), F.avg(revenue).over(channel_window)
    )
    smoothed = (normalized_total + _PRIOR_DAYS) / (
        F.count(revenue).over(period_window) + _PRIOR_DAYS
    )
    return F.coalesce(smoothed, F.lit(1.0))
