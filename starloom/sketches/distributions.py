"""Approximate price quantiles and heavy hitter detection."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup_tables
from starloom.star import Star

PERCENTILES = (25, 50, 75, 95)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Key counts are never underestimated, and are overestimated by less than 0.06% of all rows.
MAX_TRACKED_KEYS = 6000


def estimate_price_quantiles(star: Star) -> DataFrame:
    """Estimate price quantiles by product group and channel, with the exact min and max."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("price", fractions, QUANTILE_ACCURACY)
    return (
        join_lookup_tables(
            star.facts,
            {"article_sk": star.labels("product_group_name", "product_group")},
        )
        .join(star.channel_ids(), "channel_sk")
        .groupBy("product_group", "sales_channel_id")
        .agg(
            F.count("*").alias("n_sales"),
            F.min("price").alias("min_price"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )


def find_heavy_hitters(
    keys_df: DataFrame, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find the values that make up at least `min_share` of each string column's non-null rows.

    A single scan builds a fixed-size frequent-items sketch per column, so the long tail of rare
    values is never shuffled. No value above the threshold is missed.
    """
    # Size k to fit every value that could reach the threshold, plus null.
    top_k_args = F.lit(math.ceil(1 / min_share) * 2), F.lit(MAX_TRACKED_KEYS)
    sketches = [
        F.struct(
            F.lit(column).alias("key_column"),
            F.call_function("approx_top_k", column, *top_k_args).alias("leaders"),
            F.count(column).alias("total_lines"),
        )
        for column in keys_df.columns
    ]
    return (
        keys_df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "key_column",
            F.inline("leaders").alias("key_value", "lines_est"),
            "total_lines",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("lines_est") >= F.col("total_lines") * min_share)
    )
