"""Approximate queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import pad_article_id
from starloom.schema import RAW_TRANSACTIONS
from starloom.sketches import customers, distributions
from starloom.sources.store import get_output_store
from starloom.sources.tables import read_star, read_table


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active customers by cohort and channel.

    Sales and revenue are exact. The customer estimate has a standard error of 0.8%.
    """
    return customers.estimate_monthly_customers(read_star(spark, data_dir))


def mergeable_customer_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily customer sketches and roll them up by month, quarter and year.

    Unlike counts, sketches can be merged without double-counting customers, so any set of dates
    can be queried without scanning the fact table. A null cohort means all cohorts.
    """
    sketches_df = customers.refresh_sketches(
        read_star(spark, data_dir), get_output_store(spark, output)
    )
    return customers.estimate_by_period(sketches_df)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles by product group and channel.

    Each quantile is an observed price, with a rank error of at most 0.1%.
    """
    return distributions.estimate_price_quantiles(read_star(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer and article IDs in the raw transactions.

    Every ID that appears in at least 0.5% of the rows is listed. These IDs, such as shared
    point-of-sale accounts, skew per-customer metrics.
    """
    transactions_df = read_table(spark, data_dir, RAW_TRANSACTIONS)
    keys_df = transactions_df.select(
        "customer_id", pad_article_id().alias("article_id")
    )
    return distributions.find_heavy_hitters(keys_df)
