"""Streaming queries that process all available input in a data folder and return the result.

A later call with the same `output` resumes from the checkpoint and processes only new files.
Without `output`, the stream starts from the beginning in scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starloom.schema import (
    CUSTOMER_UPDATES,
    DIM_ARTICLE,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    RAW_TRANSACTIONS,
    Table,
)
from starloom.sources.store import get_output_store
from starloom.sources.tables import read_star, read_table, table_path
from starloom.streaming import live, loads
from starloom.streaming.runner import read_stream


def stream_ytd_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute daily and year-to-date revenue per channel from raw transactions.

    A late transaction updates its own day and the running totals of all later days in that year.
    """
    store = get_output_store(spark, output)
    live.start_ytd_revenue(
        _read_table_stream(spark, data_dir, RAW_TRANSACTIONS), store
    ).awaitTermination()
    return store.read(live.YTD_REVENUE)


def stream_monthly_cohort_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute exact monthly active customers and revenue per generation cohort."""
    store = get_output_store(spark, output)
    transactions = _read_table_stream(spark, data_dir, RAW_TRANSACTIONS)
    customers = read_table(spark, data_dir, DIM_CUSTOMER)
    live.start_cohort_activity(transactions, customers, store).awaitTermination()
    return store.read(live.COHORT_ACTIVITY)


def stream_top_product_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute each week's top three product types.

    Weeks start on Monday. Product types are ranked by revenue, and ties are included.
    """
    store = get_output_store(spark, output)
    transactions = _read_table_stream(spark, data_dir, RAW_TRANSACTIONS)
    articles = read_table(spark, data_dir, DIM_ARTICLE)
    live.start_weekly_type_revenue(transactions, articles, store).awaitTermination()
    return live.get_weekly_top_product_types(store)


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)
