"""Individual load steps, run against the raw tables and star schema in a data folder.

Steps that write tables take an `output` folder, which defaults to scratch space.
The data folder itself is never modified.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.dates import in_year
from starloom.functions.money import sum_revenue
from starloom.operators.frames import union_and_sum
from starloom.operators.keys import get_max_key
from starloom.operators.merge import INSERTED, insert_missing, upsert
from starloom.schema import (
    CUSTOMER_UPDATES,
    DIM_ARTICLE,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_SALES,
    RAW_ARTICLES,
    RAW_CUSTOMERS,
    RAW_TRANSACTIONS,
    Table,
)
from starloom.session import run_concurrently
from starloom.sources.store import get_output_store
from starloom.sources.tables import read_star, read_table
from starloom.warehouse import dimensions, history
from starloom.warehouse.dimensions import DimensionBatch

log = logging.getLogger(__name__)


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction dates with their calendar attributes and seasons."""
    return dimensions.build_dates(read_table(spark, data_dir, RAW_TRANSACTIONS))


def build_channel_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sales channels in the transactions."""
    return dimensions.build_channels(read_table(spark, data_dir, RAW_TRANSACTIONS))


def build_customer_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return customers with transactions and their generation cohorts, and write rejected ids.

    Missing ages are imputed with these customers' median. Ids with conflicting records are
    rejected.
    """
    batch = _build_customer_batch(spark, data_dir)
    _report_rejected(spark, batch, DIM_CUSTOMER, output)
    return batch.members


def build_article_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sold articles with ids padded to ten digits, and write rejected ids.

    Labels are not normalized. Ids with conflicting records are rejected.
    """
    batch = _build_article_batch(spark, data_dir)
    _report_rejected(spark, batch, DIM_ARTICLE, output)
    return batch.members


def build_customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 customer history from the change log.

    Validity periods have no gaps or overlaps. Updates with a null customer id or timestamp are
    written to a separate table.
    """
    updates = read_table(spark, data_dir, CUSTOMER_UPDATES)
    draft = get_output_store(spark, output).draft()
    run_concurrently(
        spark,
        partial(
            draft.replace, history.CUSTOMER_HISTORY, history.build_scd2_history(updates)
        ),
        partial(
            draft.replace,
            history.REJECTED_UPDATES,
            history.find_rejected_updates(updates),
        ),
    )
    published = draft.publish()
    if n_rejected := published.read(history.REJECTED_UPDATES).count():
        log.warning(
            "Set aside %d changes in table %s.", n_rejected, history.REJECTED_UPDATES
        )
    return published.read(history.CUSTOMER_HISTORY)


def upsert_customer_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the new export into the customer dimension and return each row with its action.

    `action` is 'updated', 'inserted' or 'kept'. An update overwrites every attribute, even with
    null, but never the surrogate key; `stored_sk` holds the key from before the merge.
    """
    return _upsert(
        spark, data_dir, DIM_CUSTOMER, _build_customer_batch(spark, data_dir), output
    )


def upsert_article_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the new export into the article dimension and return each row with its action.

    Only sold articles are merged, following the same rules as `upsert_customer_dim`.
    """
    return _upsert(
        spark, data_dir, DIM_ARTICLE, _build_article_batch(spark, data_dir), output
    )


def insert_new_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new transaction dates and return the full dimension. Existing rows are unchanged."""
    existing_df = read_table(spark, data_dir, DIM_DATE)
    merged_df = insert_missing(existing_df, build_date_dim(spark, data_dir), DIM_DATE)
    written_df = get_output_store(spark, output).replace(DIM_DATE.name, merged_df)
    return written_df.select(
        *DIM_DATE.columns, (F.col("action") == INSERTED).alias("inserted")
    )


def insert_new_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new transaction channels with new surrogate keys and return the full dimension."""
    existing_df = read_table(spark, data_dir, DIM_CHANNEL)
    merged_df = insert_missing(
        existing_df, build_channel_dim(spark, data_dir), DIM_CHANNEL
    )
    is_inserted = F.col("action") == INSERTED
    return (
        get_output_store(spark, output)
        .replace(DIM_CHANNEL.name, merged_df)
        .select(
            "sales_channel_id",
            "channel_sk",
            F.when(~is_inserted, F.col("channel_sk")).alias("stored_sk"),
            is_inserted.alias("inserted"),
        )
    )


def _build_customer_batch(spark: SparkSession, data_dir: str) -> DimensionBatch:
    transactions = read_table(spark, data_dir, RAW_TRANSACTIONS)
    return dimensions.build_customers(
        transactions, read_table(spark, data_dir, RAW_CUSTOMERS)
    )


def _build_article_batch(spark: SparkSession, data_dir: str) -> DimensionBatch:
    transactions = read_table(spark, data_dir, RAW_TRANSACTIONS)
    return dimensions.build_articles(
        transactions, read_table(spark, data_dir, RAW_ARTICLES)
    )


def _upsert(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    batch: DimensionBatch,
    output: str | None,
) -> DataFrame:
    _report_rejected(spark, batch, table, output)
    merged_df = upsert(
        read_table(spark, data_dir, table), batch.members, table, screened=True
    )
    stored_key = F.when(F.col("action") != INSERTED, F.col(table.surrogate_key)).alias(
        "stored_sk"
    )
    return (
        get_output_store(spark, output)
        .replace(table.name, merged_df)
        .select(
            table.natural_key,
            table.surrogate_key,
            stored_key,
            "action",
            *table.attributes,
        )
    )


def _report_rejected(
    spark: SparkSession, batch: DimensionBatch, table: Table, output: str | None
) -> None:
    store = get_output_store(spark, output)
    table_name = f"{table.name}_rejected"
    if n_rejected := store.replace(table_name, batch.rejected).count():
        log.warning(
            "Rejected %d ids; see table %s in %s.",
            n_rejected,
            table_name,
            store.location,
        )
