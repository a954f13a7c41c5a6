"""Build the dimension rows referenced by a transaction batch, before surrogate key assignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import nan_to_null
from starloom.functions.dates import SEASONS, date_key, season
from starloom.functions.demographics import (
    STANDARD_LIMITS,
    AgeLimits,
    generation,
    stored_age,
)
from starloom.functions.text import pad_article_id
from starloom.operators.ranking import exact_median
from starloom.schema import ARTICLES, CUSTOMER_TEXT_COLUMNS, CUSTOMERS, Table
from starloom.scratch import materialize
from starloom.warehouse import masters

AgeImputer = Callable[[DataFrame], float | None]

_MAX_AGE_HISTOGRAM_SIZE = 1000


class DimensionBatch(NamedTuple):
    """Dimension rows to merge, and the rejected source ids with their rejection reasons."""

    members: DataFrame
    rejected: DataFrame


def build_dates(
    transactions: DataFrame,
    full_calendar: bool = False,
    seasons: Mapping[str, Sequence[int]] = SEASONS,
) -> DataFrame:
    """Build one row per transaction date or, with `full_calendar`, per day in the date range."""
    if full_calendar:
        date_range = transactions.agg(
            F.sequence(F.min("t_dat"), F.max("t_dat")).alias("days")
        )
        dates = date_range.select(F.explode("days").alias("full_date"))
    else:
        dates = (
            transactions.select(F.col("t_dat").alias("full_date")).dropna().distinct()
        )
    return dates.select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.quarter("full_date").alias("quarter"),
        season("full_date", seasons).alias("season"),
    )


def build_channels(transactions: DataFrame) -> DataFrame:
    return transactions.select("sales_channel_id").dropna().distinct()


def median_age(customers: DataFrame) -> float | None:
    """Return the exact median age. Low cardinality means a small histogram usually suffices."""
    age_counts = customers.dropna(subset="age").groupBy("age").count()
    histogram = sorted(age_counts.take(_MAX_AGE_HISTOGRAM_SIZE + 1))
    if len(histogram) > _MAX_AGE_HISTOGRAM_SIZE:
        return exact_median(age_counts, "age", weight=F.col("count")).first()["median"]
    if not histogram:
        return None
    cumulative_counts = list(accumulate(count for _, count in histogram))
    median_ranks = ((cumulative_counts[-1] + 1) // 2, cumulative_counts[-1] // 2 + 1)
    return (
        sum(
            histogram[bisect_left(cumulative_counts, rank)].age for rank in median_ranks
        )
        / 2
    )


def build_customers(
    transactions: DataFrame,
    customers: DataFrame,
    age_limits: AgeLimits = STANDARD_LIMITS,
    age_imputer: AgeImputer = median_age,
    by: Sequence[str] = (),
) -> DimensionBatch:
    """Build dimension rows for customers with transactions, imputing missing ages.

    `age_imputer` computes the fill value from these customers. With `by`, each group is treated
    as a separate batch, and its median age is used instead.
    """
    buyer_ids = transactions.select(*by, "customer_id")
    records, rejected = _build_batch_for_used_ids(
        masters.validate_customers(customers, by), buyer_ids, CUSTOMERS, by
    )
    if not by:
        return DimensionBatch(
            to_customer_dim_rows(records, age_imputer(records), age_limits), rejected
        )
    records = records.join(
        F.broadcast(exact_median(records, "age", by)), list(by), "left"
    )
    members = to_customer_dim_rows(records, F.col("median"), age_limits).drop("median")
    return DimensionBatch(members, rejected)


def build_articles(
    transactions: DataFrame, articles: DataFrame, by: Sequence[str] = ()
) -> DimensionBatch:
    """Build dimension rows for sold articles with ten-digit ids, per group if `by` is given."""
    sold_ids = transactions.select(*by, pad_article_id().alias("article_id"))
    records, rejected = _build_batch_for_used_ids(
        masters.validate_articles(articles, by), sold_ids, ARTICLES, by
    )
    return DimensionBatch(
        records.withColumnRenamed("article_id", "article_id_nk"), rejected
    )


def to_customer_dim_rows(
    records: DataFrame,
    default_age: float | Column | None,
    age_limits: AgeLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Convert raw customer records to dimension rows. The cohort uses the unrounded age."""
    age = F.coalesce(nan_to_null("age"), F.lit(default_age))
    extra_columns = [name for name in records.columns if name not in CUSTOMERS.columns]
    return records.select(
        F.col("customer_id").alias("customer_id_nk"),
        stored_age(age).alias("age"),
        generation(age, age_limits).alias("generation_cohort"),
        *CUSTOMER_TEXT_COLUMNS,
        *extra_columns,
    )


def _build_batch_for_used_ids(
    validated_df: DataFrame, used_ids: DataFrame, source_table: Table, by: Sequence[str]
) -> DimensionBatch:
    join_keys = [*by, source_table.natural_key]
    flagged_df = validated_df.join(
        used_ids.distinct().withColumn("used", F.lit(True)), join_keys, "left"
    )
    used_or_rejected_df = flagged_df.filter(
        F.col("used") | F.col("problem").isNotNull()
    ).drop("used")
    materialized_df = materialize(used_or_rejected_df, source_table.name)
    return DimensionBatch(
        masters.filter_accepted(materialized_df),
        masters.rejected(materialized_df, source_table, by),
    )
