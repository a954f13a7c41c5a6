"""Validation of customer and article master data, which must have one record per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label, nan_to_null
from starloom.functions.text import pad_article_id
from starloom.schema import ARTICLES, CUSTOMERS, Table


def validate_customers(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run `validate_records` on the customer export, treating NaN ages as null."""
    return validate_records(
        customers.withColumn("age", nan_to_null("age")), CUSTOMERS, by
    )


def validate_articles(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run `validate_records` on the article export after zero-padding its ids."""
    return validate_records(
        articles.withColumn("article_id", pad_article_id()), ARTICLES, by
    )


def validate_records(
    df: DataFrame, source_table: Table, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per id with its attributes, `n_rows` and, if rejected, its `problem`.

    Identical records are deduplicated. An id with conflicting records is rejected entirely, since
    there is no way to tell which is correct. Comparing the min and max record detects conflicts
    in one aggregation, however many rows an id has. Each `by` group is validated independently.
    """
    key = source_table.natural_key
    record = F.struct(*source_table.attributes)
    rejection_reason = first_matching_label(
        {
            "null_id": F.col(key).isNull(),
            "conflicting_rows": F.col("least") != F.col("greatest"),
        }
    )
    return (
        df.groupBy(*by, key)
        .agg(
            F.min(record).alias("least"),
            F.max(record).alias("greatest"),
            F.count("*").alias("n_rows"),
        )
        .select(*by, key, "least.*", "n_rows", rejection_reason.alias("problem"))
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("problem").isNull()).drop("n_rows", "problem")


def rejected(
    validated_df: DataFrame, source_table: Table, by: Sequence[str] = ()
) -> DataFrame:
    rejected_df = validated_df.filter(F.col("problem").isNotNull())
    return rejected_df.select(*by, source_table.natural_key, "problem", "n_rows")


def get_reported_ages(customers: DataFrame) -> DataFrame:
    """Return `customer_id_nk` and `reported_age` for ids with exactly one distinct non-null age."""
    return (
        customers.dropna(subset=["customer_id", "age"])
        .groupBy(F.col("customer_id").alias("customer_id_nk"))
        .agg(F.min("age").alias("reported_age"), F.max("age").alias("greatest"))
        .filter(F.col("reported_age") == F.col("greatest"))
        .drop("greatest")
    )
