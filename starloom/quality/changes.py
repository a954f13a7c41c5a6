"""Preview what the next load would overwrite, since dimensions keep no history (SCD Type 1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import nan_to_null
from starloom.functions.demographics import generation
from starloom.functions.money import coalesce_to_zero, sales_measures
from starloom.schema import ARTICLE_TEXT_COLUMNS, CUSTOMER_TEXT_COLUMNS
from starloom.star import Star
from starloom.warehouse.masters import (
    filter_accepted,
    get_reported_ages,
    validate_articles,
    validate_customers,
)


def find_changed_attributes(
    star: Star, customers: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return one row per text attribute changed by the incoming exports, with both values."""
    customer_changes = _diff_attributes(
        "customer",
        star.customers.withColumnRenamed("customer_id_nk", "natural_key"),
        filter_accepted(validate_customers(customers)).withColumnRenamed(
            "customer_id", "natural_key"
        ),
        CUSTOMER_TEXT_COLUMNS,
    )
    article_changes = _diff_attributes(
        "article",
        star.articles.withColumnRenamed("article_id_nk", "natural_key"),
        filter_accepted(validate_articles(articles)).withColumnRenamed(
            "article_id", "natural_key"
        ),
        ARTICLE_TEXT_COLUMNS,
    )
    return customer_changes.unionByName(article_changes)


def cohort_restatement(star: Star, customers: DataFrame) -> DataFrame:
    """Aggregate customers, sales and revenue by old and new cohort, given the reported ages."""
    ages = get_reported_ages(customers.withColumn("age", nan_to_null("age")))
    sales = star.facts.groupBy("customer_sk").agg(*sales_measures())
    old_cohort = F.col("generation_cohort")
    age = F.col("reported_age")
    new_cohort = F.when(age.isNull(), old_cohort).otherwise(generation(age))
    return (
        star.customers.join(ages, "customer_id_nk", "left")
        .join(sales, "customer_sk", "left")
        .groupBy(old_cohort.alias("old_cohort"), new_cohort.alias("new_cohort"))
        .agg(
            F.count("*").alias("n_customers"),
            F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_sales"),
            coalesce_to_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def _diff_attributes(
    dimension: str, existing: DataFrame, incoming: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    old_values = existing.select("natural_key", F.struct(*attributes).alias("old"))
    new_values = incoming.select("natural_key", F.struct(*attributes).alias("new"))
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("old")[name].alias("old_value"),
            F.col("new")[name].alias("new_value"),
        )
        for name in attributes
    ]
    return (
        old_values.join(new_values, "natural_key")
        .select(
            F.lit(dimension).alias("dimension"),
            "natural_key",
            F.inline(F.array(*comparisons)),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
