"""Data quality checks that run on the raw tables and star schema in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import in_year
from starloom.functions.text import pad_article_id
from starloom.operators.frames import union_all
from starloom.quality import changes, constraints, quarantine
from starloom.schema import (
    FACT_SALES,
    RAW_ARTICLES,
    RAW_CUSTOMERS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    STAR_TABLES,
)
from starloom.sources.store import get_output_store
from starloom.sources.tables import read_star, read_table


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values in the fact table's four foreign keys.

    Returns one row per key. As in a database, a null does not violate a foreign key constraint.
    """
    return constraints.check_foreign_keys(read_star(spark, data_dir))


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the star schema's keys and the natural keys of the incoming exports.

    Nulls are ignored. Article ids are zero-padded before comparison, as they are during a load.
    """
    tables = (*STAR_TABLES, RAW_CUSTOMERS, RAW_ARTICLES)
    table_dfs = {table: read_table(spark, data_dir, table) for table in tables}
    table_dfs[RAW_ARTICLES] = table_dfs[RAW_ARTICLES].withColumn(
        "article_id", pad_article_id()
    )
    return union_all(
        constraints.check_unique_keys(df, table) for table, df in table_dfs.items()
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the star schema's required columns and their raw source columns.

    NaN counts as missing; an empty string does not.
    """
    return union_all(
        constraints.check_not_null(read_table(spark, data_dir, table), table)
        for table in (*RAW_TABLES, *STAR_TABLES)
    )


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw strings and prices that exceed the star schema's declared lengths and range.

    Lengths are in code points, spaces included. A price must be finite and, once rounded to six
    decimals, below 10000 in magnitude.
    """
    return union_all(
        constraints.check_value_domains(read_table(spark, data_dir, table), table)
        for table in RAW_TABLES
    )


def dimension_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and article text attributes that the incoming exports would overwrite.

    Returns one row per dimension member and changed attribute, with the old and new values.
    Dimensions keep no history, so run this before the load. New and rejected ids are excluded.
    """
    return changes.find_changed_attributes(
        read_star(spark, data_dir),
        read_table(spark, data_dir, RAW_CUSTOMERS),
        read_table(spark, data_dir, RAW_ARTICLES),
    )


def cohort_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical revenue that changes cohort when reported ages replace the stored ones.

    Returns one row per old and new cohort, explaining why historical reports change after a load.
    Customers without an unambiguous age in the export keep their current cohort.
    """
    customers = read_table(spark, data_dir, RAW_CUSTOMERS)
    return changes.cohort_restatement(read_star(spark, data_dir), customers)
