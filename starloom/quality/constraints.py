"""Database-style constraints: unique keys, foreign keys, NOT NULL, lengths and ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.functions.money import to_stored_price
from starloom.operators.frames import create_local_dataframe, union_all
from starloom.schema import DIMENSIONS, DOUBLE, FACT_SALES, STAR_TABLES, Field, Table
from starloom.session import run_concurrently
from starloom.star import Star

_UNIQUENESS_SCHEMA = (
    "table_name string, column_name string, n_values bigint, repeated_values bigint, "
    "surplus_rows bigint, passed boolean"
)


class ConstraintViolation(StarloomError):
    """Raised when rows violate a key, NOT NULL or length constraint."""


def enforce_constraints(star: Star) -> None:
    """Raise `ConstraintViolation` listing any violated uniqueness and NOT NULL constraints."""

    def find_violations(table: Table) -> list[str]:
        df = star.table(table)
        unique_checks = check_unique_keys(df, table).select(
            "column_name", F.lit("repeats values"), "passed"
        )
        null_checks = check_not_null(df, table).select(
            "column_name", F.lit("has nulls"), "passed"
        )
        results = unique_checks.union(null_checks).collect()
        return [
            f"{table.name}.{name} {reason}"
            for name, reason, passed in results
            if not passed
        ]

    table_violations = run_concurrently(
        star.spark, *(partial(find_violations, table) for table in STAR_TABLES)
    )
    if violations := sorted(
        message for messages in table_violations for message in messages
    ):
        raise ConstraintViolation("; ".join(violations))


def enforce_foreign_keys(star: Star, not_null: Sequence[str] = ()) -> None:
    """Raise `ConstraintViolation` for orphaned foreign keys or nulls in the `not_null` keys."""
    null_violations = F.when(
        F.col("key_column").isin(list(not_null)), F.col("null_keys")
    ).otherwise(0)
    counts = (
        check_foreign_keys(star)
        .select("key_column", F.col("dangling_facts") + null_violations)
        .collect()
    )
    if violations := sorted(
        f"{key} of {count} facts" for key, count in counts if count
    ):
        raise ConstraintViolation(f"These keys match nothing: {', '.join(violations)}.")


def enforce_text_lengths(
    df: DataFrame, table: Table, max_length: int | None = None
) -> None:
    """Raise `ConstraintViolation` for the first row, in key order, that exceeds a length limit."""
    key = table.natural_key or table.primary_key
    overlong_cols = overlong_columns(table, max_length)
    if (
        invalid_row := df.filter(F.size(overlong_cols) > 0)
        .orderBy(key)
        .select(key, overlong_cols)
        .first()
    ):
        raise ConstraintViolation(
            f"In {table.name}, {key} {invalid_row[0]!r:.300} has overlong text in {', '.join(invalid_row[1])}."
        )


def overlong_columns(table: Table, max_length: int | None = None) -> Column:
    """Return an array of the column names whose values exceed their declared length.

    If given, `max_length` overrides every declared length.
    """
    names = [
        F.when(F.length(field.name) > (max_length or field.max_length), field.name)
        for field in table.fields
        if field.max_length
    ]
    return F.array_compact(F.array(*names))


def check_foreign_keys(star: Star) -> DataFrame:
    """Count null and orphaned values for each foreign key in the fact table."""
    return union_all(
        check_foreign_key(star.facts, star.table(table), table.primary_key)
        for table in DIMENSIONS
    )


def check_foreign_key(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Check one foreign key and return a single summary row. Only distinct values are joined."""
    dimension_keys = dimension.select(key, F.lit(True).alias("known"))
    is_orphaned = F.col(key).isNotNull() & F.col("known").isNull()
    return (
        facts.groupBy(key)
        .count()
        .join(dimension_keys, key, "left")
        .agg(
            F.lit(key).alias("key_column"),
            _sum_or_zero(F.col("count")).alias("n_facts"),
            _sum_or_zero(F.when(F.col(key).isNull(), F.col("count"))).alias(
                "null_keys"
            ),
            _sum_or_zero(F.when(is_orphaned, F.col("count"))).alias("dangling_facts"),
            F.count_if(is_orphaned).alias("dangling_keys"),
        )
        .withColumn("passed", F.col("dangling_facts") == 0)
    )


def check_unique_keys(df: DataFrame, table: Table) -> DataFrame:
    """Count duplicated non-null values in each key column of a table."""
    if table == FACT_SALES:
        # Fast path for the largest table: shuffle all ids only if a cheap count finds duplicates.
        n_non_null, n_distinct = _count_non_null_and_distinct(df, table.primary_key)
        if n_non_null == n_distinct:
            result_row = (table.name, table.primary_key, n_distinct, 0, 0, True)
            return create_local_dataframe(
                df.sparkSession, [result_row], _UNIQUENESS_SCHEMA
            )

    key_values = df.select(*(F.col(key).cast("string") for key in table.keys))
    counts = (
        key_values.unpivot([], table.keys, "key", "value")
        .dropna()
        .groupBy("key", "value")
        .count()
    )

    def build_metrics(key: str) -> list[Column]:
        count = F.when(F.col("key") == key, F.col("count"))
        return [
            F.count(count).alias("n_values"),
            F.count_if(count > 1).alias("repeated_values"),
            _sum_or_zero(count - 1).alias("surplus_rows"),
        ]

    results = aggregate_per_column(
        counts, table.name, {key: build_metrics(key) for key in table.keys}
    )
    return results.withColumn("passed", F.col("repeated_values") == 0)


def check_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Count null or NaN values in each required column of a table."""

    def build_metrics(field: Field) -> list[Column]:
        is_missing = F.col(field.name).isNull()
        if field.data_type == DOUBLE:
            is_missing |= F.isnan(field.name)
        return [F.count("*").alias("n_rows"), F.count_if(is_missing).alias("n_missing")]

    metrics = {
        field.name: build_metrics(field) for field in table.fields if field.required
    }
    return aggregate_per_column(df, table.name, metrics).withColumn(
        "passed", F.col("n_missing") == 0
    )


def check_value_domains(df: DataFrame, table: Table) -> DataFrame:
    """Count values per column that exceed the star schema's text lengths or price range."""
    metrics = {
        field.name: [
            F.count_if(F.length(field.name) > field.max_length).alias("violations"),
            F.max(F.length(field.name)).alias("max_length"),
        ]
        for field in table.fields
        if field.max_length
    }
    if "price" in table.columns:
        is_invalid_price = (
            F.col("price").isNotNull() & to_stored_price("price").isNull()
        )
        null_length = F.lit(None).cast("int").alias("max_length")
        metrics["price"] = [
            F.count_if(is_invalid_price).alias("violations"),
            null_length,
        ]
    return aggregate_per_column(df, table.name, metrics).withColumn(
        "passed", F.col("violations") == 0
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the data type, row count and non-null count for each column in `df`."""
    metrics = {
        name: [
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_filled"),
        ]
        for name, data_type in df.dtypes
    }
    return aggregate_per_column(df, table_name, metrics)


def aggregate_per_column(
    df: DataFrame, table_name: str, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all metrics in one pass and return one row per column, even for an empty table."""
    metric_structs = [
        F.struct(F.lit(name).alias("column_name"), *aggregates)
        for name, aggregates in metrics.items()
    ]
    summary = df.agg(F.array(*metric_structs).alias("findings"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("findings"))


def _count_non_null_and_distinct(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the exact non-null and distinct counts of an integer column.

    Adjacent ids are packed into 64-bit bitmaps, so up to 64 times fewer rows are shuffled.
    """
    return (
        df.select(F.col(key).alias("id"))
        .groupBy(F.shiftright("id", 6))
        .agg(
            F.count("id").alias("n"),
            F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits"),
        )
        .agg(_sum_or_zero(F.col("n")), _sum_or_zero(F.bit_count("bits")))
        .first()
    )


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
