"""Price and revenue expressions. Decimal amounts keep sums exact and independent of row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column
from starloom.schema import PRICE, REVENUE


def to_stored_price(price: str | Column) -> Column:
    """Convert a raw price to the `PRICE` type: six decimal places, ties rounded away from zero.

    Returns null if the price is null or NaN, or if its rounded absolute value is 10000 or more.
    """
    price = as_column(price)
    micros = F.rint(price * 1e6)
    rounded = micros.try_cast("bigint").try_cast("decimal(10,0)") * Decimal("0.000001")
    # Spark's built-in cast converts via a string and takes four times as long. It is only needed
    # near a rounding tie, where floating-point arithmetic could round the wrong way.
    is_far_from_tie = F.abs(price * 1e6 - micros) < 0.499
    return F.when(is_far_from_tie, rounded.cast(PRICE)).otherwise(price.try_cast(PRICE))


def sum_revenue(amount: str | Column) -> Column:
    """Sum prices or revenue subtotals and cast the result to the `REVENUE` type."""
    return F.sum(amount).cast(REVENUE)


def coalesce_to_zero(amount: str | Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(REVENUE)


def sales_measures() -> tuple[Column, Column]:
    """Return the `n_sales` and `revenue` aggregates for rows with a `price` column."""
    return F.count("*").alias("n_sales"), sum_revenue("price").alias("revenue")


def rollup_measures() -> tuple[Column, Column]:
    """Return aggregates that roll up pre-aggregated `n_sales` and `revenue` columns."""
    return F.sum("n_sales").alias("n_sales"), sum_revenue("revenue").alias("revenue")


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth_pct(current: str | Column, base: str | Column) -> Column:
    """Return the percent change from `base` to two decimals, or null if `base` is null or zero."""
    change = (as_column(current) - as_column(base)) * 100
    return F.round(F.try_divide(change, base), 2).cast("decimal(20,2)")
