"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import as_column

_INPUT_PREFIX = "input__"


def add_working_columns(
    df: DataFrame, /, without: str = "", **working_cols: str | Column
) -> DataFrame:
    """Add working columns, prefixing the input columns to avoid name collisions."""
    input_cols = [
        _quoted_column(name).alias(_INPUT_PREFIX + name)
        for name in df.columns
        if name != without
    ]
    return df.select(
        *input_cols,
        *(as_column(column).alias(name) for name, column in working_cols.items()),
    )


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append `result_cols`, which replace inputs of the same name."""
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    input_cols = [
        _quoted_column(_INPUT_PREFIX + name).alias(name)
        for name in names
        if name.lower() not in result_cols
    ]
    return df.select(*input_cols, *result_cols)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that a select evaluates it once per row, however often it is used later.

    The optimizer inlines an ordinary column's expression into the filters and lambdas that
    reference it, but it cannot inline the output of a generator.
    """
    return F.explode_outer(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)` as a single expression that evaluates `value` only once."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, quoting special characters such as dots."""
    return F.col("`" + name.replace("`", "``") + "`")
