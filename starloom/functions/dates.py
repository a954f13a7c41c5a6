"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels stored in the date dimension, mapped to their months.
SEASONS = {
    "Primavera": (3, 4, 5),
    "Verano": (6, 7, 8),
    "Otoño": (9, 10, 11),
    "Invierno": (12, 1, 2),
}


def date_key(date_col: str | Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        F.year(date_col).cast("bigint") * 10000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def date_from_key(key: int) -> Column:
    """Convert a yyyyMMdd key to a date literal that scans can use for file skipping."""
    return F.expr(f"make_date({key // 10000}, {key // 100 % 100}, {key % 100})")


def month_start(date_col: str | Column) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: str | Column) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def calendar_months_between(end: str | Column, start: str | Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def within(date_col: str, start: date | None, end: date | None) -> Column:
    """Check whether the date is in an inclusive range. A bound of None means unbounded."""
    start_condition = F.lit(True) if start is None else F.col(date_col) >= start
    return (
        start_condition if end is None else start_condition & (F.col(date_col) <= end)
    )


def in_year(date_col: str, year: int) -> Column:
    """Check whether the date is in `year`, using a range to allow Parquet predicate pushdown."""
    return within(date_col, date(year, 1, 1), date(year, 12, 31))


def season(
    date_col: str | Column, seasons: Mapping[str, Sequence[int]] = SEASONS
) -> Column:
    month = F.month(date_col)
    return F.coalesce(
        *(F.when(month.isin(*months), label) for label, months in seasons.items())
    )
