"""Window functions and gap filling for summaries already aggregated by period and label."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.frames import union_and_sum
from starloom.schema import REVENUE
from starloom.scratch import materialize


def with_year_to_date(
    summary: DataFrame, year: str | Column, period: str, by: Sequence[str]
) -> DataFrame:
    """Add `revenue_ytd`: each group's `revenue` from the start of the year through the period."""
    running_total = F.sum("revenue").over(Window.partitionBy(year, *by).orderBy(period))
    return summary.withColumn("revenue_ytd", running_total.cast(REVENUE))


def top_n_per_group(
    summary: DataFrame, measure: str, by: Sequence[str], top: int
) -> DataFrame:
    """Return the rows with each group's `top` highest `measure` values, adding `<measure>_rank`.

    Tied rows share a dense rank and are all kept. Spark applies the limit in every task before the
    shuffle, so groups can be of any size.
    """
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(measure)))
    return summary.withColumn(f"{measure}_rank", rank).filter(
        F.col(f"{measure}_rank") <= top
    )


def fill_missing_months(
    monthly: DataFrame,
    by: Sequence[str],
    date_from: date | None = None,
    date_to: date | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add zero-filled rows so that every group has a row for each `month` in the date range.

    `groups`, `date_from` and `date_to` default to the groups and date range found in `monthly`.
    """
    monthly = materialize(monthly, "monthly")
    start = F.coalesce(month_start(F.lit(date_from)), F.min("month"))
    end = F.coalesce(month_start(F.lit(date_to)), F.max("month"))
    month_range = F.when(
        start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    )
    groups = (monthly if groups is None else groups).select(*by).distinct()
    groups = groups.withColumn("months", monthly.select(month_range).scalar())
    date_spine = groups.select(*by, F.explode("months").alias("month"))
    return union_and_sum([*by, "month"], monthly, date_spine).select(*monthly.columns)


def latest_period(period: str | Column) -> Column:
    """Return a window expression for the latest period across the whole summary.

    This moves all rows to a single partition. Use it only where the calendar and a few segments
    bound the row count; in that case it avoids a second scan of the fact table.
    """
    return F.max(period).over(Window.partitionBy())
