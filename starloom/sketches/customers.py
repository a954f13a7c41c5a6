"""Approximate active customer counts using HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import within
from starloom.operators.totals import aggregate_sales
from starloom.sources.store import TableStore
from starloom.star import Star

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
DAILY_SKETCHES = "daily_customer_sketches"


def estimate_monthly_customers(star: Star) -> DataFrame:
    """Estimate active customers by month, cohort and channel, with exact sales and revenue."""
    # Union the sketch with itself: a raw sketch's estimate depends on row order, a union's doesn't.
    estimate = F.hll_sketch_estimate(
        F.hll_union(_customer_sketch_agg(), _customer_sketch_agg())
    )
    return aggregate_sales(
        star.monthly_facts().join(star.channel_ids(), "channel_sk"),
        {"customer_sk": star.cohorts()},
        ["month", "cohort", "sales_channel_id"],
        estimate.alias("active_customers_est"),
    )


def build_daily_sketches(star: Star) -> DataFrame:
    """Build a customer sketch and a sales count for each day and cohort."""
    return aggregate_sales(
        star.dated_facts("full_date"),
        {"customer_sk": star.cohorts()},
        ["full_date", "cohort"],
        _customer_sketch_agg().alias("customers"),
    ).drop("revenue")


def refresh_sketches(
    star: Star, store: TableStore, dates: Collection[date] | None = None
) -> DataFrame:
    """Rebuild the daily sketches, publish them to `store` and return the table.

    Pass the reloaded `dates` for an incremental refresh, which reads only the facts for those
    dates and preserves the other sketches.
    """
    if dates is None:
        return store.replace(DAILY_SKETCHES, build_daily_sketches(star))
    is_reloaded = F.col("full_date").isin(list(dates))
    unchanged_df = store.read(DAILY_SKETCHES).filter(~is_reloaded)
    rebuilt_df = build_daily_sketches(star.on_days(is_reloaded))
    return store.replace(DAILY_SKETCHES, unchanged_df.unionByName(rebuilt_df))


def estimate_by_period(
    sketches_df: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate active customers by calendar period and cohort. A null cohort means all cohorts."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("full_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        sketches_df.select("*", F.inline(F.array(*periods)))
        .withColumn("cohort", F.explode(F.array("cohort", F.lit(None))))
        .groupBy("grain", "period_start", "cohort")
        .agg(*_sketch_merge_aggs())
    )


def estimate_for_selection(
    sketches_df: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
    cohorts: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row with the sales count and estimated active customers for the given slicers."""
    filtered_df = sketches_df.filter(within("full_date", date_from, date_to))
    if cohorts is not None:
        filtered_df = filtered_df.filter(F.col("cohort").isin(list(cohorts)))
    return filtered_df.agg(*_sketch_merge_aggs()).fillna(0)


def _customer_sketch_agg() -> Column:
    return F.hll_sketch_agg("customer_sk", SKETCH_BITS)


def _sketch_merge_aggs() -> tuple[Column, Column]:
    return (
        F.sum("n_sales").alias("n_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
            "active_customers_est"
        ),
    )
