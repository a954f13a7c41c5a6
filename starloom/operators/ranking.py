"""Exact running totals, ranks and medians that never sort a whole group in one task.

Equal values are first aggregated into one weighted row. The distinct values are then split into
ordered range buckets. Only the bucket totals, which are bounded in number, are accumulated per
group; the running totals within each bucket are then computed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import any_of

BucketFunction = Callable[[Column], Column]
PositionFunction = Callable[[Column], Column]

_SMALLEST = 1e-6
_LARGEST = 1e20
_SLICES_PER_E = 256
_TIE_BUCKETS = 256


def bucket_by_magnitude(value: Column) -> Column:
    """Map numbers to at most 31,000 ordered log-scale buckets, each 0.4% wider than the last."""
    number = value.cast("double")
    magnitude = F.log1p(F.least(F.abs(number), F.lit(_LARGEST)) / _SMALLEST)
    return (F.signum(number) * magnitude * _SLICES_PER_E).cast("int")


def running_totals(
    df: DataFrame,
    value: str,
    weight: Column,
    by: Sequence[str] = (),
    descending: bool = False,
    slicer: BucketFunction = bucket_by_magnitude,
) -> DataFrame:
    """Return one row per group and distinct non-null `value`, with cumulative weights.

    `weight` is an aggregate over the rows that share a value. The result contains it as `weight`,
    its sum over all strictly preceding values as `weight_before`, and the group's `weight_total`.
    Non-numeric values require an order-preserving bucket function, passed as `slicer`.
    """
    bucketed = _bucket_values(
        df.groupBy(*by, value).agg(weight.alias("weight")), value, by, slicer
    )
    return _with_cumulative_weights(
        bucketed, _compute_bucket_offsets(bucketed, by, descending), value, descending
    )


def dense_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct numeric `value`, with its descending dense `rank`."""
    totals = running_totals(df, value, F.lit(1), by, descending=True)
    return totals.select(
        *by, value, (F.col("weight_before") + 1).cast("int").alias("rank")
    )


def with_row_numbers(
    df: DataFrame, value: str, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, ordered by `value` descending.

    Ties are broken by a hash of `row_id`, which salts a frequent value across many tasks.
    """
    salt = F.pmod(F.xxhash64(row_id), F.lit(_TIE_BUCKETS)).alias("_lane")
    salted = df.withColumn("_tie", F.struct(value, salt, *by))
    offsets = running_totals(
        salted,
        "_tie",
        F.count("*"),
        by,
        descending=True,
        slicer=lambda key: bucket_by_magnitude(key[value]),
    )
    local_row_number = F.row_number().over(Window.partitionBy("_tie").orderBy(row_id))
    joined = salted.join(offsets.select("_tie", "weight_before"), "_tie")
    return joined.select(
        *df.columns, (F.col("weight_before") + local_row_number).alias("place")
    )


def order_statistics(
    df: DataFrame,
    value: str,
    positions: Mapping[str, PositionFunction],
    by: Sequence[str] = (),
    weight: Column | None = None,
    slicer: BucketFunction = bucket_by_magnitude,
) -> DataFrame:
    """Return one row per group with the values at the given positions in ascending order.

    `positions` maps each output column to a function that computes a 1-based position from the
    group's non-null count. If values are already unique within each group, pass each row's
    observation count as `weight` to avoid a shuffle. See `running_totals` for `slicer`.
    """

    def in_range(position: PositionFunction, offset_col: str, size_col: str) -> Column:
        return (position(F.col("weight_total")) - F.col(offset_col)).between(
            1, F.col(size_col)
        )

    if weight is None:
        df = df.groupBy(*by, value).count()
        weight = F.col("count")
    bucketed = _bucket_values(
        df.select(*by, value, weight.alias("weight")), value, by, slicer
    )
    target_buckets = _compute_bucket_offsets(bucketed, by, descending=False).filter(
        any_of(
            in_range(position, "_offset", "_size") for position in positions.values()
        )
    )
    aggregates = [
        F.max(
            F.when(in_range(position, "weight_before", "weight"), F.col(value))
        ).alias(name)
        for name, position in positions.items()
    ]
    return (
        _with_cumulative_weights(bucketed, target_buckets, value, descending=False)
        .groupBy(*by)
        .agg(*aggregates)
    )


def exact_median(
    df: DataFrame, value: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return each group's exact `median`, averaging the two middle values for an even count."""
    positions = {
        "_low": lambda n: F.shiftright(n + 1, 1),
        "_high": lambda n: F.shiftright(n, 1) + 1,
    }
    median = (F.col("_low").cast("double") + F.col("_high").cast("double")) / 2
    return order_statistics(df, value, positions, by, weight).select(
        *by, median.alias("median")
    )


def _bucket_values(
    weighted: DataFrame, value: str, by: Sequence[str], slicer: BucketFunction
) -> DataFrame:
    """Drop null values and add the bucket key `_slice`, a struct so null group keys still join."""
    bucket_key = F.struct(*by, slicer(F.col(value)).alias("_number"))
    return weighted.filter(F.col(value).isNotNull()).withColumn("_slice", bucket_key)


def _compute_bucket_offsets(
    bucketed: DataFrame, by: Sequence[str], descending: bool
) -> DataFrame:
    order = F.desc if descending else F.asc
    window = Window.partitionBy(*(F.col("_slice")[name] for name in by))
    running_total = F.sum("_size").over(window.orderBy(order("_slice._number")))
    return (
        bucketed.groupBy("_slice")
        .agg(F.sum("weight").alias("_size"))
        .withColumns(
            {
                "_offset": running_total - F.col("_size"),
                "weight_total": F.sum("_size").over(window),
            }
        )
    )


def _with_cumulative_weights(
    bucketed: DataFrame, offsets: DataFrame, value: str, descending: bool
) -> DataFrame:
    order = F.desc if descending else F.asc
    running_total = F.sum("weight").over(
        Window.partitionBy("_slice").orderBy(order(value))
    )
    return (
        bucketed.join(offsets, "_slice")
        .withColumn("weight_before", F.col("_offset") + running_total - F.col("weight"))
        .drop("_slice", "_size", "_offset")
    )
