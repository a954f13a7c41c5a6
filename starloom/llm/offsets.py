"""Exact running totals over groups of any size.

Each group is split into ordered buckets (the `lane` column). Only the bucket totals are accumulated
per group, and the running sum within each bucket is computed independently, so a skewed group is
spread over all tasks. Results do not depend on the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.columns import as_column
from starloom.operators.frames import get_shuffle_partitions
from starloom.scratch import materialize

BUCKETS_PER_PARTITION = 4


def with_hash_buckets(df: DataFrame, hash_col: str) -> DataFrame:
    """Add a bucket id, `lane`, that is monotonic in the 64-bit `hash_col`. Requires no scan."""
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    return df.withColumn(
        "lane", F.shiftright(F.shiftright(hash_col, 32) * num_buckets, 32)
    )


def with_range_buckets(df: DataFrame, *order: str | Column) -> DataFrame:
    """Add a bucket id, `lane`, by range partitioning on `order`.

    The result is materialized to keep the range boundaries stable.
    """
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *order)
    return materialize(
        partitioned_df.withColumn("lane", F.spark_partition_id()), "lanes"
    )


def compute_bucket_offsets(
    df: DataFrame, group: str | Column, weight: str | Column
) -> DataFrame:
    """Return each bucket's `total` weight and its `start` offset within the group.

    Rows are keyed by `stretch`, a struct of `group` and `lane`.
    """
    totals_df = df.groupBy(_group_bucket_key(group).alias("stretch")).agg(
        F.sum(weight).alias("total")
    )
    group_window = Window.partitionBy("stretch.group").orderBy("stretch.lane")
    return totals_df.withColumn("start", _exclusive_running_sum("total", group_window))


def with_offsets(
    df: DataFrame,
    group: str | Column,
    weight: str | Column,
    *order: str | Column,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Add `offset` to bucketed rows: the total weight of the preceding rows in the same group.

    Pass `starts` to reuse a `compute_bucket_offsets` result. Its extra columns are also joined in.
    """
    starts = compute_bucket_offsets(df, group, weight) if starts is None else starts
    bucket_window = Window.partitionBy("stretch").orderBy(*order)
    # The key types must match exactly for the window to reuse the join's shuffle.
    join_key = _group_bucket_key(group).cast(starts.schema["stretch"].dataType)
    return (
        df.withColumn("stretch", join_key)
        .join(starts, "stretch")
        .withColumn(
            "offset", F.col("start") + _exclusive_running_sum(weight, bucket_window)
        )
        .drop("stretch", "lane", "total", "start")
    )


def _group_bucket_key(group: str | Column) -> Column:
    """Build the (group, bucket) key as a struct, which makes joins on it null-safe."""
    return F.struct(as_column(group).alias("group"), "lane")


def _exclusive_running_sum(weight: str | Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0))
