"""Surrogate key generation without a central sequence. Keys are unique but may have gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 4096


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of a key column, or 0 if it has no positive values."""
    return max(df.agg(F.max(key)).first()[0] or 0, 0)


def generate_surrogate_key(natural_key: str, above: int | Column) -> Column:
    """Generate a surrogate key greater than `above` for each row. `natural_key` must be unique.

    Rows are hashed into buckets and numbered within each bucket, and the sequences are interleaved.
    The keys depend only on the set of natural keys, not on row order or partitioning, and a large
    batch leaves few gaps.
    """
    bucket = F.pmod(F.xxhash64(natural_key), F.lit(KEY_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
        - 1
    )
    return row_index * KEY_BUCKETS + bucket + 1 + above


def generate_row_key(above: int) -> Column:
    """Generate a unique key for each row, including duplicate rows, without a shuffle.

    Each partition has its own key range. Apply this after a job's last shuffle, so that a retried
    task regenerates its whole range and cannot produce duplicate keys.
    """
    return F.monotonically_increasing_id() + 1 + above
