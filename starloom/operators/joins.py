"""Skew-aware joins between a large table and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import get_shuffle_partitions

TINY_TABLE_BYTES = 4 * 1024**2
# Per-task limit on the in-memory build side of a shuffle hash join, measured as on-disk size.
MAX_HASH_JOIN_BYTES_PER_TASK = 8 * 1024**2

# Any key outside the top 256 accounts for under 0.4% of the rows. So does each of the 128 salt
# buckets of a hot key that accounts for a third of the rows.
MAX_HOT_KEYS = 256
SALT_BUCKETS = 128
HOT_KEY_SAMPLE_FRACTION = 0.01


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def broadcast_if_tiny(df: DataFrame, max_bytes: int = TINY_TABLE_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most `max_bytes`."""
    return F.broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def hint_shuffle_hash_if_fits(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if `df` fits the per-task limit, to avoid sorting the other side."""
    bytes_per_task = estimate_size_bytes(df) // get_shuffle_partitions(df)
    return (
        df.hint("shuffle_hash")
        if bytes_per_task <= MAX_HASH_JOIN_BYTES_PER_TASK
        else df
    )


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, *keys: str
) -> DataFrame:
    """Filter a large table to the keys of a broadcastable batch; otherwise return it unchanged.

    Joining a streaming micro-batch to the table then requires a table scan instead of a shuffle.
    """
    if fits_broadcast(table) or not fits_broadcast(batch):
        return table
    return table.join(
        F.broadcast(batch.select(*keys).distinct()), list(keys), "left_semi"
    )


def join_lookup_tables(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    row_id: str | None = None,
    hot_keys: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Join `df` to each lookup table, mitigating data skew.

    `lookups` maps each join key to its table, and `how` is 'inner' or 'left'. Tables within the
    session's broadcast threshold are broadcast. Larger ones use a salted shuffle join that spreads
    hot keys, such as a shared point-of-sale account or a best seller, across many tasks.

    The salt is a hash of the join keys and the source partition ID. This separates even identical
    rows from different partitions and, unlike a random salt, is deterministic across task retries.
    Pass a unique `row_id` column to salt by instead if filters should be pushed down through the
    join. Pass a column's `hot_keys`, if known, to skip the scan that detects them.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an 'inner' or 'left' join, not {how!r}.")
    salt_hash = (
        F.xxhash64(row_id) if row_id else F.xxhash64(F.spark_partition_id(), *lookups)
    )
    joined = df
    for key, lookup in lookups.items():
        if fits_broadcast(lookup):
            joined = joined.join(F.broadcast(lookup), key, how)
        else:
            known_hot_keys = (hot_keys or {}).get(key)
            is_hot = (
                _is_hot_key(df, key)
                if known_hot_keys is None
                else F.col(key).isin(list(known_hot_keys))
            )
            joined = _salted_join(
                joined, lookup, key, F.col(key).isNull() | is_hot, salt_hash, how
            )
    return joined


def _is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching hot keys. Sampling affects only partitioning, not join results."""
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType.simpleString()))
    counts = (
        df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    )
    top_counts = (
        counts.filter(F.col("count") > 1).orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )
    return key_hash.isin([hash_value for hash_value, _ in top_counts])


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    is_hot: Column,
    salt_hash: Column,
    how: str,
) -> DataFrame:
    salt = F.when(is_hot, F.pmod(salt_hash, F.lit(SALT_BUCKETS)).cast("int")).otherwise(
        0
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, SALT_BUCKETS - 1).otherwise(0))
    salted_lookup = hint_shuffle_hash_if_fits(
        lookup.withColumn("_salt", F.explode(salts))
    )
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )
