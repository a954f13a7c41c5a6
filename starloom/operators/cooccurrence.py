"""Exact co-occurrence counts for item pairs that share at least two groups of any size.

A naive self-join is quadratic in group size and puts each huge group in a single task, mostly to
produce pairs that occur nowhere else. Three steps avoid this without affecting the result:

1. Drop items that appear in only one group, since they cannot be part of a result.
2. Exclude each item from its largest group, if that group is large. Two items that share two groups
   still co-occur in the smaller one, and the excluded group is checked only for candidate pairs.
   This is the prefix filter of set similarity joins (Chaudhuri, Ganti and Kaushik, 2006).
3. Split the rest of each group into blocks of bounded size and distribute block pairs across tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import repartition_by_keys
from starloom.operators.joins import join_lookup_tables
from starloom.scratch import materialize

BLOCK_SIZE = 256


def find_frequent_pairs(
    memberships: DataFrame,
    block_size: int = BLOCK_SIZE,
    min_share: Decimal = Decimal(0),
) -> DataFrame:
    """Return one row per pair `item_a` < `item_b` that shares `n_both` >= 2 groups.

    The shared groups must make up at least `min_share` of each item's groups. `n_a` and `n_b` are
    the group counts per item, and `n_groups` is the total. `memberships` must have distinct,
    non-null (`group`, `item`) rows. It is scanned several times, so it should be materialized.
    """
    group_sizes = _compute_group_sizes(memberships, block_size)
    large_groups = group_sizes.filter(F.col("group").isNotNull()).drop("n_groups")
    entries = join_lookup_tables(memberships, {"group": large_groups}, how="left")
    is_large = F.col("size").isNotNull()
    item_stats = materialize(
        entries.groupBy("item")
        .agg(
            F.count("*").alias("n"),
            F.max(F.when(is_large, F.struct("size", "group"))).alias("sat_out"),
        )
        .filter(F.col("n") >= 2),
        "items",
    )
    prefix_entries = join_lookup_tables(entries, {"item": item_stats}).filter(
        ~F.col("sat_out.group").eqNullSafe(F.col("group"))
    )
    candidates = materialize(
        _find_candidate_pairs(prefix_entries, block_size, min_share), "candidates"
    )
    pairs = _verify_candidate_pairs(
        candidates, item_stats, entries.filter(is_large).select("group", "item")
    )
    frequent_pairs = pairs.filter(
        F.col("n_both") >= F.greatest("n_a", "n_b") * min_share
    )
    return frequent_pairs.withColumn(
        "n_groups", group_sizes.select(F.sum("n_groups")).scalar()
    )


def find_equivalent_items(memberships: DataFrame) -> DataFrame:
    """Map each `item` in two or more groups to the minimum item with the same groups (`leader`).

    Group sets are compared by 128-bit fingerprints to avoid collecting them.
    """
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(seed), "group")).alias(f"half{seed}")
        for seed in (1, 2)
    ]
    fingerprints = materialize(
        memberships.groupBy("item")
        .agg(F.struct(F.count("*").alias("n"), *hash_parts).alias("groups"))
        .filter(F.col("groups.n") >= 2),
        "fingerprints",
    )
    representatives = fingerprints.groupBy("groups").agg(F.min("item").alias("leader"))
    return materialize(
        join_lookup_tables(fingerprints, {"groups": representatives}).select(
            "item", "leader"
        ),
        "leaders",
    )


def _compute_group_sizes(memberships: DataFrame, block_size: int) -> DataFrame:
    """Return the `size` of each large `group`. Small groups are counted under a single null key."""
    return materialize(
        memberships.groupBy("group")
        .count()
        .groupBy(F.when(F.col("count") > block_size, F.col("group")).alias("group"))
        .agg(F.max("count").alias("size"), F.count("*").alias("n_groups")),
        "groups",
    )


def _find_candidate_pairs(
    prefix_entries: DataFrame, block_size: int, min_share: Decimal
) -> DataFrame:
    """Return pairs that co-occur at least twice, or once if both items have an excluded group."""
    n_blocks = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    block = F.col("block")
    other_block = F.col("other")
    member = F.struct("item", "n", F.col("sat_out").isNotNull().alias("sat_out"))
    block_pairs = (
        prefix_entries.withColumn("block", F.pmod(F.xxhash64("item"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            "group",
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
            F.when(block <= other_block, member).alias("x"),
            F.when(block >= other_block, member).alias("y"),
        )
        .transform(repartition_by_keys, "group", "low", "high")
        .groupBy("group", "low", "high")
        .agg(F.collect_list("x").alias("x"), F.collect_list("y").alias("y"))
    )
    return (
        block_pairs.withColumn("x", F.explode("x"))
        .withColumn("y", F.explode("y"))
        .filter((F.col("low") < F.col("high")) | (F.col("x.item") < F.col("y.item")))
        .filter(F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * min_share)
        .groupBy(
            F.least("x.item", "y.item").alias("item_a"),
            F.greatest("x.item", "y.item").alias("item_b"),
            (F.col("x.sat_out") & F.col("y.sat_out")).alias("both_sat_out"),
        )
        .agg(F.count("*").alias("meetings"))
        .filter((F.col("meetings") >= 2) | F.col("both_sat_out"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, item_stats: DataFrame, large_group_entries: DataFrame
) -> DataFrame:
    """Add co-occurrences from excluded groups and keep pairs that share at least two groups.

    Only the smaller of a pair's two excluded groups can contain both items.
    """
    lookups = {
        f"item_{side}": item_stats.toDF(f"item_{side}", f"n_{side}", f"sat_out_{side}")
        for side in "ab"
    }
    a_is_smaller = F.col("sat_out_a") <= F.col("sat_out_b")
    join_keys = {
        "group": F.when(
            F.col("both_sat_out"), F.least("sat_out_a", "sat_out_b")["group"]
        ),
        "item": F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a")),
    }
    return (
        join_lookup_tables(candidates, lookups)
        .withColumns(join_keys)
        .join(
            large_group_entries.withColumn("missed", F.lit(1)),
            ["group", "item"],
            "left",
        )
        .withColumn("n_both", F.col("meetings") + F.coalesce("missed", F.lit(0)))
        .filter(F.col("n_both") >= 2)
        .select("item_a", "item_b", "n_both", "n_a", "n_b")
    )
