"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree.

Each node covers a range of shard IDs, and each leaf is one shard. A node is split along its widest
dimension at the byte-weighted median or, for an odd shard count, at the quantile proportional to
each child's shard count. All nodes on a level are split by the same few aggregations over a table
that excludes the text, and only one row per node is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from starloom.functions.columns import as_column, nested_literal
from starloom.llm.frames import (
    evaluate_once,
    integer_divide,
    restore_input_columns,
    add_working_columns,
)
from starloom.llm.offsets import with_hash_buckets, with_offsets
from starloom.scratch import materialize

# Bit layout of a document's sort key on one axis: coordinate, group hash, then ID hash.
COORDINATE_BITS, GROUP_BITS, ID_BITS = 22, 20, 20
HISTOGRAM_BINS = 1024
# Allowed error of an approximate median, as a fraction of one shard's bytes.
TOLERANCE = 0.01

_TIE_BITS = GROUP_BITS + ID_BITS
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


class _SplitSearch(NamedTuple):
    """The key range on `axis` that contains a node's split point, `wanted` bytes above `low`."""

    axis: int
    low: int
    high: int
    wanted: int


class _Split(NamedTuple):
    """A split point: keys up to and including `cut` on `axis` go to the left child."""

    axis: int
    cut: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    size: str | Column,
    target_bytes: int = 1024**3,
    shards: int | None = None,
    group: str | Column = "doc_id",
) -> DataFrame:
    """Add or replace the `shard` column without shuffling `docs`.

    Nodes are split until `size` sums to about `target_bytes` in each, or into exactly `shards`
    leaves. Shard sizes deviate from the mean by little more than the largest document. Numeric
    and temporal dimensions keep their order; others are ordered by hash, which co-locates equal
    values. Widths are normalized by the whole table's range, and ties go to the first dimension.

    Equal coordinates are ordered by `group` and then `doc_id`, so a frequent value or large group
    is split only where balancing requires it. Rows that match on all of these stay together.
    Null and non-finite numbers are treated as the minimum, and a null or negative size as 0.
    With fewer documents than shards, some shards stay empty. Empty input returns no rows.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive target or number of shards."
        )
    working_df = add_working_columns(
        docs,
        point=F.array(
            *(_coordinate(docs, as_column(dimension)) for dimension in dimensions)
        ),
        tie=F.shiftleft(_hash(group, GROUP_BITS), ID_BITS)
        + _hash("doc_id", ID_BITS, seed=1),
        size=F.greatest(as_column(size).cast("long"), F.lit(0)),
    )
    points_df = materialize(working_df.select("point", "tie", "size"), "points")
    total_bytes, extents = points_df.agg(
        F.sum("size"), _axis_bounds("point", len(dimensions))
    ).first()
    total_bytes = total_bytes or 0
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    keys = F.array(
        *(_axis_sort_key(axis, *extent) for axis, extent in enumerate(extents))
    )

    splits: dict[int, _Split] = {}
    levels = (shards - 1).bit_length()
    for level in range(levels):
        unsplit_df = (
            _assign_tree_nodes(
                points_df.withColumn("keys", keys), splits, shards, level
            )
            .filter(F.col("node")[1] - F.col("node")[0] > 1)
            .select("keys", "size", _node_midpoint(F.col("node")).alias("node"))
        )
        searches = _find_widest_axes(unsplit_df, len(dimensions), shards)
        splits |= _find_weighted_medians(
            unsplit_df, searches, slack=TOLERANCE * total_bytes / shards
        )

    leaves_df = _assign_tree_nodes(
        working_df.withColumn("keys", keys), splits, shards, levels
    )
    return restore_input_columns(
        leaves_df.withColumn("shard", F.col("node")[0]), "shard"
    )


def with_slots(sharded_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add `slot`, a zero-based row number per shard, in a pseudorandom order set by `seed`.

    Rows with duplicate or null IDs get distinct slots. An existing `slot` column is replaced.
    """
    working_df = add_working_columns(
        sharded_df, shard="shard", turn=F.xxhash64("doc_id", F.lit(seed))
    )
    numbered_df = with_offsets(
        with_hash_buckets(working_df, "turn"), "shard", F.lit(1), "turn"
    )
    return restore_input_columns(
        numbered_df.withColumnRenamed("offset", "slot"), "slot"
    )


def write_shards(sharded_df: DataFrame, path: str, seed: int = 0) -> None:
    """Write one Parquet file per shard to a new directory, with rows in `with_slots` order."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("doc_id", F.lit(seed))
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, dimension: Column) -> Column:
    data_type = docs.select(dimension).schema[0].dataType
    if isinstance(data_type, _TEMPORAL_TYPES):
        return dimension.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        number = dimension.cast("double")
        return F.when(F.abs(number) < math.inf, number)
    return _hash(dimension, COORDINATE_BITS).cast("double")


def _hash(value: str | Column, bits: int, seed: int = 0) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), 64 - bits)


def _axis_bounds(point_col: str, num_axes: int) -> Column:
    values = [F.col(point_col)[axis] for axis in range(num_axes)]
    return F.array(*(F.array(F.min(value), F.max(value)) for value in values))


def _axis_sort_key(axis: int, low: float | None, high: float | None) -> Column:
    if low == high:
        return F.col("tie")
    # Halve before subtracting so the difference of two doubles cannot overflow.
    normalized = (F.coalesce(F.col("point")[axis], F.lit(low)) / 2 - low / 2) / (
        high / 2 - low / 2
    )
    quantized = (normalized * (2**COORDINATE_BITS - 1)).cast("long")
    return F.shiftleft(quantized, _TIE_BITS) + F.col("tie")


def _node_midpoint(node: Column) -> Column:
    """Return the first shard of a node's upper half, which serves as its unique node ID."""
    return F.shiftright(node[0] + node[1], 1)


def _get_shard_range(node_id: int, shards: int) -> range:
    start, end = 0, shards
    while (midpoint := (start + end) // 2) != node_id:
        start, end = (start, midpoint) if node_id < midpoint else (midpoint, end)
    return range(start, end)


def _node_lookup_array(values: dict[int, NamedTuple], fields: str) -> Column:
    """Build a literal array of structs indexed by node ID."""
    nodes = range(max(values, default=0) + 1)
    structs = [values[node]._asdict() if node in values else None for node in nodes]
    return nested_literal(structs, f"array<struct<{fields}>>")


def _assign_tree_nodes(
    df: DataFrame, splits: dict[int, _Split], shards: int, levels: int
) -> DataFrame:
    """Add `node`, the [start, end) shard range that each row's `keys` reach at depth `levels`."""

    def descend(node: Column, _: Column) -> Column:
        midpoint = _node_midpoint(node)
        split = F.get(_node_lookup_array(splits, "axis int, cut long"), midpoint)
        return (
            F.when(midpoint == node[0], node)
            .when(
                F.get("keys", split["axis"]) <= split["cut"], F.array(node[0], midpoint)
            )
            .otherwise(F.array(midpoint, node[1]))
        )

    root = nested_literal([0, shards], "array<int>")
    node = F.aggregate(F.array_repeat(F.lit(0), levels), root, descend)
    return df.withColumn("keys", evaluate_once(F.col("keys"))).withColumn(
        "node", evaluate_once(node)
    )


def _find_widest_axes(
    points_df: DataFrame, num_axes: int, shards: int
) -> dict[int, _SplitSearch]:
    stats_df = points_df.groupBy("node").agg(
        F.sum("size"), _axis_bounds("keys", num_axes)
    )
    searches = {}
    for node, total_bytes, extents in stats_df.collect():
        widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in extents]
        axis = widths.index(max(widths))
        shard_ids = _get_shard_range(node, shards)
        searches[node] = _SplitSearch(
            axis, *extents[axis], total_bytes * shard_ids.index(node) // len(shard_ids)
        )
    return searches


def _find_weighted_medians(
    points_df: DataFrame, searches: dict[int, _SplitSearch], slack: float
) -> dict[int, _Split]:
    """Refine each search with histograms until its bin holds one key or at most `slack` bytes."""
    splits = {}
    while searches:
        next_searches = {}
        for node, (low, high, bin_bytes, bytes_before) in _find_median_bins(
            points_df, searches
        ).collect():
            axis = searches[node].axis
            remaining_bytes = searches[node].wanted - bytes_before
            if low < high and bin_bytes > slack:
                next_searches[node] = _SplitSearch(axis, low, high, remaining_bytes)
            else:
                splits[node] = _Split(
                    axis, high if 2 * remaining_bytes >= bin_bytes else low - 1
                )
        searches = next_searches
    return splits


def _find_median_bins(
    points_df: DataFrame, searches: dict[int, _SplitSearch]
) -> DataFrame:
    """Return the bin containing each node's split: min key, max key, bytes and preceding bytes."""
    search = F.get(
        _node_lookup_array(searches, "axis int, low long, high long, wanted long"),
        "node",
    )
    key = F.col("key")
    low = F.col("search.low")
    high = F.col("search.high")
    bounds = F.min(key).alias("low"), F.max(key).alias("high")
    histograms_df = (
        points_df.withColumn("search", evaluate_once(search))
        .withColumn("key", F.get("keys", F.col("search.axis")))
        .filter(key.between(low, high))
        .groupBy(
            "node",
            integer_divide(key - low, integer_divide(high - low, HISTOGRAM_BINS) + 1),
        )
        .agg(F.struct(*bounds, F.sum("size").alias("size")).alias("bin"))
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("bin")).alias("bins"))
    )

    def advance_bin(current_bin: Column, next_bin: Column) -> Column:
        cumulative_bytes = current_bin["before"] + current_bin["size"]
        next_with_offset = next_bin.withField("before", cumulative_bytes)
        return F.when(cumulative_bytes < search["wanted"], next_with_offset).otherwise(
            current_bin
        )

    first_bin = F.col("bins")[0].withField("before", F.lit(0).cast("long"))
    median_bin = F.aggregate(F.slice("bins", 2, HISTOGRAM_BINS), first_bin, advance_bin)
    return histograms_df.select("node", median_bin.alias("bin"))
