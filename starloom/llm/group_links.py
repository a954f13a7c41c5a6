"""Find links between grouped sets by verifying candidate group pairs from the token-group matrix.

A large cluster of near-duplicates spans many groups that are all candidates for each other.
`find_all_links` must compare every such pair. `find_spanning_links` first compares each group with
a few hubs, which merges the cluster into one connected component, and then skips group pairs
within the same component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import token_groups
from starloom.llm.shingles import SimilarityConfig
from starloom.llm.token_groups import NO_CLUSTER, Group, Links, GroupPart
from starloom.llm.workers import Row, map_rows
from starloom.operators.components import connected_components
from starloom.operators.frames import repartition_by_keys
from starloom.operators.joins import join_lookup_tables
from starloom.scratch import materialize

# Each token's posting list is joined in chunks of about this many groups.
POSTING_CHUNK_SIZE = 256
# A group is crowded if one of its probe tokens occurs in more than CROWDED_SPREAD groups.
# Each crowded group is compared with up to HUBS_PER_GROUP hubs.
CROWDED_SPREAD = 32
HUBS_PER_GROUP = 4


@dataclass(frozen=True)
class GroupComparator:
    """Compares group members and returns the resulting links as rows.

    `report` converts the links to parallel arrays, and `arrays` is their DDL schema.
    """

    similarity: SimilarityConfig
    report: Callable[[Links], dict[str, np.ndarray]] = token_groups.summarize_links
    arrays: str = "node array<long>, root array<long>, n_links array<long>"

    def within(self, groups: DataFrame) -> DataFrame:
        """Find the links among the members of each group."""

        def compare(row: Row) -> Links:
            return token_groups.find_links_within(Group.from_row(row), self.similarity)

        return self._reported(groups.filter(F.size("nodes") > 1), compare)

    def between(self, pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Find the links between the `query` and `target` groups of each pair."""

        def prefix_columns(side: str) -> DataFrame:
            fields = [F.col(name).alias(f"{side}_{name}") for name in Group._fields]
            return groups.select(F.col("group").alias(side), *fields)

        def compare(row: Row) -> Links | None:
            query = Group.from_row(row, "query_")
            target = Group.from_row(row, "target_")
            return token_groups.find_links_between(query, target, self.similarity)

        lookups = {side: prefix_columns(side) for side in ("query", "target")}
        return self._reported(
            join_lookup_tables(
                repartition_by_keys(materialize(pairs, "pairs"), *lookups), lookups
            ),
            compare,
        )

    def _reported(
        self, rows: DataFrame, compare: Callable[[Row], Links | None]
    ) -> DataFrame:
        def compare_partition(rows: Iterator[Row]) -> Iterator[Row]:
            return (self.report(links) for row in rows if (links := compare(row)))

        link_arrays = map_rows(rows, compare_partition, self.arrays)
        return link_arrays.select(F.inline(F.arrays_zip(*link_arrays.columns)))


def find_all_links(groups: DataFrame, comparator: GroupComparator) -> DataFrame:
    """Find every link exactly once and return the results in the comparator's output format."""
    return _find_links(
        groups, _build_cross_group_parts(groups, comparator.similarity), comparator
    )


def find_spanning_links(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as the full link graph."""
    comparator = GroupComparator(similarity)
    parts = _build_cross_group_parts(groups, similarity)
    is_crowded = F.col("widest_probe") > CROWDED_SPREAD
    crowded_parts = parts.filter(is_crowded)
    if crowded_parts.isEmpty():
        return _find_links(groups, parts, comparator).drop("n_links")

    hub_links = materialize(
        comparator.between(_find_hub_pairs(crowded_parts), crowded_parts).drop(
            "n_links"
        ),
        "links",
    )
    regrouped = _regroup_by_component(
        crowded_parts, connected_components(hub_links.toDF("a", "b")), similarity
    )
    unclustered = regrouped.filter(F.col("crowd") == NO_CLUSTER).select(*groups.columns)
    remaining_links = _find_links(
        groups.union(unclustered),
        parts.filter(~is_crowded).union(regrouped),
        comparator,
    )
    return remaining_links.drop("n_links").union(hub_links)


def _find_links(
    groups: DataFrame, parts: DataFrame, comparator: GroupComparator
) -> DataFrame:
    cross_group_links = comparator.between(_find_candidate_pairs(parts), parts)
    return materialize(comparator.within(groups).union(cross_group_links), "links")


def _build_cross_group_parts(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply `token_groups.extract_cross_group_part` to each group, dropping empty results."""
    min_size = F.array_min("sizes").alias("least_size")
    postings = groups.select("group", min_size, "tokens").withColumn(
        "token", F.explode("tokens")
    )
    token_stats = (
        postings.groupBy("token")
        .agg(F.count("*").alias("spread"), F.min("least_size").alias("least_size"))
        .filter(F.col("spread") > 1)
    )
    token_stats = materialize(token_stats, "spreads")
    shared_tokens = (
        join_lookup_tables(
            postings.select("group", "token"), {"token": token_stats}, row_id="group"
        )
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct(*token_stats.columns))).alias("shared")
        )
        .select("group", "shared.token", "shared.spread", "shared.least_size")
    )

    def extract_parts(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            stats = row["token"], row["spread"], row["least_size"]
            if part := token_groups.extract_cross_group_part(
                Group.from_row(row), *stats, similarity
            ):
                yield part.to_row(similarity)

    return materialize(
        map_rows(groups.join(shared_tokens, "group"), extract_parts, GroupPart.SCHEMA),
        "outward",
    )


def _build_token_postings(parts: DataFrame) -> DataFrame:
    """Explode `parts` into the token-group matrix, with one row per (`group`, `token`)."""
    posting = F.inline(F.arrays_zip("tokens", "spreads", "probes")).alias(
        "token", "spread", "probes"
    )
    return parts.select("group", "crowd", "needed_hits", posting)


def _find_candidate_pairs(parts: DataFrame) -> DataFrame:
    """Find the (`query`, `target`) group pairs that contain enough of each other's probe tokens.

    Postings from a probe's own cluster are skipped in bulk, before joining to individual groups.
    """
    postings = _build_token_postings(parts)
    cluster = F.col("crowd")
    chunked_postings = postings.select(
        "token",
        cluster.alias("other_crowd"),
        F.pmod(F.xxhash64("group"), F.ceil(F.col("spread") / POSTING_CHUNK_SIZE)).alias(
            "piece"
        ),
        F.col("group").alias("other"),
    )
    chunk_ids = chunked_postings.groupBy("token", "other_crowd").agg(
        F.collect_set("piece").alias("pieces")
    )
    probes = postings.filter(F.col("probes") > 0)
    return (
        join_lookup_tables(
            probes, {"token": materialize(chunk_ids, "pieces")}, row_id="group"
        )
        .filter((cluster != F.col("other_crowd")) | (cluster == NO_CLUSTER))
        .withColumn("piece", F.explode("pieces"))
        .join(chunked_postings, ["token", "other_crowd", "piece"])
        .filter(F.col("group") != F.col("other"))
        .groupBy("group", "other", "needed_hits")
        .count()
        .filter(F.col("count") >= F.col("needed_hits"))
        .groupBy(
            F.least("group", "other").alias("query"),
            F.greatest("group", "other").alias("target"),
        )
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )


def _find_hub_pairs(crowded_parts: DataFrame) -> DataFrame:
    """Pair each group (`query`) with the hubs (`target`) of its most frequent probe tokens.

    A token's hub is the group with the most members that use it as a probe.
    """
    probes = _build_token_postings(crowded_parts).filter(
        (F.col("probes") > 0) & (F.col("spread") > CROWDED_SPREAD)
    )
    hub = F.max_by("group", F.struct("probes", F.xxhash64("token", "group")))
    hubs = materialize(probes.groupBy("token").agg(hub.alias("target")), "hubs")
    rank_window = Window.partitionBy("query").orderBy(F.desc("votes"), "target")
    return (
        join_lookup_tables(probes, {"token": hubs}, row_id="group")
        .filter(F.col("group") != F.col("target"))
        .groupBy(F.col("group").alias("query"), "target")
        .agg(F.sum("probes").alias("votes"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= HUBS_PER_GROUP)
        .select("query", "target")
    )


def _regroup_by_component(
    parts: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup the members of `parts` using `token_groups.split_by_component`."""
    member = F.struct(
        "node", F.coalesce("component", F.lit(NO_CLUSTER)).alias("component")
    )
    labels = (
        parts.select("group", F.explode("nodes").alias("node"))
        .join(components, "node", "left")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list(member))["component"].alias("components"))
    )

    def regroup_partition(rows: Iterator[Row]) -> Iterator[Row]:
        labeled_parts = ((GroupPart.from_row(row), row["components"]) for row in rows)
        for part, cluster in token_groups.split_by_component(labeled_parts):
            yield part.to_row(similarity, cluster)

    sorted_parts = parts.join(labels, "group").sortWithinPartitions("group")
    return materialize(
        map_rows(sorted_parts, regroup_partition, GroupPart.SCHEMA), "crowds"
    )
