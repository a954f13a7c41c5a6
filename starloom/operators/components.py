"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup_tables
from starloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the edge list (`a`, `b`), ignoring self-loops.

    A component is labelled with one of its node IDs. In each iteration, every node selects the
    minimum among itself and its neighbours as its parent, then takes its grandparent's label
    (pointer jumping). The resulting self-loops are dropped. The first two iterations order nodes
    by ID, which immediately collapses the star graphs that callers build around a minimum node.
    Later iterations each use a new hash order that removes a constant fraction of the nodes, so
    even a path of n nodes needs about log n iterations (Bögeholz, Brand and Todor, 2020).
    Each iteration is materialized to truncate lineage and tolerate executor loss.
    """
    remaining_edges = _normalize_edges(edges)
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(_build_contraction_mapping(remaining_edges, step=len(mappings)))
        lookups = {
            endpoint: mappings[-1].toDF(endpoint, f"new_{endpoint}")
            for endpoint in ("a", "b")
        }
        remaining_edges = _normalize_edges(
            join_lookup_tables(remaining_edges, lookups)
            .select("new_a", "new_b")
            .toDF("a", "b")
        )

    # Compose the mappings in reverse, so each join is only as large as that iteration's mapping.
    components = remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("name", "component"), "name", "left"
        ).select("node", F.coalesce("component", "name").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct(), "edges")


def _build_contraction_mapping(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to its label (`name`) for the next iteration."""
    rank_a, rank_b = (
        F.col(endpoint) if step < 2 else F.xxhash64(endpoint, F.lit(step))
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("name"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    parents = materialize(
        candidates.groupBy("node").agg(F.min_by("name", "rank").alias("to")), "hops"
    )
    labels = join_lookup_tables(
        parents, {"to": parents.toDF("to", "name")}, row_id="node"
    )
    return materialize(labels.select("node", "name"), "names")
