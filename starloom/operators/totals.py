"""Aggregate sales by attributes from lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from starloom.functions.money import sales_measures, rollup_measures
from starloom.operators.joins import (
    fits_broadcast,
    hint_shuffle_hash_if_fits,
    join_lookup_tables,
)


def aggregate_sales(
    sales: DataFrame,
    lookups: Mapping[str, DataFrame],
    by: Sequence[str],
    *key_aggs: Column,
) -> DataFrame:
    """Return `n_sales` and `revenue` per group for the sales that match every lookup table.

    The `by` columns may come from the sales or the lookup tables. If the last table is too large
    to broadcast, sales are pre-aggregated by its join key to reduce shuffle volume and avoid skew.
    The other tables are joined with `join_lookup_tables`. `key_aggs` are additional aggregates
    over the distinct keys of the last table, such as a sketch of distinct customers.
    """
    *other_lookups, (join_key, last_lookup) = lookups.items()
    if fits_broadcast(last_lookup):
        return (
            join_lookup_tables(sales, lookups)
            .groupBy(*by)
            .agg(*sales_measures(), *key_aggs)
        )
    return (
        join_lookup_tables(sales, dict(other_lookups))
        .groupBy(join_key, *(name for name in by if name not in last_lookup.columns))
        .agg(*sales_measures())
        .join(hint_shuffle_hash_if_fits(last_lookup), join_key)
        .groupBy(*by)
        .agg(*rollup_measures(), *key_aggs)
    )
