"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum all non-key columns by `keys`, replacing null sums with 0.

    For additive measures, this acts as a null-safe full outer join with a single shuffle.
    """
    rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sums = [
        F.coalesce(F.sum(field.name), F.lit(0)).cast(field.dataType).alias(field.name)
        for field in rows.schema
        if field.name not in keys
    ]
    return rows.groupBy(*keys).agg(*sums)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, ahead of a step that fans out rows.

    The explicit partition count stops AQE from coalescing partitions by their size before fan-out.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their size
    and no Python worker is needed.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
