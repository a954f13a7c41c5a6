"""Merge a batch into a stored dimension while preserving existing surrogate keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.operators.joins import prefilter_by_batch_keys
from starloom.operators.keys import generate_surrogate_key
from starloom.schema import Table

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


class DuplicateKeyError(StarloomError):
    """Raised when a batch contains duplicate natural keys, making the merge ambiguous."""


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    table: Table,
    reserved: int = 0,
    overwrite: Collection[str] | None = None,
    screened: bool = False,
) -> DataFrame:
    """Update existing dimension rows and insert new ones. Nulls overwrite stored values.

    `overwrite` limits updates to the given attributes; inserts always set all of them. The result
    has the table's columns plus `action`. New surrogate keys are greater than both the stored keys
    and `reserved`. Duplicate keys raise `DuplicateKeyError`; set `screened` to skip the check for
    an already validated batch. The batch is read more than once, so it should be materialized.
    """
    key = table.natural_key
    overwrite = table.attributes if overwrite is None else overwrite
    if unknown := set(overwrite) - set(table.attributes):
        raise ValueError(f"{table.name} has no attributes {sorted(unknown)}.")
    if not screened:
        _check_unique_keys(batch, key)
    changes = batch.select(key, F.struct(key, *table.attributes).alias("_new"))
    new = F.col("_new")
    existing = stored.join(changes, key, "left").withColumns(
        {
            **{
                name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
                for name in overwrite
            },
            "action": F.when(new.isNull(), KEPT).otherwise(UPDATED),
        }
    )
    inserts = _build_inserts(stored, batch, table, reserved)
    return existing.select(*table.columns, "action").unionByName(inserts)


def insert_missing(
    stored: DataFrame, batch: DataFrame, table: Table, reserved: int = 0
) -> DataFrame:
    """Insert rows with new natural keys and leave existing rows unchanged.

    The batch is deduplicated by key, keeping the row that sorts first. The output schema and
    surrogate key assignment are the same as in `upsert`.
    """
    row_number = F.row_number().over(
        Window.partitionBy(table.natural_key).orderBy(*batch.columns)
    )
    deduplicated = batch.withColumn("_turn", row_number).filter(F.col("_turn") == 1)
    inserts = _build_inserts(stored, deduplicated, table, reserved)
    return stored.select(*table.columns, F.lit(KEPT).alias("action")).unionByName(
        inserts
    )


def _build_inserts(
    stored: DataFrame, batch: DataFrame, table: Table, reserved: int
) -> DataFrame:
    key = table.natural_key
    surrogate_key = table.surrogate_key
    existing_keys = prefilter_by_batch_keys(stored.select(key), batch, key)
    inserts = batch.filter(F.col(key).isNotNull()).join(existing_keys, key, "left_anti")
    if surrogate_key:
        max_key = stored.select(
            F.greatest(F.max(surrogate_key), F.lit(reserved))
        ).scalar()
        inserts = inserts.withColumn(
            surrogate_key, generate_surrogate_key(key, above=max_key)
        )
    return inserts.select(*table.columns, F.lit(INSERTED).alias("action"))


def _check_unique_keys(batch: DataFrame, key: str) -> None:
    counts = batch.filter(F.col(key).isNotNull()).groupBy(key).count()
    duplicate = counts.filter(F.col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"The batch holds {key} {duplicate[key]!r} {duplicate['count']} times."
        )
