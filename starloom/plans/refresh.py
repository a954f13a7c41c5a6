"""Refresh selected customer and article attributes between sales loads."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label, nan_to_null
from starloom.functions.text import pad_article_id
from starloom.operators.frames import union_all
from starloom.operators.joins import join_lookup_tables
from starloom.operators.merge import INSERTED, KEPT, UPDATED
from starloom.quality.constraints import enforce_text_lengths, overlong_columns
from starloom.schema import ARTICLES, CUSTOMERS, DIM_ARTICLE, DIM_CUSTOMER, TEXT, Table
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.warehouse import masters
from starloom.warehouse.dimensions import to_customer_dim_rows, median_age
from starloom.warehouse.storage import StarDraft, Warehouse

NULL_ID = "null_id"
CONFLICTING = "conflicting"
TOO_LONG = "too_long"

# The attributes that change between loads.
MUTABLE_ATTRIBUTES = (
    "club_member_status",
    "fashion_news_frequency",
    "department_name",
    "index_name",
)


class _MasterSpec(NamedTuple):
    """A master data export and its target dimension. `members` maps records to dimension rows."""

    name: str
    export: Table
    dimension: Table
    members: Callable[[DataFrame], DataFrame]


_CUSTOMER_MASTER = _MasterSpec(
    "customer",
    CUSTOMERS,
    DIM_CUSTOMER,
    lambda rows: to_customer_dim_rows(rows, median_age(rows)),
)
_ARTICLE_MASTER = _MasterSpec(
    "article",
    ARTICLES,
    DIM_ARTICLE,
    lambda rows: rows.withColumn("article_id_nk", rows.article_id),
)


def refresh_masters(
    warehouse: Warehouse,
    customers: DataFrame,
    articles: DataFrame,
    overwrite: Collection[str] = MUTABLE_ATTRIBUTES,
    strict: bool = False,
) -> DataFrame:
    """Upsert both master data exports into their dimensions and publish them atomically.

    Updates set only the attributes in `overwrite`; inserts set all of them. IDs with conflicting
    records or overlong text are rejected and written to `refused_customers` or `refused_articles`.
    If `strict` is set, overlong text fails the job instead. Returns one row per `dimension`,
    `natural_key` and text `attribute`, with the `action` taken and the `published_value`.
    """
    if unknown := set(overwrite) - {*DIM_CUSTOMER.attributes, *DIM_ARTICLE.attributes}:
        raise ValueError(f"No dimension has the attributes {sorted(unknown)}.")
    exports = {
        _CUSTOMER_MASTER.name: customers.withColumn("age", nan_to_null("age")),
        _ARTICLE_MASTER.name: articles.withColumn("article_id", pad_article_id()),
    }
    specs = (_CUSTOMER_MASTER, _ARTICLE_MASTER)
    if strict:
        for master in specs:
            enforce_text_lengths(exports[master.name], master.export)

    draft = warehouse.draft()
    before = draft.star()
    tasks = [
        partial(_stage_dimension_upsert, draft, master, exports[master.name], overwrite)
        for master in specs
    ]
    validation_results = run_concurrently(warehouse.spark, *tasks)
    after = warehouse.star(draft.publish())
    return union_all(
        _build_refresh_report(
            master,
            validated,
            before.table(master.dimension),
            after.table(master.dimension),
        )
        for master, validated in zip(specs, validation_results, strict=True)
    )


def _stage_dimension_upsert(
    draft: StarDraft, master: _MasterSpec, rows: DataFrame, overwrite: Collection[str]
) -> DataFrame:
    """Stage one dimension and its rejected records; return each ID with its `problem`, if any."""
    export = master.export
    key = master.export.natural_key
    overlong_cols = overlong_columns(export)
    is_null_id = F.col(key).isNull()
    rejection_reason = first_matching_label(
        {
            NULL_ID: is_null_id,
            CONFLICTING: F.col("problem").isNotNull(),
            TOO_LONG: F.size(overlong_cols) > 0,
        }
    )
    validated = materialize(
        masters.validate_records(rows, export).withColumn("problem", rejection_reason),
        export.name,
    )
    rejected_keys = masters.rejected(validated, export).select(key, "problem")
    flagged = join_lookup_tables(
        rows.select(*export.columns), {key: rejected_keys}, "left"
    ).select(
        *export.columns,
        F.when(is_null_id, NULL_ID).otherwise(F.col("problem")).alias("reason"),
        overlong_cols.alias("overlong_columns"),
    )
    draft.tables.replace(f"refused_{export.name}", flagged.dropna(subset="reason"))

    update_cols = [name for name in master.dimension.attributes if name in overwrite]
    dim_rows = master.members(masters.filter_accepted(validated))
    draft.upsert(master.dimension, dim_rows, update_cols, screened=True)
    return validated


def _build_refresh_report(
    master: _MasterSpec, validated: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    export = master.export
    key = master.dimension.natural_key
    text_cols = [
        name for name in export.attributes if export.schema[name].dataType == TEXT
    ]
    incoming = validated.select(
        F.col(export.natural_key).alias(key), "problem", "n_rows"
    )
    merge_action = first_matching_label(
        {KEPT: F.col("n_rows").isNull(), UPDATED: F.col("was_stored")},
        otherwise=INSERTED,
    )
    return (
        after.join(
            before.select(key, F.lit(True).alias("was_stored")).distinct(), key, "left"
        )
        .join(incoming.dropna(subset=key), key, "full")
        .withColumn("action", F.coalesce("problem", merge_action))
        .unpivot([key, "action"], text_cols, "attribute", "published_value")
        .select(
            F.lit(master.name).alias("dimension"),
            F.col(key).alias("natural_key"),
            "attribute",
            "action",
            "published_value",
        )
    )
