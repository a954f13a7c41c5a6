"""Streaming loads into the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.joins import prefilter_by_batch_keys
from starloom.schema import (
    BIGINT,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    TEXT,
    Field,
    Table,
)
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources.patches import patch, read_patched
from starloom.sources.store import Draft
from starloom.streaming.runner import start_stream
from starloom.warehouse.dimensions import build_dates, to_customer_dim_rows, median_age
from starloom.warehouse.facts import build_facts
from starloom.warehouse.storage import Warehouse

QUARANTINED_LINES = "quarantined_lines"
APPLIED_UPDATES = Table(
    "applied_customer_updates",
    (Field("customer_id_nk", TEXT), Field("last_update_id", BIGINT)),
    natural_key="customer_id_nk",
)


def start_fact_load(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming transaction lines to the fact table, quarantining any that do not resolve.

    Keys are looked up in the dimensions as of processing time. Late-arriving lines are appended
    and never overwrite the existing facts for their date.
    """

    def append_batch(batch_df: DataFrame, store_draft: Draft) -> None:
        warehouse_draft = warehouse.draft(store_draft)
        fact_batch, _ = run_concurrently(
            warehouse.spark,
            partial(build_facts, batch_df, warehouse_draft.star()),
            partial(warehouse_draft.insert_missing, DIM_DATE, build_dates(batch_df)),
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse_draft.append_facts, fact_batch.facts),
            partial(
                store_draft.append,
                QUARANTINED_LINES,
                fact_batch.dropped.hint("rebalance"),
            ),
        )

    return start_stream(lines, warehouse.store, "fact_load", append_batch, every)


def start_customer_upsert(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the record with the highest `update_id` for each customer.

    The last applied id is stored per customer, so redelivered and stale records are ignored.
    Missing ages are imputed with the dimension's median age as of the stream's first run, which
    keeps the result independent of how the change log is split into batches. Each batch writes
    only the rows it changes, as patches.
    """

    def upsert_batch(batch_df: DataFrame, store_draft: Draft) -> None:
        warehouse_draft = warehouse.draft(store_draft)
        if APPLIED_UPDATES.name not in store_draft:
            store_draft.create(APPLIED_UPDATES.name, APPLIED_UPDATES.schema)
            store_draft.notes["default_age"] = median_age(
                warehouse_draft.star().customers
            )
        applied_updates = read_patched(store_draft, APPLIED_UPDATES)
        latest_updates = to_customer_dim_rows(
            _get_latest_updates(batch_df), store_draft.notes["default_age"]
        )
        last_applied_id = F.col("last_update_id")
        pending_updates = materialize(
            latest_updates.join(
                prefilter_by_batch_keys(
                    applied_updates, latest_updates, "customer_id_nk"
                ),
                "customer_id_nk",
                "left",
            )
            .filter(last_applied_id.isNull() | (last_applied_id < F.col("update_id")))
            .withColumn("last_update_id", F.col("update_id")),
            "updates",
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse_draft.patch, DIM_CUSTOMER, pending_updates),
            partial(patch, store_draft, APPLIED_UPDATES, pending_updates),
        )

    return start_stream(
        updates, warehouse.store, "customer_upsert", upsert_batch, every
    )


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    record = F.struct("update_id", *CUSTOMERS.attributes)
    return (
        updates.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(record, "update_id").alias("record"))
        .select("customer_id", "record.*")
    )
