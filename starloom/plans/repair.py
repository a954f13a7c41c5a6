"""Repair foreign key violations in the warehouse's fact table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup_tables
from starloom.quality.constraints import enforce_foreign_keys
from starloom.schema import DIM_DATE, DIMENSIONS, FACT_SALES, Table
from starloom.scratch import materialize, scratch_scope
from starloom.session import run_concurrently
from starloom.star import Star
from starloom.warehouse.dimensions import build_dates
from starloom.warehouse.storage import Warehouse

log = logging.getLogger(__name__)

QUARANTINED_FACTS = "quarantined_facts"


def repair_orphans(warehouse: Warehouse) -> int:
    """Backfill missing dates, quarantine the remaining orphan facts and return their count.

    The star schema and quarantine table are published together after all four foreign keys are
    audited. From then on the warehouse rejects facts with unmatched keys. The repair is idempotent.
    """
    draft = warehouse.draft()
    with scratch_scope():
        draft.insert_missing(
            DIM_DATE, build_dates(_get_referenced_dates(draft.star().facts))
        )
        orphans = materialize(find_orphan_facts(draft.star()), "broken")
        draft.tables.append(QUARANTINED_FACTS, orphans)
        if n_orphans := orphans.count():
            draft.remove_facts(orphans)
            log.warning("Moved %d facts to table %s.", n_orphans, QUARANTINED_FACTS)
    enforce_foreign_keys(draft.star(), not_null=["article_sk"])
    draft.require_foreign_keys()
    draft.publish(audited=True)
    return n_orphans


def find_orphan_facts(star: Star) -> DataFrame:
    """Return facts with a null article key or unmatched foreign keys, listed in `broken_keys`.

    Only distinct keys are joined to the dimensions. The facts are then joined to the small set of
    unmatched keys.
    """

    def find_unmatched_keys(table: Table) -> tuple[str, DataFrame]:
        key = table.primary_key
        referenced_keys = star.facts.select(key).dropna().distinct()
        unmatched = referenced_keys.join(star.table(table), key, "left_anti")
        return key, materialize(
            unmatched.withColumn(f"broken_{key}", F.lit(key)), "dangling"
        )

    unmatched_by_key = dict(
        run_concurrently(
            star.spark, *(partial(find_unmatched_keys, table) for table in DIMENSIONS)
        )
    )
    null_article_label = F.when(F.col("article_sk").isNull(), "article_sk")
    broken_keys = F.concat_ws(
        ",", *(f"broken_{key}" for key in sorted(unmatched_by_key))
    )
    return (
        join_lookup_tables(star.facts, unmatched_by_key, how="left")
        .withColumn(
            "broken_article_sk", F.coalesce("broken_article_sk", null_article_label)
        )
        .select(*FACT_SALES.columns, broken_keys.alias("broken_keys"))
        .filter(F.col("broken_keys") != "")
    )


def _get_referenced_dates(facts: DataFrame) -> DataFrame:
    """Parse each distinct eight-digit date key into `t_dat`; invalid dates become null."""
    keys = (
        facts.select("date_sk")
        .filter(F.col("date_sk").between(10**7, 10**8 - 1))
        .distinct()
    )
    iso_date = F.regexp_replace(
        F.col("date_sk").cast("string"), "(....)(..)(..)", "$1-$2-$3"
    )
    return keys.select(iso_date.try_cast("date").alias("t_dat"))
