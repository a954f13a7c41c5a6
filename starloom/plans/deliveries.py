"""Incrementally load pending deliveries, each a folder of CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.functions.money import coalesce_to_zero, sum_revenue
from starloom.operators.frames import create_local_dataframe
from starloom.plans.load import (
    UNREADABLE_LINES,
    audit_and_publish,
    stage_dimensions,
    stage_facts,
)
from starloom.schema import EXPORTS
from starloom.scratch import scratch_scope
from starloom.sources.discovery import CSV, MissingInputError, belonging
from starloom.sources.extract import Extract
from starloom.sources.files import FileEntry, FileSystem
from starloom.sources.landing import MissingColumnError, missing_columns
from starloom.warehouse.census import Census
from starloom.warehouse.storage import StarDraft, Warehouse
from starloom.warehouse.succession import Succession

log = logging.getLogger(__name__)

LOADED = "loaded"
_REJECTION_REASONS = {
    MissingInputError: "missing_file",
    MissingColumnError: "missing_column",
}


class DeliveryOutcome(NamedTuple):
    """The load result for one delivery. `refusal` holds the error if it was rejected."""

    folder: str
    status: str
    n_loaded: int = 0
    refusal: StarloomError | None = None


def apply_deliveries(warehouse: Warehouse, root: str) -> list[DeliveryOutcome]:
    """Load the folders under `root` in name order, so later deliveries supersede earlier ones.

    A delivery missing a required file or column is rejected in full without blocking the others.
    A loaded delivery is recorded in the version that publishes it and is never reapplied. Rejected
    deliveries are retried on the next call, so they apply after any loaded in the meantime.

    Pending deliveries are staged together and published atomically as one version. Cost therefore
    scales with their total row count, and each dimension is rewritten only once.
    """
    warehouse.create()
    spark, draft = warehouse.spark, warehouse.draft()
    loaded_counts = draft.tables.notes.setdefault("deliveries", {})
    all_files = sorted(FileSystem(spark, root).tree(root))
    pending_files = [file for file in all_files if file.folder not in loaded_counts]
    with scratch_scope():
        errors = _find_delivery_errors(spark, pending_files)
    for folder in sorted(errors):
        log.error("Delivery %s was refused: %s", folder, errors[folder])
    if accepted_files := [file for file in pending_files if file.folder not in errors]:
        with scratch_scope():
            extract = Extract.from_csv_files(spark, accepted_files, root, strict=True)
            _load_deliveries(draft, _list_folders(accepted_files), extract)
    return [
        (
            DeliveryOutcome(
                folder, _REJECTION_REASONS[type(errors[folder])], refusal=errors[folder]
            )
            if folder in errors
            else DeliveryOutcome(folder, LOADED, loaded_counts[folder])
        )
        for folder in _list_folders(all_files)
    ]


def build_delivery_report(
    warehouse: Warehouse, outcomes: Sequence[DeliveryOutcome]
) -> DataFrame:
    """Report each delivery's status, loaded fact count and totals for facts not yet superseded."""
    snapshot = warehouse.store.snapshot()
    date_folders = [
        (int(key), folder)
        for key, folder in snapshot.notes.get("delivered_by", {}).items()
    ]
    dates = create_local_dataframe(
        warehouse.spark, date_folders, "date_sk long, folder string"
    )
    retained_totals = (
        warehouse.star(snapshot.version)
        .facts.join(dates, "date_sk")
        .groupBy("folder")
        .agg(F.count("*").alias("n_kept"), sum_revenue("price").alias("kept_revenue"))
    )
    rows = [outcome[:3] for outcome in outcomes]
    return (
        create_local_dataframe(
            warehouse.spark, rows, "folder string, status string, n_loaded long"
        )
        .join(retained_totals, "folder", "left")
        .fillna({"n_kept": 0})
        .withColumn("kept_revenue", coalesce_to_zero("kept_revenue"))
    )


def _list_folders(files: Sequence[FileEntry]) -> list[str]:
    return sorted({file.folder for file in files})


def _find_delivery_errors(
    spark: SparkSession, all_files: Sequence[FileEntry]
) -> dict[str, StarloomError]:
    """Return the first error per incomplete delivery, checking for missing files, then columns."""
    files_by_export = {
        export: belonging(spark, all_files, [export.name], [CSV]) for export in EXPORTS
    }
    errors: dict[str, StarloomError] = {}
    for export, files in files_by_export.items():
        for folder in set(_list_folders(all_files)).difference(_list_folders(files)):
            errors.setdefault(folder, MissingInputError(export.name, folder))
    for export, files in files_by_export.items():
        remaining = [file for file in files if file.folder not in errors]
        errors |= missing_columns(spark, remaining, export)
    return errors


def _load_deliveries(
    draft: StarDraft, folders: Sequence[str], extract: Extract
) -> None:
    """Stage and publish deliveries, retaining unreadable and dropped rows from earlier loads."""
    transaction_stats = Census.of(extract.transactions)
    precedence = Succession(extract.transactions.sparkSession)
    written = draft.tables.append(UNREADABLE_LINES, extract.unreadable)
    n_unreadable = draft.tables.read(UNREADABLE_LINES, written).count()
    rejected = stage_dimensions(
        draft, extract, transaction_stats, succession=precedence
    )
    counts_by_date, dropped = stage_facts(
        draft, extract, transaction_stats, keep_dropped=True, succession=precedence
    )

    metadata = draft.tables.notes
    metadata["deliveries"].update(
        {folder: precedence.loaded.get(folder, 0) for folder in folders}
    )
    metadata.setdefault("delivered_by", {}).update(
        {str(key): precedence.owners[key] for key in counts_by_date}
    )
    audit_and_publish(
        draft, sum(counts_by_date.values()), dropped, n_unreadable, rejected
    )
