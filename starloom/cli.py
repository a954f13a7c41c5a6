"""Load retail sales into a star schema and report on them."""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import QUERIES, REPORTS
from starloom.errors import StarloomError
from starloom.plans import deliveries, exports, load, publish, refresh, repair
from starloom.reports.views import register_views
from starloom.schema import ARTICLES, CUSTOMER_UPDATES, CUSTOMERS, TRANSACTIONS
from starloom.session import build_session
from starloom.sources.database import Database
from starloom.sources.extract import (
    LOAD_YEAR,
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    Extract,
    read_export,
)
from starloom.sources.store import TableStore
from starloom.sources.tables import read_star
from starloom.streaming import loads
from starloom.streaming.runner import read_stream
from starloom.warehouse.storage import FACT_FOLDERS, Warehouse

log = logging.getLogger("starloom")

# Database credentials are read from environment variables to keep them out of process listings.
LOGIN_VARIABLES = {"user": "STARLOOM_DB_USER", "password": "STARLOOM_DB_PASSWORD"}

_STREAM_JOBS = {
    "facts": (TRANSACTIONS, loads.start_fact_load),
    "customers": (CUSTOMER_UPDATES, loads.start_customer_upsert),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on a `StarloomError`, so schedulers detect the failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    try:
        options.run(build_session(options.master), options)
    except StarloomError as error:
        log.error("%s", error)
        return 1
    return 0


def create(spark: SparkSession, options: Namespace) -> None:
    """Create the five warehouse tables, optionally populated from an existing star schema."""
    warehouse = Warehouse(spark, options.warehouse, options.folder_per)
    warehouse.create()
    if options.adopt:
        warehouse.adopt(read_star(spark, options.adopt))


def load_folder(spark: SparkSession, options: Namespace) -> None:
    """Load one year of data for a customer sample from the three exports in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    sample_args = options.year, options.fraction, options.seed
    _print_report(
        load.load_folder(
            warehouse, options.input, *sample_args, _build_load_checks(options)
        )
    )


def load_landing(spark: SparkSession, options: Namespace) -> None:
    """Load all CSV deliveries under a landing folder."""
    warehouse = Warehouse(spark, options.warehouse)
    _print_report(
        load.load_landing_area(warehouse, options.input, _build_load_checks(options))
    )


def apply_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Load the deliveries under a folder in order, skipping any already loaded."""
    outcomes = deliveries.apply_deliveries(
        Warehouse(spark, options.warehouse), options.input
    )
    for folder, status, n_loaded, _ in outcomes:
        print(
            json.dumps({"folder": folder, "status": status, "loaded_facts": n_loaded})
        )
    if rejected := [outcome.folder for outcome in outcomes if outcome.refusal]:
        raise StarloomError(f"These deliveries were refused: {', '.join(rejected)}.")


def refresh_masters(spark: SparkSession, options: Namespace) -> None:
    """Refresh selected customer and article attributes from the master data exports in a folder."""
    masters = [
        read_export(spark, options.input, export) for export in (CUSTOMERS, ARTICLES)
    ]
    warehouse = Warehouse(spark, options.warehouse)
    result = refresh.refresh_masters(
        warehouse, *masters, options.overwrite, options.strict_lengths
    )
    key_actions = result.select("dimension", "natural_key", "action").distinct()
    key_actions.groupBy("dimension", "action").count().orderBy(
        "dimension", "action"
    ).show()


def repair_orphans(spark: SparkSession, options: Namespace) -> None:
    """Quarantine fact rows that violate a foreign key, and enforce foreign keys on future loads."""
    count = repair.repair_orphans(Warehouse(spark, options.warehouse))
    print(json.dumps({"quarantined_facts": count}))


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Reload the dates that have new rows in a cumulative export since the last run."""
    extract = Extract.from_folder(spark, options.input)
    if report := load.load_arrivals(Warehouse(spark, options.warehouse), extract):
        _print_report(report)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill full years sequentially. Rerun the same command to resume after an interruption."""
    warehouse = Warehouse(spark, options.warehouse)
    extract = Extract.from_folder(spark, options.input)
    reports = load.backfill(
        warehouse, extract, options.years, options.name, _build_load_checks(options)
    )
    for report in reports.values():
        _print_report(report)


def load_database(spark: SparkSession, options: Namespace) -> None:
    """Load one year of data for a customer sample into a relational database in one transaction."""
    credentials = {
        key: os.environ[name]
        for key, name in LOGIN_VARIABLES.items()
        if name in os.environ
    }
    extract = Extract.from_folder(spark, options.input)
    batch = extract.narrowed(options.year, options.fraction, options.seed)
    database = Database(spark, options.url, credentials)
    _print_report(publish.load_database(database, batch, _build_load_checks(options)))


def stream(spark: SparkSession, options: Namespace) -> None:
    """Stream Parquet files from a folder into the fact table or the customer dimension."""
    table, start_query = _STREAM_JOBS[options.into]
    stream_df = read_stream(spark, options.input, table, options.files_per_batch)
    start_query(
        stream_df, Warehouse(spark, options.warehouse), options.every
    ).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small fact folders written by streaming jobs, and list unused folders."""
    warehouse = Warehouse(spark, options.warehouse)
    log.info("Merged %d folders.", warehouse.compact())
    for folder in warehouse.store.unused_folders(options.keep_versions):
        print(folder)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the five standard reports and the dashboard's daily summary."""
    star = Warehouse(spark, options.warehouse).star()
    output = TableStore(spark, options.output)
    exports.export_reports(star, output)
    exports.refresh_dashboard(star, output)


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on a warehouse, optionally filtered by date range and cohort."""
    star = Warehouse(spark, options.warehouse).star(options.version)
    filtered_star = star.sliced(options.date_from, options.date_to, options.cohorts)
    _write_or_show(REPORTS[options.name](filtered_star), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against a warehouse's five tables and its denormalized `sales` view."""
    register_views(Warehouse(spark, options.warehouse).star())
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    _write_or_show(QUERIES[options.name](spark, options.data_dir), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str, parents=()
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            parents=parents,
        )
        command_parser.set_defaults(run=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    sample_parser = ArgumentParser(add_help=False)
    sample_parser.add_argument(
        "--year", type=_parse_year, default=LOAD_YEAR, help="a year, or 'all'"
    )
    sample_parser.add_argument(
        "--fraction", type=float, default=SAMPLE_FRACTION, help="1 for everyone"
    )
    sample_parser.add_argument("--seed", type=int, default=SAMPLE_SEED)
    lengths_parser = ArgumentParser(add_help=False)
    lengths_parser.add_argument(
        "--strict-lengths", action="store_true", help="stop at an overlong text"
    )
    checks_parser = ArgumentParser(add_help=False, parents=[lengths_parser])
    checks_parser.add_argument(
        "--complete-days", action="store_true", help="stop at an incomplete day"
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for all rows, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )

    subparser = add_command("create", create, "warehouse")
    subparser.add_argument(
        "--adopt", metavar="DATA_DIR", help="a folder with the five star tables"
    )
    subparser.add_argument("--folder-per", choices=FACT_FOLDERS, default="month")

    add_command(
        "load",
        load_folder,
        "input",
        "warehouse",
        parents=[sample_parser, checks_parser],
    )
    add_command(
        "load-landing", load_landing, "input", "warehouse", parents=[checks_parser]
    )
    add_command(
        "load-database",
        load_database,
        "input",
        "url",
        parents=[sample_parser, checks_parser],
    )
    add_command("apply-deliveries", apply_deliveries, "input", "warehouse")
    add_command("catch-up", catch_up, "input", "warehouse")
    add_command("repair", repair_orphans, "warehouse")

    subparser = add_command(
        "refresh", refresh_masters, "input", "warehouse", parents=[lengths_parser]
    )
    subparser.add_argument(
        "--overwrite",
        nargs="*",
        default=refresh.MUTABLE_ATTRIBUTES,
        metavar="ATTRIBUTE",
    )

    subparser = add_command(
        "backfill", backfill, "input", "warehouse", parents=[checks_parser]
    )
    subparser.add_argument("years", type=int, nargs="+")
    subparser.add_argument(
        "--name", default="backfill", help="a new name loads all years again"
    )

    subparser = add_command("stream", stream, "input", "warehouse")
    subparser.add_argument("--into", choices=_STREAM_JOBS, required=True)
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument("--files-per-batch", type=int)

    subparser = add_command("compact", compact, "warehouse")
    subparser.add_argument("--keep-versions", type=int, default=10)

    add_command("export", export, "warehouse", "output")
    add_command("sql", sql, "warehouse", "statement", parents=[output_parser])

    subparser = add_command("report", report, "warehouse", parents=[output_parser])
    subparser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    subparser.add_argument("--from", dest="date_from", type=date.fromisoformat)
    subparser.add_argument("--to", dest="date_to", type=date.fromisoformat)
    subparser.add_argument(
        "--cohort", dest="cohorts", action="append", help="may be repeated"
    )
    subparser.add_argument(
        "--version", type=int, help="an earlier version of the warehouse"
    )

    subparser = add_command("query", query, "data_dir", parents=[output_parser])
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    return parser


def _build_load_checks(options: Namespace) -> load.Gates:
    return load.Gates(options.strict_lengths, options.complete_days)


def _parse_year(text: str) -> int | None:
    return None if text == "all" else int(text)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _print_report(load_report: load.LoadReport) -> None:
    print(json.dumps(asdict(load_report)))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)
