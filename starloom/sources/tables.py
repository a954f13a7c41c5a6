"""Readers for data folders, which contain one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import Table
from starloom.sources.files import escape_glob
from starloom.star import Star


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(table.schema).parquet(
        escape_glob(table_path(data_dir, table))
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Return a `Star` backed by the tables in a data folder."""
    return Star(lambda table: read_table(spark, data_dir, table))
