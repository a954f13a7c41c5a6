"""Validation queries for the landed files archived in a data folder's `landing_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import EXPORTS, LANDING_LINES
from starloom.sources.tables import read_table
