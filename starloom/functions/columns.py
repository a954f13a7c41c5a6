"""Helpers for composing Column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none match."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def nan_to_null(column: str | Column) -> Column:
    return F.when(~F.isnan(column), as_column(column))


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
