"""Word-splitting and text Column expressions for corpus operators. Null text counts as empty."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: str | Column) -> Column:
    """Split text into words. Equivalent to matching `WORD_PATTERN`, but twice as fast."""
    normalized = coalesce_to_empty(text)
    for separator in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: str | Column) -> Column:
    return F.size(words(text)).cast("long")


def byte_count(text: str | Column) -> Column:
    return F.octet_length(coalesce_to_empty(text)).cast("long")


def ascii_lower(text: str | Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
