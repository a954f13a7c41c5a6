"""Expressions for cleaning ids and free-text labels in the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column

ARTICLE_ID_WIDTH = 10

# Patterns that match a colour name's leading word and the characters to strip from department names.
MAIN_TONE_PATTERN = r"^([A-Z]+)"
SPECIAL_CHARACTER_PATTERN = r"[^a-zA-Z0-9\s]"

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def pad_article_id(article_id: str | Column = "article_id") -> Column:
    """Left-pad an article id to restore its leading zeros. Longer ids are not truncated."""
    article_id = as_column(article_id)
    is_short = F.length(article_id) < ARTICLE_ID_WIDTH
    return F.when(is_short, F.lpad(article_id, ARTICLE_ID_WIDTH, "0")).otherwise(
        article_id
    )


def normalize_label(label: str | Column) -> Column:
    """Trim and uppercase a label so that its variants group together."""
    return F.upper(F.trim(label))


def title_case(label: str | Column) -> Column:
    """Capitalise each alphanumeric token: 't-SHIRT' becomes 'T-Shirt'.

    Spark's `initcap` only treats spaces as word boundaries and would return 'T-shirt'.
    """

    def capitalise(token: Column) -> Column:
        return F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )

    tokens = F.regexp_extract_all(label, F.lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def extract_main_tone(colour: str | Column = "colour_group_name") -> Column:
    """Return the leading A-Z letters of the uppercased colour name, or null if there are none."""
    return F.nullif(F.regexp_extract(F.upper(colour), MAIN_TONE_PATTERN, 1), F.lit(""))


def remove_special_characters(label: str | Column) -> Column:
    """Remove all characters except ASCII letters, digits and whitespace."""
    return F.regexp_replace(label, SPECIAL_CHARACTER_PATTERN, "")
