"""Synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom import llm
from starloom.operators.frames import create_local_dataframe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names the operators use for intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "size",
        "offset",
        "lane",
        "start",
        "total",
        "turn",
        "weight",
        "Position",
        "words",
    ),
    *(
        "lines",
        "kept",
        "rule",
        "key",
        "node",
        "keys",
        "shard",
        "slot",
        "length",
        "bucket",
        "part",
    ),
    *(
        "n_tokens",
        "host",
        "template",
        "license",
        "file",
        "score",
        "rank",
        "count",
        "odd.name",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic multi-line text from random words."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


# Nulls in every column, empty and very long texts, duplicate rows, duplicate IDs and equal sizes.
EDGE_CASE_ROWS = (
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(2, 60), "en", "web"),
    (2, generate_text(1, 60), None, "books"),
    (None, generate_text(3, 60), "de", "books"),
    (None, generate_text(4, 60), "de", None),
    (3, None, "fr", "web"),
    (4, "", "fr", None),
    (5, " \t\n\v\f\r ", "en", "Éditions"),
    (6, "Word", "en", "web"),
    (-7, "naïve\xa0café 子供 🧦 <|endoftext|> it's", "en", "web"),
    (2**62, generate_text(5, 40_000), "en", "books"),
    (None, None, None, None),
)


def make_documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a documents DataFrame, padding omitted trailing columns with nulls."""
    return create_local_dataframe(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit("theirs").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(text: str | None) -> list[int]:
    return load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids


def run_reference_sql(sql_file: str, docs: DataFrame) -> list[tuple]:
    """Run one of the package's SQL files on ``docs`` in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return sorted(
            connection.sql(
                (Path(llm.__file__).parent / sql_file).read_text()
            ).fetchall()
        )
