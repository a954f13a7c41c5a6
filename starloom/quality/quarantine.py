"""Split raw transaction lines into loadable and rejected tables before loading the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.money import to_stored_price
from starloom.functions.text import pad_article_id
from starloom.operators.joins import join_lookup_tables
from starloom.sources.extract import Extract
from starloom.sources.store import Snapshot, TableStore
from starloom.warehouse.masters import validate_articles, validate_customers

LOADABLE = "loadable"
LOADABLE_LINES = "loadable_lines"
REJECTED_LINES = "rejected_lines"


def with_outcome(extract: Extract) -> DataFrame:
    """Add an `outcome` to each raw transaction line: its first rejection reason, or 'loadable'."""
    is_valid = F.col("problem").isNull()
    customers = validate_customers(extract.customers).select(
        "customer_id", is_valid.alias("sound_customer")
    )
    articles = validate_articles(extract.articles).select(
        F.col("article_id").alias("padded_id"), is_valid.alias("sound_article")
    )
    outcome = first_matching_label(
        {
            "no_date": F.col("t_dat").isNull(),
            "unknown_customer": F.col("sound_customer").isNull(),
            "conflicting_customer": ~F.col("sound_customer"),
            "unknown_article": F.col("sound_article").isNull(),
            "conflicting_article": ~F.col("sound_article"),
            "no_channel": F.col("sales_channel_id").isNull(),
            "bad_price": to_stored_price("price").isNull(),
        },
        otherwise=LOADABLE,
    )
    transactions = extract.transactions.withColumn("padded_id", pad_article_id())
    joined = join_lookup_tables(
        transactions, {"customer_id": customers, "padded_id": articles}, how="left"
    )
    return joined.select(*extract.transactions.columns, outcome.alias("outcome"))


def quarantine(extract: Extract, store: TableStore) -> Snapshot:
    """Write loadable and rejected lines to separate tables. Rejected lines include `outcome`."""
    columns = extract.transactions.columns
    draft = store.draft()
    draft.distribute(
        with_outcome(extract),
        F.when(F.col("outcome") == LOADABLE, LOADABLE_LINES).otherwise(REJECTED_LINES),
        {LOADABLE_LINES: columns, REJECTED_LINES: [*columns, "outcome"]},
    )
    return draft.publish()


def count_outcomes_by_date(snapshot: Snapshot) -> DataFrame:
    """Count transaction lines by date and outcome across both tables written by `quarantine`."""
    loadable = snapshot.read(LOADABLE_LINES).withColumn("outcome", F.lit(LOADABLE))
    transactions = loadable.unionByName(snapshot.read(REJECTED_LINES))
    return transactions.groupBy("t_dat", "outcome").agg(F.count("*").alias("n_lines"))
