"""SCD Type 2 customer dimension, preserving the history that an upsert would overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label, nan_to_null
from starloom.schema import CUSTOMERS

CUSTOMER_HISTORY = "dim_customer_history"
REJECTED_UPDATES = "unplaced_customer_updates"


def build_scd2_history(updates: DataFrame) -> DataFrame:
    """Build one row per customer `version`, valid from `valid_from` through `valid_to`.

    An update takes effect the next day, and only the latest update per day is kept. It starts a
    new version only if an attribute changed. The current version has a null `valid_to`. Updates
    are deduplicated per day before sorting, so the number of days bounds each window partition.
    """
    record = F.struct("update_id", F.struct(*CUSTOMERS.attributes).alias("state"))
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.col("record.state")
    return (
        updates.dropna(subset=["customer_id", "changed_at"])
        .withColumn("age", nan_to_null("age"))
        .groupBy(
            "customer_id",
            F.date_add(F.col("changed_at").cast("date"), 1).alias("valid_from"),
        )
        .agg(F.max_by(record, F.struct("changed_at", "update_id")).alias("record"))
        .withColumn("opens", ~state.eqNullSafe(F.lag(state).over(customer_window)))
        .filter("opens")
        .select(
            F.col("customer_id").alias("customer_id_nk"),
            F.row_number().over(customer_window).alias("version"),
            "valid_from",
            F.date_sub(F.lead("valid_from").over(customer_window), 1).alias("valid_to"),
            "record.update_id",
            "record.state.*",
        )
    )


def find_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a null customer id or timestamp, each with its rejection `reason`."""
    reason = first_matching_label(
        {
            "no_customer": F.col("customer_id").isNull(),
            "no_time": F.col("changed_at").isNull(),
        }
    )
    return updates.withColumn("reason", reason).dropna(subset="reason")
