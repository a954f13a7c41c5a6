"""Club membership history, reconstructed from the customer change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import to_stored_price, sum_revenue


def revenue_by_status_at_sale(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate monthly line items, customers and revenue by start-of-day club status.

    This is an as-of join. Sales and changes are each aggregated to one row per customer and day,
    then unioned, and the latest status record is forward-filled. A sale never matches multiple
    changes, and each window partition's size is bounded by the number of days.
    """
    sales = (
        transactions.withColumn("price", to_stored_price("price"))
        .dropna(subset=["t_dat", "customer_id", "price"])
        .groupBy("customer_id", F.col("t_dat").alias("day"))
        .agg(F.count("*").alias("n_lines"), sum_revenue("price").alias("revenue"))
    )
    # Changes take effect the next day. Keep only the latest change per customer and day.
    latest_record = F.max_by(
        F.struct("club_member_status"), F.struct("changed_at", "update_id")
    )
    changes = (
        updates.dropna(subset=["customer_id", "changed_at"])
        .groupBy(
            "customer_id", F.date_add(F.col("changed_at").cast("date"), 1).alias("day")
        )
        .agg(latest_record.alias("record"))
    )
    is_sale = F.col("n_lines").isNotNull()
    customer_window = Window.partitionBy("customer_id").orderBy("day", is_sale)
    return (
        sales.unionByName(changes, allowMissingColumns=True)
        .withColumn("record", F.last("record", ignorenulls=True).over(customer_window))
        .filter(is_sale)
        .groupBy(
            month_start("day").alias("month"),
            F.col("record").isNotNull().alias("has_record"),
            F.col("record.club_member_status").alias("club_member_status"),
        )
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("customer_id").alias("n_customers"),
            sum_revenue("revenue").alias("revenue"),
        )
    )
