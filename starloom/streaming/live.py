"""Dashboard metrics that are updated incrementally as transactions arrive.

Transactions can arrive months late, and a few are dated decades in the future. A watermark would
drop the former and be advanced too far by the latter, so none is used: aggregates are never
finalized, and every transaction updates them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_start, week_start
from starloom.functions.money import to_stored_price, sum_revenue
from starloom.functions.text import pad_article_id, normalize_label
from starloom.operators.frames import union_and_sum
from starloom.operators.joins import prefilter_by_batch_keys
from starloom.operators.series import top_n_per_group, with_year_to_date
from starloom.operators.totals import aggregate_sales
from starloom.scratch import materialize
from starloom.sources.store import Draft, TableStore
from starloom.streaming.runner import start_stream

YTD_REVENUE = "ytd_revenue"
COHORT_ACTIVITY = "cohort_activity"
MONTHLY_BUYERS = "monthly_buyers"
WEEKLY_TYPE_REVENUE = "weekly_type_revenue"

# Each batch adds a folder to the monthly buyer partitions it touches. Compact above this count.
FOLDERS_PER_MONTH = 32


def start_ytd_revenue(
    transactions: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `ytd_revenue` table: daily and year-to-date revenue per channel.

    The streaming state holds the daily totals, one row per day and channel.
    """
    daily_totals = (
        _filter_priced_lines(transactions)
        .filter(F.col("sales_channel_id").isNotNull())
        .groupBy("t_dat", "sales_channel_id")
        .agg(F.count("*").alias("n_lines"), sum_revenue("price").alias("revenue"))
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        ytd_totals = with_year_to_date(
            batch_df, F.year("t_dat"), "t_dat", ["sales_channel_id"]
        )
        draft.replace(YTD_REVENUE, ytd_totals)

    return start_stream(
        daily_totals, store, YTD_REVENUE, process_batch, every, output_mode="complete"
    )


def start_cohort_activity(
    transactions: DataFrame,
    customers: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `cohort_activity` table: monthly active customers, line counts and revenue.

    Customer counts are exact, which requires retaining every month's customers indefinitely. They
    are stored in an append-only table rather than in executor state, and each batch reads only
    the partitions for its own months.
    """
    cohorts = customers.select(
        F.col("customer_id_nk").alias("customer_id"),
        "customer_sk",
        F.col("generation_cohort").alias("cohort"),
    ).dropna(subset="cohort")

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        buyers = materialize(
            batch_df.groupBy(month_start("t_dat").alias("month"), "customer_id")
            .agg(F.count("*").alias("n_lines"), sum_revenue("price").alias("revenue"))
            .join(cohorts, "customer_id")
            .drop("customer_id"),
            "buyers",
        )
        new_buyers = _record_new_buyers(
            buyers.select("month", "cohort", "customer_sk"), draft
        )
        _add_to_totals(
            draft,
            COHORT_ACTIVITY,
            ["month", "cohort"],
            new_buyers.groupBy("month", "cohort").agg(
                F.count("*").alias("active_customers")
            ),
            buyers.drop("customer_sk"),
        )

    return start_stream(
        _filter_priced_lines(transactions), store, COHORT_ACTIVITY, process_batch, every
    )


def start_weekly_type_revenue(
    transactions: DataFrame,
    articles: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the revenue per week and product type that `get_weekly_top_product_types` ranks.

    Each batch is pre-aggregated by article before it is joined to a large catalogue, so a best
    seller cannot skew the join. A stream-static join ahead of a stateful aggregation could not
    guarantee this.
    """
    group_keys = ["week_start", "product_type"]
    product_types = articles.select(
        "article_id_nk", normalize_label("product_type_name").alias("product_type")
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        sales = batch_df.withColumns(
            {"week_start": week_start("t_dat"), "article_id_nk": pad_article_id()}
        )
        type_lookup = prefilter_by_batch_keys(product_types, sales, "article_id_nk")
        weekly_revenue = aggregate_sales(
            sales, {"article_id_nk": type_lookup}, group_keys
        ).drop("n_sales")
        _add_to_totals(draft, WEEKLY_TYPE_REVENUE, group_keys, weekly_revenue)

    return start_stream(
        _filter_priced_lines(transactions),
        store,
        WEEKLY_TYPE_REVENUE,
        process_batch,
        every,
    )


def get_weekly_top_product_types(store: TableStore, top: int = 3) -> DataFrame:
    """Return each week's top product types by revenue, as of the last completed batch."""
    return top_n_per_group(
        store.read(WEEKLY_TYPE_REVENUE), "revenue", by=["week_start"], top=top
    )


def _filter_priced_lines(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("price", to_stored_price("price")).dropna(
        subset=["t_dat", "price"]
    )


def _record_new_buyers(buyers: DataFrame, draft: Draft) -> DataFrame:
    """Append and return the buyers not yet recorded for their month."""

    def append_buyers(df: DataFrame) -> list[str]:
        return draft.append(
            MONTHLY_BUYERS, df.hint("rebalance", "month"), partition_by="month"
        )

    if MONTHLY_BUYERS in draft:
        if folders_to_compact := draft.scattered(
            MONTHLY_BUYERS, more_than=FOLDERS_PER_MONTH
        ):
            append_buyers(draft.read(MONTHLY_BUYERS, folders_to_compact))
            draft.forget(MONTHLY_BUYERS, folders_to_compact)
        months = [month for (month,) in buyers.select("month").distinct().collect()]
        existing_buyers = draft.read(
            MONTHLY_BUYERS, draft.partitions(MONTHLY_BUYERS, "month", months)
        )
        join_keys = ["month", "customer_sk"]
        buyers = buyers.join(
            prefilter_by_batch_keys(existing_buyers, buyers, *join_keys),
            join_keys,
            "left_anti",
        )
    return draft.read(MONTHLY_BUYERS, append_buyers(buyers))


def _add_to_totals(
    draft: Draft, name: str, group_keys: Sequence[str], *increments: DataFrame
) -> None:
    existing_totals = [draft.read(name)] if name in draft else []
    draft.replace(name, union_and_sum(group_keys, *existing_totals, *increments))
