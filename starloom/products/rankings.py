"""Rankings of single articles. The catalogue may be huge, so no task ever sorts all of it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.money import coalesce_to_zero, safe_divide, sum_revenue
from starloom.operators.joins import join_lookup_tables
from starloom.operators.ranking import dense_ranks, running_totals
from starloom.operators.series import top_n_per_group
from starloom.operators.totals import aggregate_sales
from starloom.schema import REVENUE
from starloom.scratch import materialize
from starloom.star import Star


def monthly_best_sellers(star: Star, top: int = 10) -> DataFrame:
    """Each month's leading articles per channel, with their rank, however low, a month before."""
    chart = ["month", "sales_channel_id"]
    sales = star.monthly_facts().join(star.channel_ids(), "channel_sk")
    ids = {"article_sk": star.articles.select("article_sk", "article_id_nk")}
    monthly = materialize(
        aggregate_sales(sales, ids, [*chart, "article_id_nk"]), "monthly-sales"
    )
    # Stored, the leaders have a known size, so they are joined without shuffling all articles.
    leaders = materialize(
        top_n_per_group(monthly, "revenue", by=chart, top=top), "leaders"
    )
    month_before = monthly.select(
        F.add_months("month", 1).alias("month"),
        "sales_channel_id",
        "article_id_nk",
        F.col("revenue").alias("prev_revenue"),
    )
    entry = [*chart, "article_id_nk"]
    ranks_before = (
        month_before.join(leaders, entry, "left_semi")
        .join(
            dense_ranks(month_before, "prev_revenue", by=chart),
            [*chart, "prev_revenue"],
        )
        .select(*entry, F.col("rank").alias("prev_rank"))
    )
    return leaders.join(ranks_before, entry, "left")


def assign_abc_classes(
    star: Star, a_below: Decimal = Decimal("0.8"), b_below: Decimal = Decimal("0.95")
) -> DataFrame:
    """Class every article by the share of all positive revenue that better articles bring."""
    sales = star.facts.groupBy("article_sk").agg(sum_revenue("price").alias("revenue"))
    articles = materialize(
        star.articles.join(sales, "article_sk", "left").select(
            "article_id_nk", coalesce_to_zero("revenue").alias("revenue")
        ),
        "article-revenue",
    )
    above = F.col("weight_before").cast(REVENUE)
    everything = F.col("weight_total").cast(REVENUE)
    abc_class = first_matching_label(
        {"A": above < everything * a_below, "B": above < everything * b_below}
    )
    earning = articles.filter(F.col("revenue") > 0)
    classes = running_totals(
        earning, "revenue", sum_revenue("revenue"), descending=True
    ).select(
        "revenue",
        safe_divide(above, everything).alias("share_above"),
        abc_class.alias("abc_class"),
    )
    return join_lookup_tables(
        articles, {"revenue": materialize(classes, "classes")}, how="left"
    ).select(
        "article_id_nk",
        "revenue",
        "share_above",
        F.coalesce("abc_class", F.lit("C")).alias("abc_class"),
    )
