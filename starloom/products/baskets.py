"""Market basket analysis of articles and product types that are bought together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import safe_divide
from starloom.operators.components import connected_components
from starloom.operators.cooccurrence import find_equivalent_items, find_frequent_pairs
from starloom.operators.frames import get_shuffle_partitions
from starloom.operators.joins import join_lookup_tables
from starloom.schema import ONLINE_CHANNEL
from starloom.scratch import materialize
from starloom.star import Star


def bought_together(star: Star) -> DataFrame:
    """Return article pairs that co-occur in at least two online orders, with their lift."""
    lift = safe_divide("n_both", "n_a") * safe_divide("n_groups", "n_b")
    return find_frequent_pairs(_online_order_lines(star)).select(
        F.col("item_a").alias("article_a"),
        F.col("item_b").alias("article_b"),
        F.col("n_both").alias("orders_both"),
        F.col("n_a").alias("orders_a"),
        F.col("n_b").alias("orders_b"),
        lift.alias("lift"),
    )


def outfit_families(star: Star, min_share: Decimal = Decimal("0.05")) -> DataFrame:
    """Assign each article ordered online to a family, identified by its lowest article key.

    A family is a connected component of the co-purchase graph. Two articles are linked if they
    share at least two orders and at least `min_share` of each article's orders. Articles with
    identical order sets have the same edges, so only one representative is used to build pairs.
    """
    order_lines = _online_order_lines(star)
    equivalent_items = find_equivalent_items(order_lines)
    representatives = equivalent_items.filter(F.col("item") == F.col("leader")).select(
        "item"
    )
    representative_lines = join_lookup_tables(
        order_lines, {"item": representatives}, row_id="group"
    )
    pairs = find_frequent_pairs(
        materialize(representative_lines, "order-lines"), min_share=min_share
    )
    edges = pairs.select("item_a", "item_b").union(equivalent_items).toDF("a", "b")
    components = materialize(connected_components(edges), "components")
    families = components.groupBy("component").agg(
        F.min("node").alias("id"), F.count("*").alias("size")
    )
    members = join_lookup_tables(components, {"component": families}).withColumnRenamed(
        "node", "item"
    )
    return (
        order_lines.select("item")
        .distinct()
        .join(members, "item", "left")
        .select(
            F.col("item").alias("article_sk"),
            F.coalesce("id", "item").alias("family_id"),
            F.coalesce("size", F.lit(1)).alias("family_size"),
        )
    )


def frequent_type_sets(
    star: Star, min_support: Decimal = Decimal("0.005")
) -> DataFrame:
    """Return frequent itemsets of product types, of any size, that meet `min_support`.

    A basket is the set of types one customer bought on one day, so its size is bounded by the
    number of product types. Mining uses parallel FP-growth, which avoids enumerating subsets.
    """
    purchases = star.facts.dropna(subset=["customer_sk", "date_sk"])
    baskets = materialize(
        join_lookup_tables(
            purchases, {"article_sk": star.labels("product_type_name", "product_type")}
        )
        .groupBy("customer_sk", "date_sk")
        .agg(F.collect_set("product_type").alias("items"))
        .select("items"),
        "baskets",
    )
    n_baskets = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum basket count so floating-point error cannot shift the cutoff.
    threshold = (math.ceil(n_baskets * min_support) - 0.5) / n_baskets
    fp_growth = FPGrowth(
        minSupport=threshold, numPartitions=get_shuffle_partitions(baskets)
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.sort_array("items"), " | ").alias("product_types"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n_baskets"),
        (F.col("freq") / n_baskets).alias("support"),
    )


def _online_order_lines(star: Star) -> DataFrame:
    """Return the distinct articles (`item`) per online order (`group`): one customer on one day."""
    order_id = F.concat_ws("/", "customer_sk", "date_sk")
    return materialize(
        star.facts.join(star.channel_ids(), "channel_sk")
        .filter(F.col("sales_channel_id") == ONLINE_CHANNEL)
        .dropna(subset=["customer_sk", "date_sk", "article_sk"])
        .select(order_id.alias("group"), F.col("article_sk").alias("item"))
        .distinct(),
        "order-lines",
    )
