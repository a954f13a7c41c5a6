"""Top-N article recommendations per customer.

Uses a mixture model: a customer picks a product range in proportion to their own purchases,
smoothed with the global distribution, then an article in proportion to its recent popularity
within that range.

The ranking within a range is therefore the same for all customers. If a customer has bought h
articles in a ranking, their top n unpurchased articles are among its first n + h entries. This
gives the exact top N in time linear in the number of purchases, without a cross join of customers
and articles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import safe_divide
from starloom.functions.text import normalize_label
from starloom.operators.frames import repartition_by_keys
from starloom.operators.joins import fits_broadcast, join_lookup_tables
from starloom.operators.ranking import with_row_numbers
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.star import Star

PLACES_PER_PAGE = 1024

# Range names are uppercase, so these sentinel values cannot collide with them.
_ALL_ARTICLES = "all articles"
_NO_RANGE = "no range"
_WEIGHT_SCALE = 1_000_000


def recommend_articles(
    star: Star, as_of: date, count: int = 10, half_life_days: float = 60
) -> DataFrame:
    """Return each customer's top `count` articles, excluding those they bought before `as_of`.

    `score` is the predicted probability that the article is the customer's next purchase.
    """
    purchases = _get_purchased_articles(star, as_of)
    rankings, depths = run_concurrently(
        star.spark,
        lambda: materialize(
            _build_popularity_rankings(purchases, as_of, half_life_days), "charts"
        ),
        lambda: materialize(_compute_search_depths(purchases, count), "depths"),
    )
    if fits_broadcast(rankings):
        candidates = _generate_candidates(depths, rankings)
    else:
        # Nearly all searches need only a ranking's first page, which doesn't grow with the catalogue.
        top_ranked = materialize(
            rankings.filter(F.col("slot.place") <= PLACES_PER_PAGE), "tops"
        )
        is_deep = F.col("depth") > PLACES_PER_PAGE
        candidates = _generate_candidates(depths.filter(~is_deep), top_ranked).union(
            _generate_candidates(depths.filter(is_deep), rankings)
        )
    position = F.row_number().over(
        Window.partitionBy("customer_sk").orderBy(F.desc("score"), "article_sk")
    )
    # One aggregation deduplicates candidates by highest score and flags purchased articles.
    return (
        candidates.unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_sk", "article_sk")
        .agg(F.max("score").alias("score"), F.max("last_day").alias("bought_on"))
        .filter(F.col("bought_on").isNull())
        .select("customer_sk", position.alias("position"), "article_sk", "score")
        .filter(F.col("position") <= count)
    )


def _get_purchased_articles(star: Star, as_of: date) -> DataFrame:
    """Return the range and last purchase date per customer and article bought before `as_of`."""
    article_ranges = star.articles.select(
        "article_sk",
        F.coalesce(normalize_label("index_name"), F.lit(_NO_RANGE)).alias("range"),
    )
    history = star.dated_facts("full_date").filter(F.col("full_date") < as_of)
    return materialize(
        join_lookup_tables(
            history,
            {
                "customer_sk": star.customers.select("customer_sk"),
                "article_sk": article_ranges,
            },
        )
        .groupBy("customer_sk", "article_sk", "range")
        .agg(F.max("full_date").alias("last_day")),
        "owned",
    )


def _build_popularity_rankings(
    purchases: DataFrame, as_of: date, half_life_days: float
) -> DataFrame:
    """Return each article's ranking key (`slot`) and popularity `share`, per range and globally."""
    decay = F.pow(0.5, F.datediff(F.lit(as_of), "last_day") / half_life_days)
    # Integer sums are order-independent, which keeps ties and ranks deterministic.
    weight = F.floor(decay * _WEIGHT_SCALE) + 1
    popularity = materialize(
        purchases.groupBy("article_sk", "range").agg(F.sum(weight).alias("popularity")),
        "popularity",
    )
    entries = _explode_ranking_scopes(popularity)
    totals = entries.groupBy("chart").agg(F.sum("popularity").alias("chart_total"))
    entries = join_lookup_tables(entries, {"chart": totals}, row_id="article_sk")
    return with_row_numbers(
        entries, "popularity", row_id="article_sk", by=["chart"]
    ).select(
        _ranking_key("place").alias("slot"),
        "article_sk",
        safe_divide("popularity", "chart_total").alias("share"),
        safe_divide(
            "popularity", popularity.select(F.sum("popularity")).scalar()
        ).alias("common_share"),
    )


def _compute_search_depths(purchases: DataFrame, count: int) -> DataFrame:
    """Return the maximum rank to search (`depth`) and mixture weights per customer and ranking."""
    total_purchased = F.max("n_owned").over(Window.partitionBy("customer_sk"))
    purchased_in_range = F.when(
        F.col("chart") != _ALL_ARTICLES, F.col("n_owned")
    ).otherwise(0)
    return (
        _explode_ranking_scopes(
            purchases.groupBy("customer_sk", "range").count().repartition("customer_sk")
        )
        .groupBy("customer_sk", "chart")
        .agg(F.sum("count").alias("n_owned"))
        .withColumn("depth", F.col("n_owned") + count)
        .withColumn("common_weight", 1 / (total_purchased + 1))
        .withColumn("own_weight", purchased_in_range * F.col("common_weight"))
    )


def _generate_candidates(depths: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the articles within each search depth, pruning those that cannot reach the top N.

    Enough unpurchased articles score at least as high as the last rank of any search, so lower
    scores can be dropped. Deep searches, such as for a shared point-of-sale account, are split
    into pages and distributed across tasks.
    """
    score_threshold = F.max("score").over(Window.partitionBy("customer_sk"))
    page_starts = F.sequence(F.lit(1), "depth", F.lit(PLACES_PER_PAGE))
    page_end = F.least(F.col("first") + PLACES_PER_PAGE - 1, "depth")
    ranks = (
        _score_candidates(depths, "depth", rankings)
        .select(*depths.columns, F.coalesce(score_threshold, F.lit(0)).alias("proven"))
        .withColumn("first", F.explode(page_starts))
        .transform(repartition_by_keys, "customer_sk", "first")
        .withColumn("place", F.explode(F.sequence("first", page_end)))
    )
    candidates = _score_candidates(ranks, "place", rankings).filter(
        F.col("score") >= F.col("proven")
    )
    return candidates.select("customer_sk", "article_sk", "score")


def _score_candidates(
    searches: DataFrame, rank_col: str, rankings: DataFrame
) -> DataFrame:
    """Add the article at each row's rank and its `score`; both are null for out-of-bounds ranks."""
    score = F.col("own_weight") * F.col("share") + F.col("common_weight") * F.col(
        "common_share"
    )
    joined = join_lookup_tables(
        searches.withColumn("slot", _ranking_key(rank_col)),
        {"slot": rankings},
        how="left",
    )
    return joined.withColumn("score", score)


def _explode_ranking_scopes(articles: DataFrame) -> DataFrame:
    return articles.withColumn(
        "chart", F.explode(F.array("range", F.lit(_ALL_ARTICLES)))
    )


def _ranking_key(rank_col: str) -> Column:
    return F.struct("chart", F.col(rank_col).alias("place"))
