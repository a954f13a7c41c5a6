"""Tests for product reports on synthetic catalogues."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from starloom.products import baskets, colours, rankings
from starloom.schema import DIM_ARTICLE
from tests.builders import make_df, collect_sorted, make_star


def test_single_large_order_avoids_pair_explosion(spark):
    large_order = [("2019-01-01", 1, article, 1) for article in range(50_000)]
    small_order = [("2019-01-02", 2, article, 1) for article in (7, 7, 9)]
    pairs_df = baskets.bought_together(make_star(spark, large_order + small_order))
    assert collect_sorted(pairs_df) == [(7, 9, 2, 2, 2, 1.0)]


def test_identical_large_orders_form_one_family_without_pair_explosion(spark):
    sales = [
        ("2019-01-01", customer, article, 1)
        for customer in (1, 2)
        for article in range(50_000)
    ]
    families_df = baskets.outfit_families(make_star(spark, sales))
    assert collect_sorted(families_df.groupBy("family_id", "family_size").count()) == [
        (0, 50_000, 50_000)
    ]


def test_families_match_brute_force(shuffling_spark):
    rng = random.Random(0)
    orders_by_article = defaultdict(set)
    for order in range(250):
        first_article = rng.randrange(100)
        for article in rng.sample(
            range(first_article, first_article + 5), rng.randint(1, 4)
        ):
            for copy_index in range(1 + article % 3):
                orders_by_article[article + 1000 * copy_index].add(order)
    family_by_article = {article: {article} for article in orders_by_article}
    for a, b in combinations(orders_by_article, 2):
        pair_count = len(orders_by_article[a] & orders_by_article[b])
        if pair_count >= 2 and 2 * pair_count >= max(
            len(orders_by_article[a]), len(orders_by_article[b])
        ):
            family_by_article |= dict.fromkeys(
                merged := family_by_article[a] | family_by_article[b], merged
            )

    sales = [
        ("2019-01-01", order, key, 1)
        for key, orders in orders_by_article.items()
        for order in orders
    ]
    families_df = baskets.outfit_families(
        make_star(shuffling_spark, sales), min_share=Decimal("0.5")
    )
    assert collect_sorted(families_df) == sorted(
        (key, min(members), len(members)) for key, members in family_by_article.items()
    )


def test_abc_classes_change_exactly_at_cumulative_share_thresholds(spark):
    articles = [(key, str(key)) for key in range(5)]
    sales = [
        ("2019-01-01", 1, key, price) for key, price in enumerate([0.8, 0.15, 0.05, -1])
    ]
    classes_df = rankings.assign_abc_classes(make_star(spark, sales, articles=articles))
    assert [row[2:] for row in collect_sorted(classes_df)] == [
        (0, "A"),
        (0.8, "B"),
        (0.95, "C"),
        (None, "C"),
        (None, "C"),
    ]


def test_maps_colour_names_to_families(spark):
    # The misspelt names are synthetic test data.
    expected = {
        "Dark Teal": ("Turquoise", "Dark", "exact"),
        "\xa0éCRU ": ("Beige", None, "exact"),
        "Blue-grey": ("Grey", None, "exact"),
        "2-tone Grey": ("Grey", None, "exact"),
        "Lght Mint": ("Green", "Light", "exact"),
        "Blck": ("Black", None, "corrected"),
        **dict.fromkeys(
            ["Vlack", "lack", "Balck", "Blacck"], ("Black", None, "corrected")
        ),
        "Bule": ("Blue", None, "corrected"),
        "Drak Whtie": ("White", "Dark", "corrected"),
        **dict.fromkeys(
            ["Sale", "Mink", "Block Stripe", "Lackb"], ("Unknown", None, "none")
        ),
        "Black/White": ("Multicolour", None, "exact"),
        "Navy & Cobalt": ("Blue", None, "exact"),
        "Transparent": ("Unknown", None, "none"),
        "": ("Unknown", None, "none"),
        None: ("Unknown", None, "none"),
    }
    articles = [
        (key, str(key), None, None, name) for key, name in enumerate([*expected] * 2)
    ]
    results = colours.assign_colour_families(
        make_df(spark, DIM_ARTICLE, articles)
    ).collect()
    assert len(results) == len(articles)
    assert {row.colour: row[3:] for row in results} == expected


def test_frequent_catalogue_word_is_not_corrected_as_typo(spark):
    colour_names = ["Denis"] * 10 + ["Denim"] * 10 + ["Blck"] * 10 + ["Black"] * 40
    articles = [
        (key, str(key), None, None, name) for key, name in enumerate(colour_names)
    ]
    families_df = colours.assign_colour_families(make_df(spark, DIM_ARTICLE, articles))
    assert set(
        collect_sorted(
            families_df.filter("match <> 'exact'"), "colour", "colour_family"
        )
    ) == {
        ("Denis", "Unknown"),
        ("Blck", "Black"),
    }


def test_revenue_by_family_aggregates_spelling_variants(spark):
    colour_names = ["Black", "blck", "Pale Rose", None]
    articles = [
        (key, str(key), None, None, name) for key, name in enumerate(colour_names)
    ]
    sales = [("2019-01-01", 1, key, 1) for key in (0, 0, 1, 2, 3, 404)]
    assert collect_sorted(
        colours.revenue_by_family(make_star(spark, sales, articles=articles))
    ) == [
        ("Black", None, 2, 3, 3),
        ("Pink", "Light", 1, 1, 1),
        ("Unknown", None, 1, 1, 1),
    ]
