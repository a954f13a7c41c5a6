"""Tests for the scalar date, money and text column functions."""

from __future__ import annotations

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, money, text
from tests.builders import evaluate


@pytest.fixture
def assert_maps(spark):
    def assert_cases(expression, data_type: str, cases: dict) -> None:
        results = evaluate(spark, expression, data_type, cases)
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_prices_round_half_up_from_decimal_representation(assert_maps):
    rng = Random(1)
    midpoints = [float(f"{rng.randrange(-(10**10), 10**10)}5e-7") for _ in range(2000)]
    near_midpoints = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-1e9, 1e9)
    ]
    random_prices = [rng.uniform(-1, 1) * 10 ** rng.randint(-7, 4) for _ in range(2000)]
    cases = {
        price: Decimal(repr(price)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        for price in (
            0.0508475,
            9999.9999994,
            0.0,
            *midpoints,
            *near_midpoints,
            *random_prices,
        )
    }
    assert_maps(money.to_stored_price("value"), "double", cases)


def test_out_of_range_and_non_finite_prices_become_null(assert_maps):
    invalid_prices = (
        9999.9999995,
        9999.9999997,
        -10000.0,
        1e13,
        1e308,
        math.inf,
        math.nan,
        None,
    )
    assert_maps(money.to_stored_price("value"), "double", dict.fromkeys(invalid_prices))


def test_growth_rounds_half_away_from_zero(assert_maps):
    cases = {Decimal("200.01"): Decimal("0.01"), Decimal("199.99"): Decimal("-0.01")}
    assert_maps(money.growth_pct("value", F.lit(200)), "decimal(20,6)", cases)


def test_growth_is_null_for_zero_or_null_baseline(assert_maps):
    cases = {Decimal(0): None, None: None, Decimal(-5): -300}
    assert_maps(money.growth_pct(F.lit(10), "value"), "decimal(20,6)", cases)


def test_season_is_derived_from_month(assert_maps):
    seasons = (
        ["Invierno"] * 2
        + ["Primavera"] * 3
        + ["Verano"] * 3
        + ["Otoño"] * 3
        + ["Invierno"]
    )
    cases = {date(2019, month, 1): season for month, season in enumerate(seasons, 1)}
    assert_maps(dates.season("value"), "date", cases)


def test_date_key_and_week_start(assert_maps):
    sunday = date(2020, 1, 5)
    monday = date(2019, 12, 30)
    assert_maps(dates.date_key("value"), "date", {sunday: 20200105, None: None})
    assert_maps(dates.week_start("value"), "date", {sunday: monday, monday: monday})


def test_article_ids_are_zero_padded_without_truncation(assert_maps):
    cases = {
        "108775015": "0108775015",
        "12345678901": "12345678901",
        "": "0" * 10,
        None: None,
    }
    assert_maps(text.pad_article_id("value"), "string", cases)


def test_title_case_capitalizes_after_any_separator(assert_maps):
    cases = {
        "t-SHIRT": "T-Shirt",
        "belt/braces": "Belt/Braces",
        "5PACK": "5pack",
        "o'neil\tétui": "O'Neil\tÉtui",
        "İZMIR": "İzmir",
        "": "",
        None: None,
    }
    assert_maps(text.title_case("value"), "string", cases)


def test_normalize_label_trims_only_ascii_spaces(assert_maps):
    assert_maps(
        text.normalize_label("value"),
        "string",
        {" rosé ": "ROSÉ", "\xa0a\t": "\xa0A\t"},
    )


def test_extract_main_tone_returns_leading_ascii_letters(assert_maps):
    cases = {
        "Light Sand": "LIGHT",
        "Rosé": "ROS",
        "2-tone": None,
        " Black": None,
        "": None,
    }
    assert_maps(text.extract_main_tone("value"), "string", cases)


def test_remove_special_characters_preserves_ascii_whitespace(assert_maps):
    cases = {"Studio #2/é": "Studio 2", "Men & Co\t\xa0": "Men  Co\t", None: None}
    assert_maps(text.remove_special_characters("value"), "string", cases)
