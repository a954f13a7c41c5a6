"""A small edge-case dataset. All of it, including the malformed text, is synthetic.

It covers skew (one customer and one article each have a third of the sales), negative keys, keys
beyond 32 bits, missing months, ties from low-cardinality prices, and nulls in every nullable column.
"""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from starloom import schema
from tests.builders import date_key, make_date_row

AGES = (
    0.0,
    24.0,
    24.5,
    25.0,
    40.0,
    40.5,
    41.5,
    59.0,
    59.5,
    140.0,
    1e12,
    math.nan,
    None,
    None,
)
COHORTS = (
    "Gen Z",
    "Gen Z",
    "Millennial",
    "Millennial",
    "Gen X",
    "Boomer",
    "gen z",
    "",
    None,
)
STATUSES = ("ACTIVE", "active", "LEFT CLUB", "", "None", "x" * 51, None)
TYPES = ("t-SHIRT", " T-shirt ", "belt/braces", "5PACK", "Vest\t", "étui", "", None)
GROUPS = ("Upper body", " UPPER BODY", "upper body ", " Shoes", "", None)
COLOURS = (
    "Dark Teal",
    "dark plum",
    "Rosé",
    "Écru",
    "2-tone Grey",
    " Black",
    "Blck",
    "",
    None,
)
DEPARTMENTS = ("Studio #2/é", 'Men & "Co", Ltd', "子供\t🧦", "d" * 101, "", None)
RANGES = ("Ladies", "ladies ", "Men", "Sport", "", None)
STORED_PRICES = (
    "0.01",
    "0.01",
    "0.02",
    "0.05",
    "0.050848",
    "0",
    "-0.01",
    "9999.999999",
)
RAW_PRICES = (
    0.01,
    0.02,
    0.0508475,
    -0.0508475,
    0.0,
    5e-7,
    9999.9999994,
    0.0169322033898305,
)
INVALID_PRICES = (9999.9999995, 10000.0, -1e300, math.inf, math.nan, None)

LANDING_FILES = {
    ("week 1", "Shop_Transactions.csv"): [
        "price,t_dat,note,article_id,customer_id,sales_channel_id,price",
        '0.0508475,2019-05-01,"a, b",1,ann,2,9',
        '0.0508475,2019-05-01,"a, b",1,ann,2,9',
        "",
        "price,t_dat,note,article_id,customer_id,sales_channel_id,price",
        '1e-2,2019-05-02,,"0000000002",bo,1,9',
        "NA,2019-05-02,,2,bo,1,9",
        "0.5,2019-02-30,,2,bo,1,9",
        "0.5,2019-5-2,,2,bo,1,9",
        "free,2019-05-02,,2,bo,1,9",
        "0.5,2019-05-02,,2,bo,1.0,9",
        '0.5,2019-05-02,"open,2,bo,1,9',
        "0.5,2019-05-02,,2,bo",
        "0.5,2019-05-03,,2,cy,1,9",
    ],
    ("week 1", "transactions.csv.bak"): ["t_dat", "2019-05-01"],
    ("week 1", "sample_submission_customers.csv"): ["customer_id,prediction", "ann,1"],
    ("week 1", "customers.csv"): [
        'customer_id,"age",club_member_status,fashion_news_frequency,postal_code',
        "ann,20,ACTIVE,NONE,",
        'bo,NaN,"None", Monthly ,007',
        "cy,30,ACTIVE,,",
        "di,thirty,ACTIVE,,",
    ],
    ("week 1", "articles.csv"): [
        ",".join(schema.ARTICLES.columns),
        '1,Dress,Full body,Rosé,"Men & ""Co"", Ltd",Ladies',
        f'2,Sock,Feet,#N/A,"{"子供🧦," * 2000}",Baby',
        '3,Hat,Head,Black,5" brim,Men',
    ],
    ("week+2", "customers.csv"): [
        ",".join(reversed(schema.CUSTOMERS.columns)),
        ",NONE,ACTIVE,20.0,ann",
        ",,LEFT CLUB,30,cy",
    ],
    ("week+2", "customers_and_articles.csv"): [
        "customer_id,Age,article_id,,Age",
        "ann,20,1,,20",
    ],
    ("week+2", "articles.CSV"): [",".join(schema.ARTICLES.columns), "1,Coat,,,,"],
    ("week+2", "articles.parquet"): ["not text"],
    ("week+2", "transactions_blank.csv"): ["", "2019-05-01,ann,1,0.5,2"],
    ("week+2", "transactions_quoted.csv"): ['"t_dat,customer_id', "2019-05-01,ann"],
    ("week+2", "transactions_voided.csv"): [",".join(schema.TRANSACTIONS.columns)],
    ("week 3", "notes.txt"): ["nothing this week"],
}


def build_edge_case_tables() -> dict[schema.Table, list[tuple]]:
    rng = Random(7)
    return {
        **_build_star_tables(rng),
        **_build_raw_tables(rng),
        schema.LANDING_LINES: _build_landing_lines(),
    }


def _build_star_tables(rng: Random) -> dict[schema.Table, list[tuple]]:
    choice = rng.choice
    days = [
        day
        for day in _sample_days(rng, date(2017, 11, 1), 480)
        if day.month not in (3, 7)
    ]
    seasons = ("Verano", "Otoño", "Invierno", None)
    customers = [
        (
            key,
            f"customer {i}",
            choice((20, 33, 64, None)),
            choice(COHORTS),
            *_random_customer_attributes(rng),
        )
        for i, key in enumerate([2**40, -3, *range(1, 60, 2)])
    ]
    articles = [
        (key, f"{i:010d}", *_random_article_attributes(rng))
        for i, key in enumerate([2**33, 0, *range(2, 80, 3)])
    ]
    facts = [
        (
            2**35 + 3 * i,
            _maybe_inject_outlier(rng, date_key(choice(days)), None, 20180701),
            _maybe_inject_outlier(rng, _skewed_choice(rng, customers)[0], None, 2**41),
            _maybe_inject_outlier(rng, _skewed_choice(rng, articles)[0], None, 2**34),
            _maybe_inject_outlier(rng, choice((2**32, 2**32, 7, 9)), None, 2**36),
            Decimal(choice(STORED_PRICES)),
        )
        for i in range(1500)
    ]
    return {
        schema.DIM_DATE: [make_date_row(day, choice(seasons)) for day in days],
        schema.DIM_CHANNEL: [(7, 1), (2**32, 2), (9, 4)],
        schema.DIM_CUSTOMER: customers,
        schema.DIM_ARTICLE: articles,
        schema.FACT_SALES: facts,
    }


def _build_raw_tables(rng: Random) -> dict[schema.Table, list[tuple]]:
    choice = rng.choice
    days = _sample_days(rng, date(2018, 11, 20), 460)
    customer_ids = [f"customer {i}" for i in range(90)]
    article_ids = [choice((f"{i}", f"{i:010d}")) for i in range(40)] + ["1" * 21, ""]

    def random_timestamp(day: date | None) -> datetime | None:
        delay = timedelta(
            days=choice((-1, 0, 1, 1, 2, 70)), hours=choice((0, 0, 23.99))
        )
        return _maybe_inject_outlier(
            rng, datetime.combine(day or days[0], time()) + delay, None
        )

    def random_transaction() -> tuple:
        day = _maybe_inject_outlier(
            rng, choice(days), None, date(1970, 1, 1), date(2091, 12, 31)
        )
        return (
            day,
            _maybe_inject_outlier(
                rng,
                _skewed_choice(rng, customer_ids),
                None,
                "CUSTOMER 1",
                "customer 1 ",
                "ñ",
            ),
            _maybe_inject_outlier(
                rng, _skewed_choice(rng, article_ids), None, " 1", "999"
            ),
            _maybe_inject_outlier(rng, choice(RAW_PRICES), *INVALID_PRICES),
            _maybe_inject_outlier(rng, choice((1, 2)), None, 3),
            random_timestamp(day),
        )

    def random_customer(customer_id: str | None) -> tuple:
        return customer_id, choice(AGES), *_random_customer_attributes(rng)

    transactions = [random_transaction() for _ in range(1200)]
    customers = [
        random_customer(key)
        for key in (*customer_ids[:85], *customer_ids[5:8], "idle", None)
    ]
    articles = [
        (key, *_random_article_attributes(rng))
        for key in (*article_ids, "5", "0000000006", None)
    ]
    updates = [
        (
            update_id,
            *random_customer(_skewed_choice(rng, [*customer_ids[:50], None])),
            random_timestamp(choice(days[:20])),
        )
        for update_id in rng.sample(range(1000), 150)
    ]
    return {
        schema.RAW_TRANSACTIONS: transactions + transactions[:100],
        schema.RAW_CUSTOMERS: customers + customers[10:20],
        schema.RAW_ARTICLES: articles + articles[10:15],
        schema.CUSTOMER_UPDATES: updates + updates[:20],
    }


def _build_landing_lines() -> list[tuple]:
    return [
        (*source_file, line_no, line)
        for source_file, lines in LANDING_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _sample_days(rng: Random, start_date: date, span_days: int) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in rng.sample(range(span_days), 110)
    ]


def _random_customer_attributes(rng: Random) -> list[str | None]:
    return rng.choices(STATUSES, k=len(schema.CUSTOMER_TEXT_COLUMNS))


def _random_article_attributes(rng: Random) -> list[str | None]:
    return [
        rng.choice(labels) for labels in (TYPES, GROUPS, COLOURS, DEPARTMENTS, RANGES)
    ]


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_inject_outlier(rng: Random, value, *outliers):
    return rng.choice(outliers) if rng.random() < 0.06 else value
