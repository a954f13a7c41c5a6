"""Tests for building and storing dimension and fact tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from starloom.schema import CUSTOMER_UPDATES, FACT_SALES, STAR_TABLES, TRANSACTIONS
from starloom.warehouse import dimensions, history
from tests.builders import make_df, collect_sorted


def test_scd2_history_uses_only_latest_update_per_customer_per_day(spark):
    def make_update(
        update_id: int, day: int | None, hour: int, age: float | None, customer_id="ann"
    ):
        return (
            update_id,
            customer_id,
            age,
            None,
            None,
            None,
            day and datetime(2019, 1, day, hour),
        )

    change_log = [
        make_update(1, 1, 0, None),
        make_update(2, 3, 9, math.nan),
        make_update(3, 5, 23, 30.0),
    ] * 2
    change_log += [
        make_update(4, 5, 8, 99.0),
        make_update(5, 9, 0, 31.0),
        make_update(6, 9, 0, None),
    ]
    change_log += [
        make_update(7, None, 0, 1.0),
        make_update(8, 2, 0, 1.0, customer_id=None),
    ]
    updates_df = make_df(spark, CUSTOMER_UPDATES, change_log)
    assert [
        row[1:6] for row in collect_sorted(history.build_scd2_history(updates_df))
    ] == [
        (1, date(2019, 1, 2), date(2019, 1, 5), 1, None),
        (2, date(2019, 1, 6), date(2019, 1, 9), 3, 30),
        (3, date(2019, 1, 10), None, 6, None),
    ]
    rejected_rows = collect_sorted(
        history.find_rejected_updates(updates_df), "update_id", "reason"
    )
    assert rejected_rows == [(7, "no_time"), (8, "no_customer")]
