"""Tests for data quality checks using small datasets with known results."""

from __future__ import annotations

import pytest

from starloom.quality import constraints
from starloom.schema import FACT_SALES, TRANSACTIONS
from tests.builders import make_df


@pytest.mark.parametrize(
    ("copies", "finding"), [([], (6, 0, 0, True)), ([63, 63], (6, 1, 2, False))]
)
def test_counts_duplicate_sale_ids_exactly(spark, copies, finding):
    sale_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1, None, None, *copies]
    facts_df = make_df(spark, FACT_SALES, [(sale_id,) for sale_id in sale_ids])
    assert constraints.check_unique_keys(facts_df, FACT_SALES).first()[2:] == finding
