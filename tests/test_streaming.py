"""Tests for streaming queries across multiple micro-batches, restarts and batch retries."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starloom.schema import (
    CUSTOMER_UPDATES,
    DIM_CUSTOMER,
    RAW_TRANSACTIONS,
    TRANSACTIONS,
)
from starloom.sources.store import TableStore
from starloom.streaming import live, loads
from starloom.streaming.runner import read_stream, start_stream
from tests.builders import make_df, make_transaction, collect_sorted, write_parquet


def test_late_transaction_updates_ytd_revenue_in_next_version(spark, store, tmp_path):
    for index, day in enumerate(["2091-01-01", "2019-03-01", "2019-01-01"]):
        write_parquet(
            tmp_path / "inbox" / f"{index}.parquet",
            TRANSACTIONS,
            [make_transaction(day)],
        )
        stream_df = read_stream(spark, str(tmp_path / "inbox"), TRANSACTIONS)
        live.start_ytd_revenue(stream_df, store).awaitTermination()
    snapshot_dfs = [
        store.snapshot(version).read(live.YTD_REVENUE) for version in (2, 3)
    ]
    assert [[row[-1] for row in collect_sorted(df)] for df in snapshot_dfs] == [
        [1, 1],
        [1, 2, 1],
    ]


def test_customers_are_counted_once_after_compaction(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "FOLDERS_PER_MONTH", 1)
    for index, customer_id in enumerate("abcabc"):
        path = tmp_path / "inbox" / f"{index}.parquet"
        write_parquet(path, TRANSACTIONS, [make_transaction("2019-01-01", customer_id)])
    customers_df = make_df(
        spark, DIM_CUSTOMER, [(ord(name), name, 20, "Gen Z") for name in "abc"]
    )
    stream_df = read_stream(
        spark, str(tmp_path / "inbox"), TRANSACTIONS, files_per_batch=1
    )
    live.start_cohort_activity(stream_df, customers_df, store).awaitTermination()

    assert collect_sorted(
        store.read(live.COHORT_ACTIVITY), "active_customers", "n_lines"
    ) == [(3, 6)]
    assert len(store.snapshot().folders[live.MONTHLY_BUYERS]) == 1


class TestRunner:
    @pytest.fixture
    def lines(self, spark, tmp_path):
        write_parquet(
            tmp_path / "inbox" / "a.parquet",
            TRANSACTIONS,
            [make_transaction("2019-01-01")],
        )
        return read_stream(spark, str(tmp_path / "inbox"), TRANSACTIONS)

    def test_retries_batch_on_write_conflict(self, spark, lines, store):
        def append_batch(batch_df, draft):
            if not draft.version:
                store.replace("other", spark.range(1))
            draft.append("lines", batch_df)

        start_stream(lines, store, "copy", append_batch).awaitTermination()
        assert (store.read("lines").count(), store.read("other").count()) == (1, 1)

    def test_restart_fails_without_original_checkpoint(
        self, spark, lines, store, tmp_path
    ):
        def append_batch(batch_df, draft):
            draft.append("lines", batch_df)

        start_stream(lines, store, "copy", append_batch).awaitTermination()
        copied_store = TableStore(spark, str(tmp_path / "moved"))
        shutil.copytree(
            store.location,
            copied_store.location,
            ignore=shutil.ignore_patterns("_streams"),
        )
        with pytest.raises(StreamingQueryException, match="another checkpoint"):
            start_stream(lines, copied_store, "copy", append_batch).awaitTermination()
