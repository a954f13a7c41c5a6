"""Tests for versioned tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starloom.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from starloom.session import run_concurrently
from starloom.sources.store import ConcurrentWriteError, MissingTableError, TableStore
from tests.builders import collect_sorted


def get_input_folders(df) -> set[Path]:
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_draft_is_published_atomically(spark, store):
    store.replace("first", spark.range(1))
    old_snapshot = store.snapshot()
    draft = store.draft()
    draft.append("first", spark.range(1, 2))
    draft.replace("second", spark.range(3))
    assert (draft.read("first").count(), store.read("first").count()) == (2, 1)
    with pytest.raises(MissingTableError, match="'second'"):
        store.read("second")

    draft.publish()
    assert (store.read("first").count(), store.read("second").count()) == (2, 3)
    assert (
        old_snapshot.read("first").count()
        == store.snapshot(1).read("first").count()
        == 1
    )


def test_publishing_stale_draft_raises_concurrent_write_error(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("numbers", spark.range(5))
    store.replace("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert collect_sorted(store.read("numbers")) == [(0,)]


def test_distribute_routes_rows_to_multiple_tables(spark, store):
    draft = store.draft()
    df = spark.range(3).withColumn("square", F.col("id") * F.col("id"))
    target_table = F.when(F.col("id") < 2, "low").otherwise("high")
    draft.distribute(
        df, target_table, {"none": ["id"], "low": ["id"], "high": ["id", "square"]}
    )
    actual = [collect_sorted(draft.read(name)) for name in ("none", "low", "high")]
    assert actual == [[], [(0,), (1,)], [(2, 4)]]


def test_store_location_can_contain_glob_characters(spark, tmp_path):
    draft = TableStore(spark, str(tmp_path / "star [new] {1}")).draft()
    draft.replace(
        "numbers", spark.range(2).withColumn("part", F.col("id")), partition_by="part"
    )
    assert collect_sorted(draft.publish().store.read("numbers")) == [(0, 0), (1, 1)]


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    initial_df = store.replace("numbers", spark.range(1))
    draft = store.draft()
    draft.replace(
        "numbers", spark.range(2).withColumn("part", F.col("id")), partition_by="part"
    )
    (dropped_partition,) = draft.partitions("numbers", "part", [0])
    draft.forget("numbers", [dropped_partition])
    draft.publish()

    assert store.unused_folders(keep_versions=2) == [
        f"{store.location}/{dropped_partition}"
    ]
    unused = set(map(Path, store.unused_folders()))
    assert unused == {
        Path(store.location, dropped_partition),
        *get_input_folders(initial_df),
    }
    assert all(folder.exists() for folder in unused)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    (outer_folder,) = get_input_folders(materialize(spark.range(3), "outer"))
    with scratch_scope():
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inner")
        )
        (inner_folder,) = get_input_folders(inner_df)
        assert inner_folder.exists() and inner_folder.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert outer_folder.exists() and not inner_folder.exists()


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
