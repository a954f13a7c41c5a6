"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import FileSystem, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access.

    It is removed when the enclosing `scratch_scope` exits, or otherwise at application shutdown.
    """
    root = _get_shared_root(spark)
    folder = FileSystem(spark, root).make_temporary_folder(root, f"starloom-{label}")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in this block on exit. Required for long-running jobs."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning in later steps,
    and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    # Dictionary encoding costs more than it saves on a table that is read only a few times.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()
