"""Utilities for operators that run NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.scratch import create_scratch_folder
from starloom.sources.files import FileSystem

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 2 * 1024**2
_MAX_BATCH_VALUES = 2**20

Row = dict[str, Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on all executors via the shared scratch folder.

    Skipped if the package was imported from an archive, since `--py-files` already shipped it.
    """
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Executors can be added at any time, so the archive must outlive any scratch scope.
        path = f"{Context().run(create_scratch_folder, spark, 'code')}/starloom-{uuid.uuid4().hex}.zip"
        FileSystem(spark, path).create(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `SLICE_BYTES`, keeping each text intact."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert n lengths to n + 1 cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    lengths = [len(values) for values in arrays]
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), np.concatenate(arrays))


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[Row]], Iterable[Row]], columns: str
) -> DataFrame:
    """Stream each partition through `func` as row dicts, with array columns as NumPy arrays."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        for batch in batches:
            arrays = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            names = batch.schema.names
            yield from (
                dict(zip(names, row, strict=True)) for row in zip(*arrays, strict=True)
            )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, n_values = [], 0
        for row in func(iter_rows(batches)):
            buffered_rows.append(row)
            n_values += sum(np.size(value) + 16 for value in row.values())
            if n_values >= _MAX_BATCH_VALUES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, n_values = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)

    return rows.mapInArrow(map_batches, columns)
