"""Store token IDs as Parquet list columns, laid out for predicate pushdown and column pruning.

Documents are sorted by ID across and within files, and row groups and pages are kept small.
With Parquet page indexes, a filter on `doc_id` reads only a few pages. A query that omits
`token_ids` reads a thousandth of the bytes.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import nested_literal
from starloom.llm.pretokens import Encoder, read_tokenizer, get_worker_encoder
from starloom.llm.workers import (
    lengths_to_offsets,
    iter_batch_slices,
    ship_package_to_executors,
)
from starloom.sources.files import FileSystem, escape_glob

MANIFEST_FILE = "_manifest.json"
_STORAGE_SCHEMA = "part int, part_offset long, n_tokens long, token_ids array<int>"
_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "start",
    "part",
    "part_offset",
    "n_tokens",
    "token_ids",
}


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings. The token ID `encoding` is 'dictionary' or 'delta'."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 * 1024**2
    page_documents: int = 64
    compression: str = "snappy"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are encoded by 'dictionary' or 'delta', not {self.encoding!r}."
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each full `text`, append `end_id`, and write to a new directory in `doc_id` order.

    See `count_tokens` for `tokenizer`. Text is shuffled once; token IDs are never shuffled. The
    `metadata` columns are also stored, and other columns are ignored regardless of name. The
    manifest is written last, so a directory without one is incomplete.

    Null or empty text produces only `end_id`, and a very long text is stored as a single list.
    Null document IDs sort first. Rows with duplicate IDs are all kept, ordered by text hash. Empty
    input produces a readable, empty dataset. Raises ValueError if a metadata column uses a
    reserved name.
    """
    if conflicts := _RESERVED_COLUMNS.intersection(name.lower() for name in metadata):
        raise ValueError(
            f"Token files use these names themselves: {sorted(conflicts)}."
        )
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    passthrough_schema = docs.select("doc_id", *metadata).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_STORAGE_SCHEMA)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(broadcast_tokenizer.value)
        tokens_written = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_batch_slices(batch["text"])
        ):
            ids = _encode_texts(rows["text"], encoder, end_id)
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            columns = [
                *rows.drop_columns("text").columns,
                offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, schema.names)

    sort_keys = ("doc_id", F.xxhash64("text"))
    (
        docs.select("doc_id", *metadata, F.make_valid_utf8("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, schema)
        .write.options(**layout.writer_options())
        .parquet(path)
    )

    stored_df = spark.read.schema(schema).parquet(escape_glob(path))
    sizes = dict(stored_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = [
        0,
        *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)),
    ]
    manifest = {"end_id": end_id, "part_starts": starts, "schema": schema.jsonValue()}
    FileSystem(spark, path).create_text(f"{path}/{MANIFEST_FILE}", json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, metadata, `n_tokens`, `token_ids` and `start` (the global token offset)."""
    manifest = json.loads(FileSystem(spark, path).read_text(f"{path}/{MANIFEST_FILE}"))
    stored_df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        escape_glob(path)
    )
    start = F.get(
        nested_literal(manifest["part_starts"], "array<long>"), "part"
    ) + F.col("part_offset")
    return stored_df.withColumn("start", start).drop("part", "part_offset")


def ids_checksum(token_ids: str | Column) -> Column:
    """Compute the CRC-32 of a token ID list, encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in spans], pa.int64()
        )

    return checksum(token_ids)


def _encode_texts(texts: pa.Array, encoder: Encoder, end_id: int) -> pa.ListArray:
    pre_tokens, codes, offsets = encoder.split(texts)
    packed = [*encoder.ids.look_up(pre_tokens), np.int32(end_id).tobytes()]
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    ids_by_code = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.frombuffer(b"".join(packed), np.int32)
    )
    id_lists = ids_by_code.take(np.insert(codes, offsets[1:], len(pre_tokens)))
    doc_offsets = id_lists.offsets.take(offsets + np.arange(len(offsets)))
    return pa.ListArray.from_arrays(doc_offsets, id_lists.values)
