"""Compute exact token counts without a shuffle, using a two-tier lookup.

The token lengths of frequent pre-tokens are broadcast in a compact hash table. Each worker encodes
the remaining pre-tokens and caches the results locally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.pretokens import Encoder, read_tokenizer, get_worker_encoder
from starloom.llm.workers import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    iter_batch_slices,
    ship_package_to_executors,
)

# The lookup table is built from at most 4,096 texts of up to 8 KiB each (32 MiB in total). The
# sample only affects which tier resolves a pre-token, never the resulting count.
SAMPLE_FRACTION = 0.1
SAMPLE_TEXTS = 4096
SAMPLE_TEXT_BYTES = 8 * 1024


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    text: str = "text",
    table_size: int = 65_536,
) -> DataFrame:
    """Add or replace `n_tokens`, the number of tokens in each document's full text.

    `tokenizer` is the path of a byte-level BPE file for `read_tokenizer`; only the driver needs it.
    Counts match the `tokenizers` library with no added BOS/EOS tokens, truncation or padding. A
    special token that appears in the text counts as one token. The broadcast table holds up to
    `table_size` pre-tokens, at under 70 bytes each.

    Null or empty text has 0 tokens, and invalid UTF-8 is treated as U+FFFD. Very long texts are
    counted in full, using about 20 times their size in memory. Rows are counted independently,
    including duplicates. Empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    definition = read_tokenizer(tokenizer)
    valid_text = F.make_valid_utf8(text)
    short_texts_df = docs.select(valid_text).filter(
        F.octet_length(text) <= SAMPLE_TEXT_BYTES
    )
    sample = [
        row[0]
        for row in short_texts_df.sample(SAMPLE_FRACTION, seed=0).take(SAMPLE_TEXTS)
    ]
    table = build_token_length_table(
        get_worker_encoder(definition), pa.array(sample, pa.string()), table_size
    )
    broadcast_state = spark.sparkContext.broadcast((definition, table))

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        definition, table = broadcast_state.value
        encoder = get_worker_encoder(definition)
        counts = np.zeros(len(texts), np.int64)
        for chunk in iter_batch_slices(texts):
            counts[chunk] = _count_batch_tokens(texts[chunk], encoder, table)
        return pa.array(counts)

    return docs.withColumn("n_tokens", n_tokens(valid_text))


class TokenLengthTable:
    """An open-addressing hash table from short pre-tokens to token lengths, in two flat arrays.

    Each key is the pre-token padded to 15 bytes plus a size byte, so there are no false positives.
    """

    KEY_BYTES = 15

    def __init__(self, pre_tokens: pa.Array, lengths: np.ndarray):
        self._bits = len(pre_tokens).bit_length() + 1
        self._keys = np.zeros((2**self._bits, 2), np.uint64)
        self._lengths = np.zeros(2**self._bits, np.uint8)
        keys = self._pack(pre_tokens)
        for key, slot, length in zip(
            keys, self._home(keys).tolist(), lengths, strict=True
        ):
            while self._lengths[slot]:
                slot = (slot + 1) % len(self._lengths)
            self._keys[slot], self._lengths[slot] = key, length

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's length in tokens, or 0 if it is not in the table."""
        keys = self._pack(pre_tokens)
        result = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            result[pending[is_hit]] = lengths[is_hit]
            is_collision = ~is_hit & (lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return result

    def _pack(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(pre_tokens)
        width = self.KEY_BYTES + 1
        sizes = np.minimum(np.diff(offsets), width).astype(np.uint8)
        keys = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
        keys *= np.arange(width, dtype=np.uint8) < sizes[:, None]
        keys[:, -1] = sizes
        return keys.view(np.uint64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        hashes = (keys[:, 0] * golden_ratio ^ keys[:, 1]) * golden_ratio
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)


def build_token_length_table(
    encoder: Encoder, texts: pa.Array, size: int
) -> TokenLengthTable:
    """Build a lookup table of the `size` most frequent short pre-tokens in `texts`."""
    pre_tokens, codes, _ = encoder.split(texts)
    ranked = pre_tokens.take(np.argsort(-np.bincount(codes), kind="stable"))
    frequent = ranked.filter(
        pc.less_equal(pc.binary_length(ranked), TokenLengthTable.KEY_BYTES)
    )[:size]
    lengths = [len(encoder.encode(pre_token)) for pre_token in frequent.to_pylist()]
    return TokenLengthTable(frequent, np.array(lengths, np.uint8))


def _count_batch_tokens(
    texts: pa.Array, encoder: Encoder, table: TokenLengthTable
) -> np.ndarray:
    pre_tokens, codes, offsets = encoder.split(texts)
    lengths = table.look_up(pre_tokens)
    miss_indices = np.flatnonzero(lengths == 0)
    lengths[miss_indices] = encoder.lengths.look_up(pre_tokens.take(miss_indices))
    return np.diff(lengths_to_offsets(lengths[codes])[offsets])
