"""Byte-level BPE tokenization of Arrow batches, cached by pre-token.

A byte-level BPE tokenizer splits text into pre-tokens, roughly words with their leading space, and
encodes each independently. Most pre-tokens repeat frequently, so this module finds the boundaries
with vectorized operations and encodes with the `tokenizers` library only on a cache miss.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.workers import get_bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker caches at most twice this many pre-tokens, using about 150 MB.
CACHE_GENERATION_SIZE = 500_000
MAX_CACHED_KEY_LENGTH = 64

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON definition from `path`, or the default file in `$TOKENIZER_DIR`.

    Raises ValueError unless it is a plain byte-level BPE tokenizer that does not alter its input.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = tokenizer_path.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or model.get("dropout")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return definition


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class GenerationalCache(dict):
    """Memoizes a function for short keys, evicting entries that go unused for a generation."""

    def __init__(
        self, compute: Callable[[bytes], Any], generation: int = CACHE_GENERATION_SIZE
    ):
        self._compute = compute
        self._generation = generation
        self._older = {}

    def __missing__(self, key: bytes) -> Any:
        value = self._older.pop(key, None) or self._compute(key)
        if len(key) <= MAX_CACHED_KEY_LENGTH:
            self[key] = value
        return value

    def look_up(self, keys: pa.Array) -> list:
        if len(self) >= self._generation:
            self._older = dict(self)
            self.clear()
        return list(map(self.__getitem__, keys.to_numpy(zero_copy_only=False)))


class Encoder:
    """A tokenizer that caches each pre-token's token count (`lengths`) and packed int32 `ids`."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._splitter = tokenizer.pre_tokenizer
        self._merge = tokenizer.model.tokenize
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content.encode(): [token_id]
            for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._ascii_kinds = bytes(self._kind(chr(byte)) for byte in range(128)).ljust(
            256, b"\0"
        )
        self.lengths = GenerationalCache(lambda pre_token: len(self.encode(pre_token)))
        self.ids = GenerationalCache(
            lambda pre_token: np.array(self.encode(pre_token), np.int32).tobytes()
        )

    def encode(self, pre_token: bytes) -> list[int]:
        if pre_token in self._added:
            return self._added[pre_token]
        return [
            token.id
            for token in self._merge(
                pre_token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        ]

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens, treating null as empty and keeping added tokens whole."""
        data, text_offsets = get_bytes_and_offsets(texts)
        content = data.tobytes()
        added_spans = self._added_spans(content, text_offsets.tolist())
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = True
        hard_boundaries[np.array(added_spans, np.int64)] = True

        boundaries = _find_pretoken_boundaries(
            data, self._byte_kinds(content), hard_boundaries
        )
        for start, end in added_spans:
            boundaries[start + 1 : end] = False
        offsets = np.flatnonzero(boundaries)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = pre_tokens.dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def _added_spans(self, content: bytes, offsets: list[int]) -> list[tuple[int, int]]:
        if not self._added or not self._added_pattern.search(content):
            return []
        matches = map(
            self._added_pattern.finditer, [content] * len(offsets), offsets, offsets[1:]
        )
        return [match.span() for text_matches in matches for match in text_matches]

    def _byte_kinds(self, content: bytes) -> np.ndarray:
        """Map each byte of UTF-8 text to the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(content.translate(self._ascii_kinds)), np.uint8
        )
        non_ascii_indices = np.flatnonzero(char_classes == _UNKNOWN)
        characters = (
            np.frombuffer(content, np.uint8)[non_ascii_indices].tobytes().decode()
        )
        code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
        for code_point in set(
            code_points[self._kinds[code_points] == _UNKNOWN].tolist()
        ):
            self._kinds[code_point] = self._kind(chr(code_point))
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[non_ascii_indices] = np.repeat(
            self._kinds[code_points], byte_lengths
        )
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character via `tokenizers`, whose Unicode tables may differ from Python's."""
        for char_class, probe in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._splitter.pre_tokenize_str(probe + character)) == 1:
                return char_class
        return _WHITE


@lru_cache(maxsize=1)
def get_worker_encoder(definition: str) -> Encoder:
    """Return this process's encoder. Spark reuses workers, so the caches persist across tasks."""
    return Encoder(definition)


def _find_pretoken_boundaries(
    data: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token. No pre-token crosses `hard_boundaries`."""
    boundaries = hard_boundaries.copy()
    is_whitespace = char_classes == _WHITE
    # A run of one character class forms a pre-token, including a single leading space.
    boundaries[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )

    # Split off the last character of a whitespace run that is followed by other text.
    last_whitespace = (
        np.flatnonzero(
            is_whitespace[:-2]
            & is_whitespace[1:-1]
            & ~is_whitespace[2:]
            & ~hard_boundaries[2:-1]
        )
        + 1
    )
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    boundaries[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
    return boundaries
