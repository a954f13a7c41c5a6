"""Word shingle sets as sorted arrays of 64-bit hashes, and Jaccard similarity threshold checks."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starloom.llm.workers import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (`words`) and minimum Jaccard similarity (`threshold`) for texts to match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"A shingle needs a word, and the threshold lies in (0, 1]: {self}."
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self._ratio.denominator >= union * self._ratio.numerator

    def spare(self, size: np.ndarray) -> np.ndarray:
        """Return how many of a set's `size` shingles can be missing from a matching set."""
        return (
            size
            * (self._ratio.denominator - self._ratio.numerator)
            // self._ratio.denominator
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text shorter than `width` words yields one shingle. A null or blank text yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = map(
        xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.indices.to_numpy()]

    # Zero-pad each text so that a short one still produces a full-width shingle.
    padded = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(word_counts)[1:], width - 1), 0
    )
    shingles = padded[: max(len(padded) - width + 1, 0)].copy()
    for offset in range(1, width):
        shingles ^= shingles >> np.uint64(29)
        shingles *= _HASH_MULTIPLIER
        shingles += padded[offset : offset + len(shingles)]

    starts = lengths_to_offsets(word_counts + width - 1)[:-1]
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    signed = shingles.view(np.int64)
    return [
        _sorted_unique(signed[a:b])
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
