"""Vectorized word tokenization for a batch of texts, with 64-bit fingerprints of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.cells import column
from starwright.llm.tasks import byte_view, offsets_to_parent_indices, ranges

_BLOCK_BYTES = 8
_LONG_WORD_BYTES = 64
_BLOCK_MASKS = np.array([256**size - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64)
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where a word is a maximal run of bytes other than ASCII whitespace.

    Word ``n`` is ``data[starts[n]:ends[n]]``. Text ``t`` spans words ``offsets[t]:offsets[t + 1]``
    and bytes ``text_offsets[t]:text_offsets[t + 1]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> Words:
        """Tokenize ``texts``; a null text has no words. ``fold_case`` lowercases ASCII letters only."""
        data, text_offsets = byte_view(texts)
        if fold_case:
            data = data | (((data - np.uint8(ord("A"))) < 26).view(np.uint8) << 5)
        in_word = ~is_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within a single text."""
        return ranges(
            self.offsets[:-1],
            np.maximum(self.offsets[1:] - size + 1, self.offsets[:-1]),
        )

    def fingerprints(self) -> np.ndarray:
        """Return one fingerprint per word, hashing eight bytes at a time. Long words use xxHash."""
        padded = np.concatenate([self.data, np.zeros(_BLOCK_BYTES, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hash(lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
        for offset in range(0, _LONG_WORD_BYTES, _BLOCK_BYTES):
            remaining = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _BLOCK_MASKS[np.minimum(remaining, _BLOCK_BYTES)]
            )
            hashes[pending] = mix_hash(hashes[pending] ^ block)
            pending = pending[remaining > _BLOCK_BYTES]
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: 0x20, and 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values ^= values >> np.uint64(30)
    values *= _FIRST_MIX
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on the argument order."""
    return mix_hash(left * _GOLDEN + right)


def ngram_fingerprints(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Return the fingerprint of the ``size``-word n-gram starting at each word, computed by doubling.

    N-grams that run past the end of their text are invalid; see :meth:`Words.window_starts`.
    """
    span = 1
    while span < size:
        shift = min(span, size - span)
        fingerprints = combine_hashes(fingerprints, np.roll(fingerprints, -shift))
        span += shift
    return fingerprints


def row_key(id_column: str, text_column: str) -> Column:
    """Return a hash key that distinguishes rows with null or duplicate ids, unless their texts also match."""
    return F.xxhash64(
        column(id_column), column(id_column).isNull(), column(text_column)
    )
