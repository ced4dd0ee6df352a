"""Exact word, symbol and repetition counts per text, vectorized over a chunk of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starwright.llm.tasks import binary_array, lengths_to_offsets
from starwright.llm.words import Words, is_space

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


class TextStatistics(NamedTuple):
    """Per-text counts. Words and lines are compared by exact value rather than by fingerprint.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a trigram that repeats within the text.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextStatistics:
        """Compute the statistics for each text. Nulls are treated as empty."""
        words = Words.of(texts)
        in_word = ~is_space(words.data)
        is_char_start = words.data & 0xC0 != 0x80
        return cls(
            words.counts,
            _count_per_segment(in_word & is_char_start, words.text_offsets),
            _count_per_segment(_IS_SYMBOL[words.data], words.text_offsets),
            _count_duplicate_lines(words),
            _count_per_segment(_repeated_ngram_mask(words, in_word), words.offsets),
        )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive offsets."""
    totals = np.add.reduceat(np.append(mask, False), offsets[:-1], dtype=np.int32)
    return np.where(np.diff(offsets) > 0, totals, 0)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(left.astype(np.int64) << 32 | right)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    line_offsets = np.union1d(newlines + 1, words.text_offsets)
    lines = binary_array(
        np.delete(words.data, newlines),
        line_offsets - np.searchsorted(newlines, line_offsets),
    )
    codes = _factorize_pairs(
        np.searchsorted(words.text_offsets, line_offsets[:-1], "right"),
        _factorize(lines),
    )
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    return _count_per_segment(
        has_word & ~is_first, np.searchsorted(line_offsets, words.text_offsets)
    )


def _repeated_ngram_mask(words: Words, in_word: np.ndarray) -> np.ndarray:
    word_codes = _factorize(
        binary_array(words.data[in_word], lengths_to_offsets(words.ends - words.starts))
    )
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    ngram_codes = words.text_of_word()[starts]
    for offset in range(REPEAT_NGRAM_SIZE):
        ngram_codes = _factorize_pairs(ngram_codes, word_codes[starts + offset])
        # An n-gram whose prefix is unique within its text cannot repeat.
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    mask = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        mask[starts + offset] = True
    return mask
