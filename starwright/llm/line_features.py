"""Language-agnostic features for each line of text and its neighbouring lines."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starwright.llm.tasks import offsets_to_parent_indices, run_offsets
from starwright.llm.words import Words, combine_hashes, ngram_fingerprints

# Byte classes. Any other ASCII byte is class 0 (_SIGN); non-ASCII bytes get the last class (_WIDE).
_BYTE_CLASSES = (
    string.whitespace,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:",
    "!",
)
_SIGN, _SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _WIDE = range(
    len(_BYTE_CLASSES) + 2
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        (
            next(
                (
                    byte_class
                    for byte_class, chars in enumerate(_BYTE_CLASSES, 1)
                    if chr(byte) in chars
                ),
                _SIGN,
            )
            if byte < 128
            else _WIDE
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 16
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. Text ``t`` spans lines ``offsets[t]:offsets[t + 1]``.

    A line's feature vector concatenates its own features, those of the previous and next lines, and two
    flags indicating whether those neighbours exist. A missing neighbour is replaced by the line itself.
    Features are computed one at a time, so very long texts never need the full feature matrix in memory.
    """

    words: Words
    word_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        """Split texts into lines. A null text has no lines."""
        words = Words.of(texts)
        preceding_newlines = np.searchsorted(
            np.flatnonzero(words.data == ord("\n")), words.starts
        )
        word_offsets = run_offsets(preceding_newlines + words.text_of_word())
        return cls(words, word_offsets, np.searchsorted(word_offsets, words.offsets))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each line in bytes, from the start of its first word to the end of its last."""
        return (
            self.words.ends[self.word_offsets[1:] - 1]
            - self.words.starts[self.word_offsets[:-1]]
        )

    def features(self, line_indices: np.ndarray) -> np.ndarray:
        """Return a feature matrix with one row per requested line."""
        context = self._sources(line_indices)
        stacked = np.stack(
            [values[context] for values in self._own_features()],
            axis=-1,
            dtype=np.float32,
        )
        return np.hstack([*stacked, (context[1:] != line_indices).T])

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each line's feature vector with ``weights``."""
        context = self._sources(np.arange(self.offsets[-1]))
        sums = np.zeros(context.shape)
        for values, feature_weights in zip(
            self._own_features(), weights[:-2].reshape(3, -1).T, strict=True
        ):
            sums += feature_weights[:, None] * values
        return np.take_along_axis(sums, context, 1).sum(axis=0) + weights[-2:] @ (
            context[1:] != context[0]
        )

    def _sources(self, indices: np.ndarray) -> np.ndarray:
        """Return the current, previous and next line indices, clipped to the bounds of each text."""
        text_end = np.searchsorted(self.offsets, indices, "right")
        return np.clip(
            [indices, indices - 1, indices + 1],
            self.offsets[text_end - 1],
            self.offsets[text_end] - 1,
        )

    def _own_features(self) -> Iterator[np.ndarray]:
        words = self.words
        word_counts = np.diff(self.word_offsets)
        classes = _BYTE_CLASS_LOOKUP[words.data]
        starts = words.starts[self.word_offsets[:-1]]
        ends = words.ends[self.word_offsets[1:] - 1]
        word_bytes = np.add.reduceat(classes != _SPACE, starts, dtype=np.int32)
        for byte_class in (_SIGN, *range(_LOWER, _WIDE + 1)):
            yield from _with_sqrt(
                np.add.reduceat(classes == byte_class, starts, dtype=np.int32)
                / word_bytes
            )
        for word_mask in self._word_classes(classes):
            yield from _with_sqrt(
                np.add.reduceat(word_mask, self.word_offsets[:-1], dtype=np.int32)
                / word_counts
            )
        yield np.log(word_counts)
        yield np.log(word_bytes / word_counts)
        yield 1 / np.sqrt(np.repeat(words.counts, np.diff(self.offsets)))
        yield classes[ends - 1] == _STOP
        yield classes[starts] == _UPPER

    def _word_classes(self, byte_classes: np.ndarray) -> Iterator[np.ndarray]:
        words = self.words
        is_letter = np.isin(np.arange(_WIDE + 1), (_LOWER, _UPPER, _WIDE))
        first_classes = byte_classes[words.starts]
        last_classes = byte_classes[words.ends - 1]
        yield is_letter[first_classes] & (
            words.ends - words.starts <= _SHORT_WORD_BYTES
        )
        yield words.ends - words.starts >= _LONG_WORD_BYTES
        yield ~is_letter[first_classes]
        yield ~is_letter[last_classes]
        yield first_classes == _UPPER
        fingerprints = words.fingerprints()
        yield _is_duplicated(
            combine_hashes(
                offsets_to_parent_indices(self.word_offsets).astype(np.uint64),
                fingerprints,
            )
        )
        ngram_hashes = combine_hashes(
            words.text_of_word().astype(np.uint64),
            ngram_fingerprints(fingerprints, _PHRASE_WORDS),
        )
        ngram_starts = words.window_starts(_PHRASE_WORDS)
        is_repeated_ngram = np.zeros(len(ngram_hashes), bool)
        is_repeated_ngram[ngram_starts] = _is_duplicated(ngram_hashes[ngram_starts])
        yield is_repeated_ngram


def _with_sqrt(ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ratios, np.sqrt(ratios)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[order]))
    result = np.empty(len(values), bool)
    result[order] = np.repeat(run_lengths > 1, run_lengths)
    return result
