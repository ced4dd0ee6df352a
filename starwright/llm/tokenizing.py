"""Tokenize texts word by word, caching token ids on executors so repeated words cost only a lookup."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starwright.llm.tasks import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    map_column,
)
from starwright.llm.words import is_space

CACHED_WORDS = 1_500_000
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_BYTES_PER_WORD, _IDS_PER_WORD = 14, 6
_WHITESPACE = " \t\n\r"
_END_OF_CYRILLIC = 0x530
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _ListBuffer:
    """Fixed-capacity storage for numeric lists, held as flat values and offsets."""

    def __init__(self, max_lists: int, max_values: int, kind: type) -> None:
        self.offsets = np.zeros(max_lists + 1, np.int32)
        self.values = np.empty(max_values, kind)

    def room(self, num_stored: int, offsets: np.ndarray) -> int:
        """Return how many of the lists described by ``offsets`` fit after the first ``num_stored``."""
        num_fitting = (
            np.searchsorted(
                offsets, len(self.values) - self.offsets[num_stored], "right"
            )
            - 1
        )
        return min(num_fitting, len(self.offsets) - 1 - num_stored)

    def put(self, num_stored: int, values: np.ndarray, offsets: np.ndarray) -> None:
        start = self.offsets[num_stored]
        self.values[start : start + offsets[-1]] = values[: offsets[-1]]
        self.offsets[num_stored : num_stored + len(offsets)] = start + offsets


class WordCache:
    """Encode texts by concatenating the cached token ids of each word, including its leading whitespace.

    This matches whole-text encoding for any tokenizer whose tokens never span a word and the
    whitespace or punctuation after it. Words and ids are stored in flat buffers at 46 bytes per word.
    When the cache is full, the newest quarter is evicted, since frequent words tend to be seen early.

    Broadcast the instance so that each Python worker reuses its copy across the tasks of a job.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._held = 0

    @cached_property
    def _words(self) -> _ListBuffer:
        return _ListBuffer(CACHED_WORDS, CACHED_WORDS * _BYTES_PER_WORD, np.uint8)

    @cached_property
    def _ids(self) -> _ListBuffer:
        return _ListBuffer(CACHED_WORDS, CACHED_WORDS * _IDS_PER_WORD, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Nulls are treated as empty; invalid UTF-8 decodes to U+FFFD."""
        data, text_offsets = byte_view(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, offsets = list_view(self._ids_of(words.dictionary).take(words.indices))
        return list_array(ids, offsets[np.searchsorted(boundaries, text_offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        cached_words = binary_array(
            self._words.values, self._words.offsets[: self._held + 1]
        )
        cached_ids = list_array(self._ids.values, self._ids.offsets[: self._held + 1])
        match_indices = pc.index_in(cached_words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        hit_ids = cached_ids.filter(match_indices.is_valid())
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )

        new_words = words.take(miss_indices)
        texts = [
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        new_ids = self._encode_words(texts)
        all_ids = pa.concat_arrays([hit_ids, new_ids])
        self._remember(*byte_view(new_words), *list_view(new_ids))
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
    ) -> None:
        def count_insertable() -> int:
            return min(
                self._words.room(self._held, offsets),
                self._ids.room(self._held, id_offsets),
            )

        if count_insertable() < len(offsets) - 1:
            self._held -= self._held // 4
        num_added = count_insertable()
        self._words.put(self._held, data, offsets[: num_added + 1])
        self._ids.put(self._held, ids, id_offsets[: num_added + 1])
        self._held += num_added


class JsonTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file that encodes without adding special tokens.

    Normalization and pre-tokenization cost several times as much as a word's merges. Words made only of
    letters that those steps handle independently take a fast path straight to the tokenizer's model.
    """

    _CALL_WORDS = 512

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _build_letter_normalization_map(self._tokenizer)
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"[{_WHITESPACE}]*([{letters}]+)" if letters else "(?!)"
        )

    def __call__(self, words: list[str]) -> pa.Array:
        """Return the token ids of each word."""
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        batches = (
            words[start : start + self._CALL_WORDS]
            for start in range(0, len(words), self._CALL_WORDS)
        )
        return pa.chunked_array(
            map(self._encode, batches), TOKEN_IDS_TYPE
        ).combine_chunks()

    def _encode(self, words: list[str]) -> pa.Array:
        matches = list(map(self._plain_word.fullmatch, words))
        fallback_words = [word for word, match in zip(words, matches) if not match]
        fallback_encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_words, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize
        normalization_map = self._spellings
        ids = [
            (
                [token.id for token in tokenize(match[1].translate(normalization_map))]
                if match
                else next(fallback_encodings).ids
            )
            for match in matches
        ]
        return pa.array(ids, TOKEN_IDS_TYPE)


def count_tokens(
    documents: DataFrame,
    encoder: WordCache,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens`` for every row, without a shuffle.

    Texts are never truncated, and null or empty texts have zero tokens. Duplicate rows are preserved,
    empty input returns no rows, and the result replaces any ``keep`` column named ``n_tokens``.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def compute_counts(texts: pa.Array) -> Sequence:
        return [pc.list_value_length(broadcast_encoder.value.encode(texts))]

    return map_column(documents, text, compute_counts, "n_tokens long", keep)


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code points of Latin, Greek and Cyrillic letters to the normalized form the model receives.

    The map is empty unless the tokenizer strips a word's leading whitespace and keeps its letters together.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if pre_tokenizer is None or any(
        re.fullmatch(r"[\w\s]+", token.content) for token in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    isolated_forms = {
        code: "".join(pre_tokenize(chr(code)))
        for code in range(_END_OF_CYRILLIC)
        if chr(code).isalpha()
    }
    normalization_map = {
        code: form
        for code, form in isolated_forms.items()
        if pre_tokenize(f" {chr(code)}a{chr(code)}")
        == [form + isolated_forms[ord("a")] + form]
    }
    all_letters = _WHITESPACE + "".join(map(chr, normalization_map))
    return (
        normalization_map
        if pre_tokenize(all_letters) == ["".join(normalization_map.values())]
        else {}
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word boundaries.

    A word boundary is ASCII whitespace after a visible character (an ASCII letter, digit or symbol,
    or U+00C0 to U+07FF), or sentence punctuation after an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x80)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & _IS_PUNCTUATION[data[1:]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
