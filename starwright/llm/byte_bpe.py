"""Byte-level BPE encoding and decoding, using a priority queue to merge long pre-tokens in near-linear time.

Scanning a pre-token for its best pair before every merge takes quadratic time, which is too slow for
inputs such as a megabyte of one repeated letter. Instead, mergeable pairs are bucketed by rank, and a
hierarchical bitmap finds the lowest non-empty bucket. Short pre-tokens are batched by the thousand
into one queue, which amortizes each bitmap search over a whole bucket of pairs.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from starwright.llm.tasks import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    map_column,
    lengths_to_offsets,
    iter_runs,
)
from starwright.llm.tokenizing import TOKEN_IDS_TYPE, WordCache

# Pre-tokenization regex that the rank files expect: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_QUEUE_THRESHOLD_BYTES = 8 * 1024
_PAIR_BATCH_SIZE = 256 * 1024
_NO_RANK = -1


class RankQueue:
    """Bucket priority queue of positions, ordered by lowest merge rank and then by leftmost position.

    A three-level bitmap tracks occupancy: a leaf bit marks a non-empty bucket, a branch bit a non-zero
    leaf, and a root bit a non-zero branch. Finding the next rank thus takes three find-first-set
    operations. Each bucket is an array of 32-bit positions, sorted lazily when it is drained.
    """

    def __init__(self, rank_count: int) -> None:
        self._buckets: dict[int, array] = defaultdict(partial(array, "i"))
        self._unsorted: set[int] = set()
        self._leaves = [0] * (rank_count // 64 + 1)
        self._branches = [0] * (rank_count // 4096 + 1)
        self._root = 0
        self._lowest = 0

    def push(self, rank: int, position: int) -> None:
        self._buckets[rank].append(position)
        if rank not in self._unsorted:
            self._mark(rank)

    def push_all(self, rank: int, positions: list[int]) -> None:
        self._buckets[rank].fromlist(positions)
        self._mark(rank)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Yield ``(rank, position)`` until the queue is empty, including entries pushed during iteration."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            branch = (root & -root).bit_length() - 1
            leaf = branch << 6 | (branches[branch] & -branches[branch]).bit_length() - 1
            self._lowest = rank = (
                leaf << 6 | (leaves[leaf] & -leaves[leaf]).bit_length() - 1
            )
            bucket = buckets[rank]
            if rank in self._unsorted:
                self._unsorted.remove(rank)
                if len(bucket) > 1:
                    np.frombuffer(bucket, np.int32).sort()
                    bucket.reverse()
            while bucket and self._lowest == rank:
                yield rank, bucket.pop()
            if not bucket:
                leaves[leaf] ^= 1 << (rank & 63)
                if not leaves[leaf]:
                    branches[branch] ^= 1 << (leaf & 63)
                    if not branches[branch]:
                        self._root ^= 1 << branch

    def _mark(self, rank: int) -> None:
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)
        self._unsorted.add(rank)
        if rank <= self._lowest:
            self._lowest = _NO_RANK


class BytePairVocabulary:
    """Byte-level BPE vocabulary in which a token's rank is both its merge priority and its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._ranks = dict(ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [
            token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)
        ]
        self._tokens = pa.array([*tokens, b""], pa.binary())
        self._token_lengths = list(map(len, tokens))
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = (pair.to_bytes(2, "big") for pair in range(256 * 256))
        self._pair_ranks = np.array(
            [ranks.get(pair, _NO_RANK) for pair in pairs], np.int32
        ).reshape(256, 256)
        self._split = re.compile(_expand_unicode_classes(SPLIT_PATTERN)).findall

    @classmethod
    def from_file(cls, path: str) -> BytePairVocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def __call__(self, texts: list[str]) -> pa.Array:
        """Split each text into pre-tokens and return their concatenated token ids, one list per text."""
        matches = pa.array(
            map(self._split, texts), pa.list_(pa.binary()), size=len(texts)
        )
        pre_tokens = matches.flatten().dictionary_encode()
        distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        batch_ids = byte_view(pre_tokens.dictionary)[1][1:] // _QUEUE_THRESHOLD_BYTES
        merged = [
            self._merge(distinct[start:end]) for start, end in iter_runs(batch_ids)
        ]
        ids, offsets = list_view(
            pa.chunked_array(merged, TOKEN_IDS_TYPE)
            .combine_chunks()
            .take(pre_tokens.indices)
        )
        return list_array(ids, offsets[matches.offsets.to_numpy()])

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a single text."""
        return self([text])[0].as_py()

    def _merge(self, pre_tokens: Sequence[bytes]) -> pa.Array:
        """Merge the lowest-ranked adjacent pair in each pre-token until no mergeable pair remains.

        A pre-token that is already in the vocabulary becomes a single token. The pre-tokens share one
        buffer, each followed by a separator byte. Their tokens form a linked list indexed by start
        offset; an end offset of 0 marks a separator or a token that was merged into its predecessor.
        """
        get_rank = self._ranks.get
        token_lengths = self._token_lengths
        buffer = b" ".join([*pre_tokens, b""])
        offsets = lengths_to_offsets([len(token) + 1 for token in pre_tokens])
        data = np.frombuffer(buffer, np.uint8)
        starts = offsets[:-1]
        separators = offsets[1:] - 1
        vocab_ids = np.array([get_rank(token, _NO_RANK) for token in pre_tokens])
        in_vocab = vocab_ids != _NO_RANK
        ids = self._byte_ranks[data]
        ends = np.arange(1, len(buffer) + 1, dtype=np.int32)
        ends[np.repeat(in_vocab, np.diff(offsets))] = 0
        ids[starts[in_vocab]], ends[starts[in_vocab]], ends[separators] = (
            vocab_ids[in_vocab],
            separators[in_vocab],
            0,
        )

        queue = self._queue_pairs(data, (ends[:-1] > 0) & (ends[1:] > 0))
        push = queue.push
        ids_view = memoryview(ids)
        ends_view = memoryview(ends)
        prev_starts = memoryview(np.arange(-1, len(buffer), dtype=np.int32))
        for rank, start in queue.drain():
            middle = ends_view[start]
            end = start + token_lengths[rank]
            if not middle or ends_view[middle] != end:
                continue  # Stale entry: one of the two tokens has changed since the pair was queued
            ids_view[start], ends_view[start], ends_view[middle], prev_starts[end] = (
                rank,
                end,
                0,
                start,
            )
            if (
                ends_view[prev_start := prev_starts[start]]
                and (rank := get_rank(buffer[prev_start:end])) is not None
            ):
                push(rank, prev_start)
            if (next_end := ends_view[end]) and (
                rank := get_rank(buffer[start:next_end])
            ) is not None:
                push(rank, start)
        token_starts = np.flatnonzero(ends)
        return list_array(ids[token_starts], np.searchsorted(token_starts, offsets))

    def _queue_pairs(self, data: np.ndarray, is_pair_start: np.ndarray) -> RankQueue:
        """Build a queue of the byte pairs selected by ``is_pair_start`` that have a merge rank."""
        queue = RankQueue(len(self._token_lengths))
        for offset in range(0, len(is_pair_start), _PAIR_BATCH_SIZE):
            starts = offset + np.flatnonzero(
                is_pair_start[offset : offset + _PAIR_BATCH_SIZE]
            )
            ranks = self._pair_ranks[data[starts], data[starts + 1]]
            order = np.argsort(ranks, kind="stable")[
                np.count_nonzero(ranks == _NO_RANK) :
            ]
            ranks = ranks[order]
            starts = starts[order].tolist()
            for run_start, run_end in iter_runs(ranks):
                queue.push_all(int(ranks[run_start]), starts[run_start:run_end])
        return queue

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists, null ids and unknown ids decode to empty bytes."""
        ids, offsets = list_view(id_lists)
        unknown_id = len(self._token_lengths)
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = byte_view(self._tokens.take(lookup_ids))
        return binary_array(data, token_offsets[offsets])


def encode_texts(
    documents: DataFrame,
    vocabulary: BytePairVocabulary,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning the ``keep`` columns and ``ids``.

    Null and empty texts produce no ids, special-token strings are encoded as ordinary text, and duplicate
    rows are preserved. ``decode_again`` adds ``decoded``, the ids decoded back to bytes, in the same
    pass. Output columns replace ``keep`` columns of the same name, and empty input returns no rows.
    Pre-tokens are never split, however long; merging uses about 30 bytes of memory per input byte.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (WordCache(vocabulary), vocabulary)
    )

    def encode_batch(texts: pa.Array) -> Sequence:
        word_cache, codec = broadcast.value
        ids = word_cache.encode(texts)
        return (ids, codec.decode(ids)) if decode_again else (ids,)

    output_schema = (
        "ids array<int>, decoded binary" if decode_again else "ids array<int>"
    )
    return map_column(documents, text_column, encode_batch, output_schema, keep)


def decode_ids(
    encoded_df: DataFrame,
    vocabulary: BytePairVocabulary,
    ids_column: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode ids with :meth:`BytePairVocabulary.decode`, returning the ``keep`` columns and ``decoded``.

    The result is binary because a slice of a text's ids may not end on a character boundary.
    """
    broadcast = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    return map_column(
        encoded_df,
        ids_column,
        lambda batch: [broadcast.value.decode(batch)],
        "decoded binary",
        keep,
    )


@cache
def _expand_unicode_classes(pattern: str) -> str:
    """Replace the pattern's letter, number and whitespace classes with explicit code point ranges.

    Regex libraries support different Unicode versions, and the rank files assume tiktoken's. Because
    tiktoken drops text that its pattern does not match, encoding every code point lists a class's members.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_class(char_class: str) -> str:
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        code_points = np.array(
            list(map(ord, bytes(encoding.encode_ordinary(all_chars)).decode()))
        )
        spans = iter_runs(code_points - np.arange(len(code_points)))
        return "".join(
            f"\\U{code_points[start]:08x}-\\U{code_points[end - 1]:08x}"
            for start, end in spans
        )

    letters, numbers, spaces = map(expand_class, (r"\p{L}", r"\p{N}", r"\s"))
    replacements = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    return re.sub(
        "|".join(map(re.escape, replacements)),
        lambda match: replacements[match[0]],
        pattern,
    )
