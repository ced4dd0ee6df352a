"""Pack tokenized documents into training sequences using online, bounded-space best-fit bin packing.

Each task keeps a bounded number of sequences open. A piece goes into the open sequence that it fits most
tightly. If it fits none and the limit is reached, the fullest is evicted to make room. Sequences still
open when their task ends are repacked with best-fit decreasing, in groups of ``TASKS_PER_MERGE`` tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import Any, NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column
from starwright.llm.tasks import Batches, chunks, list_view, map_batches, store
from starwright.llm.tokenizing import WordCache

SEQUENCE_LENGTH = 2048
MAX_OPEN_SEQUENCES = 128
TASKS_PER_MERGE = 32

_ID_BYTES = 4
# The high bits of a sequence id hold its task id. Merge tasks count down from _MAX_TASK_ID to avoid collisions.
_TASK_ID_SHIFT = 33
_MAX_TASK_ID = 2**30 - 1


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, encoded as little-endian uint32."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenSequences:
    """Up to ``limit`` partially filled sequences, sorted by remaining capacity."""

    def __init__(self, length: int, limit: int) -> None:
        self._length, self._limit = length, limit
        self._open: list[tuple[int, int, list[Piece]]] = []
        self._arrivals = count()

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece using best fit and return the sequence it completes or evicts, if any."""
        best_fit = bisect_left(self._open, (piece.length,))
        capacity, _, pieces = (
            self._open.pop(best_fit)
            if best_fit < len(self._open)
            else (self._length, 0, [])
        )
        pieces.append(piece)
        if capacity == piece.length:
            return [pieces]
        evicted = [self._open.pop(0)[-1]] if len(self._open) == self._limit else []
        insort(self._open, (capacity - piece.length, next(self._arrivals), pieces))
        return evicted

    def leftovers(self) -> list[list[Piece]]:
        """Return the sequences that are still open."""
        return [pieces for _, _, pieces in self._open]


def pack_documents(
    documents: DataFrame,
    encoder: WordCache,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack the documents, and return one row per piece.

    Each document is encoded as its token ids followed by ``end_id``, and is split only if it exceeds the
    sequence length. Each output row has ``doc_id``, the piece's ``start`` and ``length`` within the
    document, the document's token count ``doc_tokens``, the token ``ids`` as little-endian uint32, the
    ``sequence_id``, and the piece's ``offset`` within that sequence.

    Every input row is treated as a document, even if its id is null or duplicated. A null or empty text
    encodes to just ``end_id``. Other columns are ignored, and an empty input returns no rows. Pieces are
    materialized before the leftovers are merged, so executor loss cannot cause a piece to be placed twice.
    """
    if length < 1 or open_sequences < 1:
        raise ValueError(
            "sequences need room for a token, and at least one must be open"
        )
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary, "
        "sequence_id long, offset long, leftover boolean"
    )
    pack_fn = partial(
        _pack_partition,
        spark.sparkContext.broadcast(encoder),
        end_id,
        length,
        open_sequences,
    )
    texts_df = documents.select(
        column(id_column).alias("doc_id"), column(text).alias("text")
    )
    task_id = F.shiftright("sequence_id", _TASK_ID_SHIFT)
    packed = store(
        spark, lambda: map_batches(texts_df, pack_fn, schema), last_task=F.max(task_id)
    )

    num_merge_tasks = (packed.metrics["last_task"] or 0) // TASKS_PER_MERGE + 1
    leftovers_df = packed.df.filter("leftover").repartitionById(
        num_merge_tasks, (task_id / TASKS_PER_MERGE).cast("int")
    )
    sorted_df = leftovers_df.sortWithinPartitions(
        F.desc("length"), "sequence_id", "offset"
    )
    merge_fn = partial(_merge_leftovers, length, open_sequences * TASKS_PER_MERGE)
    merged_df = map_batches(sorted_df.select(*Piece._fields), merge_fn, schema)
    return packed.df.filter("NOT leftover").unionByName(merged_df).drop("leftover")


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the piece ``offsets`` and the padded ``ids``.

    A sequence is padded to ``length`` unless its token count is a power of two, in which case it can be
    batched unpadded with other sequences of the same length.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    padded_ids = F.rpad(ids, length * _ID_BYTES, pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        F.when(_is_power_of_two(F.col("n_tokens")), ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


def _is_power_of_two(number: Column) -> Column:
    return F.bit_count(number) == 1


def _pack_partition(
    encoder: Broadcast, end_id: int, length: int, limit: int, batches: Batches
) -> Iterator:
    sequences = OpenSequences(length, limit)
    sequence_ids = count(TaskContext.get().partitionId() << _TASK_ID_SHIFT)
    for chunk in chunks(batches):
        ids, offsets = list_view(encoder.value.encode(chunk["text"]))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = (offsets + np.arange(len(offsets))).tolist()
        emitted = []
        for doc_id, doc_start, doc_end in zip(
            chunk["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for start in range(doc_start, doc_end, length):
                piece_ids = ids[start : min(start + length, doc_end)]
                piece = Piece(
                    doc_id,
                    start - doc_start,
                    len(piece_ids),
                    doc_end - doc_start,
                    piece_ids.tobytes(),
                )
                emitted += sequences.place(piece)
        yield _to_piece_columns(emitted, sequence_ids, leftover=False)
    yield _to_piece_columns(sequences.leftovers(), sequence_ids, leftover=True)


def _merge_leftovers(length: int, limit: int, batches: Batches) -> Iterator:
    sequences = OpenSequences(length, limit)
    sequence_ids = count(
        _MAX_TASK_ID - TaskContext.get().partitionId() << _TASK_ID_SHIFT
    )
    for batch in batches:
        pieces = (Piece(**row) for row in batch.to_pylist())
        emitted = [sequence for piece in pieces for sequence in sequences.place(piece)]
        yield _to_piece_columns(emitted, sequence_ids, leftover=False)
    yield _to_piece_columns(sequences.leftovers(), sequence_ids, leftover=False)


def _to_piece_columns(
    sequences: list[list[Piece]], sequence_ids: Iterator[int], leftover: bool
) -> Sequence:
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset, leftover))
            offset += piece.length
    return list(zip(*rows)) or [[]] * (len(Piece._fields) + 3)
