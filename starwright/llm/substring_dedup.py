"""Remove passages that repeat anywhere in a corpus, using prefix-partitioned suffix trees.

1. Prune suffixes that cannot repeat. Each window has a minimizer, a shorter n-gram that is the
   same for identical windows, so a window with a unique minimizer is itself unique.
2. Count the remaining suffixes by prefix, extending each prefix until its suffixes fit in a
   partition that one task can hold.
3. Build each partition's subtrees. Leaves under a node at window depth are repeated windows.
4. Merge overlapping repeated windows into maximal spans and remove them from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starwright.functions.cells import column, columns, sum_or_zero
from starwright.llm.parcels import BucketedRecords, RecordShuffle, compute_num_buckets
from starwright.llm.shared_fingerprints import shared_places
from starwright.llm.suffix_tree import (
    PrefixPartitioner,
    Subtrees,
    get_branch_depths,
    compute_leaf_labels,
    compute_prefix_fingerprints,
)
from starwright.llm.tasks import (
    Batches,
    binary_array,
    chunks,
    list_view,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    store,
    count_text_bytes,
    exclude_names,
)
from starwright.llm.words import Words, mix_hash, row_key, ngram_fingerprints
from starwright.sources.tables import SizedTable

WINDOW_WORDS = 35

_MAX_SEED_CANDIDATES = 16
_BYTES_PER_WORD = 5
_POSITION_DTYPE = np.dtype([("passage", "i8"), ("start", "i4")])
_RESULT_SCHEMA = StructType().add("n_words", LongType()).add("n_removed", LongType())


def remove_repeated_spans(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, deduplicated text, ``n_words`` and ``n_removed`` for every row.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere, in the
    same text or another. All occurrences are removed, including the first, along with their trailing
    whitespace; everything else is unchanged. A null text stays null and has zero words. Rows with null
    or duplicate ids are separate documents, so a duplicated row of at least ``window`` words is
    emptied. Result columns replace ``keep`` columns of the same name, and empty input returns no rows.
    ``documents`` is scanned four times, so pass a materialized table.
    """
    spans = find_repeated_spans(documents, window, id_column, text)
    bounds = F.flatten(F.sort_array(F.collect_set(F.array("start", "end"))))
    bounds_by_doc = spans.groupBy("key", "doc_id").agg(bounds.alias("bounds"))
    passthrough_schema = documents.select(
        *columns(exclude_names(keep, [text, *_RESULT_SCHEMA.names]))
    ).schema
    keyed_df = documents.select(
        row_key(id_column, text).alias("row_key"),
        column(id_column).alias("row_id"),
        column(text).alias("text"),
        *(
            column(name).alias(f"kept_{i}")
            for i, name in enumerate(passthrough_schema.names)
        ),
    )
    join_condition = [
        F.col("row_key") == F.col("key"),
        F.col("row_id").eqNullSafe(F.col("doc_id")),
    ]
    joined_df = keyed_df.join(bounds_by_doc, join_condition, "left").select(
        *keyed_df.columns[3:], "bounds", "text"
    )
    return map_batches(
        joined_df,
        _remove_spans,
        StructType([*passthrough_schema, documents.schema[text], *_RESULT_SCHEMA]),
    )


def find_repeated_spans(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the word spans ``[start, end)`` covered by repeated windows.

    Each span includes its row's ``doc_id`` and ``key`` (see :func:`row_key`). The result is materialized.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    texts = documents.select(
        row_key(id_column, text).alias("key"),
        column(id_column).alias("doc_id"),
        column(text).alias("text"),
    )

    def find_spans() -> DataFrame:
        passages = store(
            spark,
            partial(_find_candidate_passages, texts, window),
            suffixes=sum_or_zero("suffixes"),
        )
        return (
            _find_spans_in_passages(passages, window)
            .join(
                passages.df.select("passage", "key", "doc_id", "first_word"), "passage"
            )
            .select(
                "key",
                "doc_id",
                *((F.col("first_word") + F.col(n)).alias(n) for n in ("start", "end")),
            )
        )

    return store(spark, find_spans).df


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages covering every window whose minimizer occurs more than once."""
    num_candidates = min(_MAX_SEED_CANDIDATES, (window + 1) // 2)
    expected_minimizers = (
        count_text_bytes(texts) / _BYTES_PER_WORD * 2 / (num_candidates + 1)
    )
    sampler = partial(_select_minimizers, window, num_candidates)
    keyed_texts = texts.select("key", "text")
    shared_minimizers = store(
        texts.sparkSession,
        partial(shared_places, keyed_texts, sampler, expected_minimizers),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    passages = map_batches(
        texts.join(shared_minimizers.df, "key").select(
            "key", "doc_id", "places", "text"
        ),
        partial(_extract_passages, window, num_candidates),
        f"key long, doc_id {id_type}, first_word long, suffixes long, text binary",
    )
    return passages.withColumn("passage", F.monotonically_increasing_id())


def _select_minimizers(
    window: int, choices: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the leftmost n-gram with the smallest fingerprint among each window's first ``choices``."""
    words = Words.of(texts)
    fingerprints = ngram_fingerprints(words.fingerprints(), window - choices + 1)
    min_hashes = fingerprints
    min_positions = np.arange(len(fingerprints), dtype=np.int32)
    covered = 1
    while covered < choices:
        shift = min(covered, choices - covered)
        shifted = np.roll(min_hashes, -shift)
        min_positions = np.where(
            shifted < min_hashes, np.roll(min_positions, -shift), min_positions
        )
        min_hashes = np.minimum(shifted, min_hashes)
        covered += shift
    window_minimizers = min_positions[words.window_starts(window)]
    minimizers = window_minimizers[run_offsets(window_minimizers)[:-1]]
    rows = np.searchsorted(words.offsets, minimizers, "right") - 1
    return rows, minimizers - words.offsets[rows], mix_hash(fingerprints[minimizers])


def _extract_passages(
    window: int, choices: int, batches: Batches
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        words = Words.of(chunk["text"])
        positions, offsets = list_view(chunk["places"])
        rows = offsets_to_parent_indices(offsets)
        starts, last_starts = np.maximum(positions - choices + 1, 0), np.minimum(
            positions, words.counts[rows] - window
        )
        rows, starts, last_starts = (
            values[starts <= last_starts] for values in (rows, starts, last_starts)
        )
        rows, starts, ends = _merge_intervals(rows, starts, last_starts + 1)
        byte_starts = words.starts[words.offsets[rows] + starts]
        byte_ends = words.ends[words.offsets[rows] + ends + window - 2]
        passages = binary_array(
            words.data[ranges(byte_starts, byte_ends)],
            lengths_to_offsets(byte_ends - byte_starts),
        )
        yield chunk["key"].take(rows), chunk["doc_id"].take(
            rows
        ), starts, ends - starts, passages


def _find_spans_in_passages(passages: SizedTable, window: int) -> DataFrame:
    spark = passages.df.sparkSession
    num_suffixes = passages.metrics["suffixes"]
    texts = passages.df.select("passage", "text")
    num_partitions = compute_num_buckets(spark, num_suffixes)
    partitioner = spark.sparkContext.broadcast(
        _plan_prefix_partitions(texts, window, num_suffixes, num_partitions)
    )
    label_length = len(get_branch_depths(window)) + 1
    leaf_dtype = np.dtype(
        [
            ("label", "u4", (label_length,)),
            ("passage", "i8"),
            ("start", "i4"),
            ("repeats", "?"),
        ]
    )
    leaves = RecordShuffle.of(
        texts,
        partial(_emit_leaves, window, partitioner, leaf_dtype),
        leaf_dtype,
        num_partitions,
    )
    repeated = leaves.forward(
        partial(_find_repeated_leaves, window, num_partitions), _POSITION_DTYPE
    )
    return repeated.deliver(
        partial(_merge_windows, window), "passage long, start long, end long"
    )


def _plan_prefix_partitions(
    texts: DataFrame, window: int, num_suffixes: int, num_partitions: int
) -> PrefixPartitioner:
    """Build a partitioner by finding, in one pass, every prefix that would fill half a partition.

    Each chunk reports the prefixes whose local frequency is at least half that threshold, and the
    summed counts are compared with the other half. At most four prefixes per partition and depth
    can qualify, regardless of the corpus.
    """
    min_frequency = 1 / (4 * num_partitions)
    counts = map_batches(
        texts,
        partial(_count_prefixes, window, min_frequency),
        "prefix long, count long",
    )
    totals = counts.groupBy("prefix").agg(F.sum("count").alias("count"))
    frequent = (
        totals.filter(F.col("count") >= min_frequency * num_suffixes)
        .select("prefix")
        .toArrow()["prefix"]
    )
    return PrefixPartitioner(
        num_partitions, np.sort(frequent.to_numpy().view(np.uint64))
    )


def _count_prefixes(window: int, share: float, batches: Batches) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        starts, prefixes = compute_prefix_fingerprints(Words.of(chunk["text"]), window)
        unique_prefixes, counts = np.unique(prefixes, return_counts=True)
        is_frequent = counts >= max(2, share * len(starts))
        yield unique_prefixes[is_frequent].view(np.int64), counts[is_frequent]


def _emit_leaves(
    window: int, partition: Broadcast, leaf: np.dtype, batches: Batches
) -> Iterator[BucketedRecords]:
    for chunk in chunks(batches):
        words = Words.of(chunk["text"])
        starts, prefixes = compute_prefix_fingerprints(words, window)
        rows = words.text_of_word()[starts]
        leaves = np.empty(len(starts), leaf)
        leaves["passage"], leaves["start"] = (
            chunk["passage"].to_numpy()[rows],
            starts - words.offsets[rows],
        )
        partition_ids, is_repeated = partition.value.route(prefixes)
        leaves["label"], leaves["repeats"] = compute_leaf_labels(prefixes), is_repeated
        partition_ids[is_repeated] = (leaves["passage"] + leaves["start"] // 1024)[
            is_repeated
        ] % partition.value.groups
        yield partition_ids, leaves


def _find_repeated_leaves(
    window: int, buckets: int, leaves: np.ndarray
) -> BucketedRecords:
    """Return the positions of a partition's repeated windows, bucketed by passage."""
    subtrees = Subtrees(leaves["label"], get_branch_depths(window))
    is_repeated = leaves["repeats"].copy()
    is_repeated[subtrees.leaves[ranges(*subtrees.deep_nodes(window))]] = True
    positions = leaves[list(_POSITION_DTYPE.names)][is_repeated].astype(_POSITION_DTYPE)
    return (
        mix_hash(positions["passage"].astype(np.uint64)) % np.uint64(buckets),
        positions,
    )


def _merge_windows(window: int, places: np.ndarray) -> Sequence:
    places = places[np.lexsort((places["start"], places["passage"]))]
    starts = places["start"].astype(np.int64)
    return _merge_intervals(places["passage"], starts, starts + window)


def _merge_intervals(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping intervals per key. Starts and ends must both be sorted within a key."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (starts[1:] > ends[:-1])
    return keys[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(batches: Batches) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        *passthrough, bounds, texts = chunk.columns
        words = Words.of(texts)
        positions, offsets = list_view(bounds)
        rows = offsets_to_parent_indices(offsets)[::2]
        starts = words.offsets[rows] + positions[::2].astype(np.int64)
        ends = words.offsets[rows] + positions[1::2].astype(np.int64)
        rows, starts, ends = _merge_intervals(rows, starts, np.maximum.accumulate(ends))

        next_word_starts = np.append(words.starts, len(words.data))[ends]
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(next_word_starts, words.text_offsets[rows + 1])
        remaining_bytes = np.delete(words.data, ranges(byte_starts, byte_ends))
        lengths = np.diff(words.text_offsets) - np.bincount(
            rows, byte_ends - byte_starts, len(texts)
        ).astype(int)
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        deduplicated = binary_array(remaining_bytes, lengths_to_offsets(lengths)).take(
            pa.array(np.arange(len(texts)), mask=is_null)
        )
        yield *passthrough, deduplicated, words.counts, np.bincount(
            rows, ends - starts, len(texts)
        ).astype(int)
