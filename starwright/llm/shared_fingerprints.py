"""Find the positions in a corpus whose fingerprint occurs more than once.

Most of a corpus is unique, so both deduplicators use this as a prefilter before their more
expensive stages. Fingerprint or row key collisions can cause false positives, never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.llm.parcels import BucketedRecords, RecordShuffle, compute_num_buckets
from starwright.llm.tasks import Batches, chunks, isin_sorted, list_array, run_offsets
from starwright.operators.lookup import materialize_unless_scan

Sampler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "u8"), ("key", "i8"), ("place", "i4"), ("shared", "?")]
)
_POSITION_DTYPE = np.dtype([("key", "i8"), ("place", "i4")])


def shared_places(
    keyed_texts: DataFrame, sample: Sampler, expected_marks: float
) -> DataFrame:
    """Return ``key`` and sorted positions (``places``) for each text with a non-unique fingerprint.

    ``keyed_texts`` has a long key column and a text column. Given a chunk of texts, ``sample``
    returns the row index, position within the row and fingerprint of each sampled occurrence.

    A fingerprint seen twice in a chunk is already known to be shared. The task sends one
    representative to the fingerprint's bucket and the other occurrences to chunk-specific buckets,
    which avoids skew even if a passage appears in a third of the corpus. A retried task must pick the
    same representatives, so shuffled input, whose order is nondeterministic, is materialized first.
    """
    num_buckets = compute_num_buckets(keyed_texts.sparkSession, expected_marks)
    occurrences = RecordShuffle.of(
        materialize_unless_scan(keyed_texts),
        partial(_emit_occurrences, sample, num_buckets),
        _OCCURRENCE_DTYPE,
        num_buckets,
    )
    positions = occurrences.forward(
        partial(_find_shared_occurrences, num_buckets), _POSITION_DTYPE
    )
    return positions.deliver(_group_positions_by_text, "key long, places array<int>")


def _emit_occurrences(
    sample: Sampler, buckets: int, batches: Batches
) -> Iterator[BucketedRecords]:
    known_shared = np.empty(0, np.uint64)
    for chunk in chunks(batches):
        keys, texts = chunk.columns
        rows, positions, fingerprints = sample(texts)
        order = np.argsort(fingerprints)
        offsets = run_offsets(fingerprints[order])
        first_indices = order[offsets[:-1]]
        counts = np.diff(offsets)
        is_new = ~isin_sorted(fingerprints[first_indices], known_shared)
        is_shared = (counts > 1) | ~is_new
        known_shared = np.sort(
            np.concatenate(
                [known_shared, fingerprints[first_indices[is_new & is_shared]]]
            )
        )

        occurrences = np.zeros(len(rows), _OCCURRENCE_DTYPE)
        occurrences["key"], occurrences["place"] = keys.to_numpy()[rows], positions
        occurrences["shared"][order] = np.repeat(is_shared, counts)
        representatives = first_indices[is_new]
        occurrences["fingerprint"][representatives] = fingerprints[representatives]
        bucket_ids = np.arange(len(rows)) // 1024 + int(keys[0].as_py() % buckets)
        bucket_ids[representatives] = fingerprints[representatives] % np.uint64(buckets)
        yield bucket_ids % buckets, occurrences


def _find_shared_occurrences(buckets: int, marks: np.ndarray) -> BucketedRecords:
    order = np.argsort(marks["fingerprint"])
    counts = np.diff(run_offsets(marks["fingerprint"][order]))
    shared = marks[order[marks["shared"][order] | np.repeat(counts > 1, counts)]]
    positions = _deduplicate_positions(
        shared[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE)
    )
    return positions["key"] % buckets, positions


def _group_positions_by_text(places: np.ndarray) -> Sequence:
    places = _deduplicate_positions(places)
    offsets = run_offsets(places["key"])
    return places["key"][offsets[:-1]], list_array(places["place"].copy(), offsets)


def _deduplicate_positions(places: np.ndarray) -> np.ndarray:
    """Sort and deduplicate positions, so heavily duplicated rows do not inflate the output."""
    places = places[np.lexsort((places["place"], places["key"]))]
    return places[run_offsets(places)[:-1]]
