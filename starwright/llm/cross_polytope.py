"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015). Each hash rotates a vector with three rounds of sign flips and Hadamard transforms and
returns the nearest signed axis. Queries also probe the next-nearest axes, and the candidates from all
hash tables are reranked by exact distance.

Small query sets are replicated to every shard, so each row is shuffled once. With many queries and shards,
routing is used instead: a row is sent to its bucket in each table, and a query only to the buckets it probes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cells import column, is_finite
from starwright.llm.block_search import (
    SHARD_ROWS,
    QueryResult,
    to_padded_matrix,
    search_in_blocks,
)
from starwright.llm.bucket_search import search_buckets, rerank
from starwright.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    map_column,
    lengths_to_offsets,
    ranges,
    store,
)

log = logging.getLogger(__name__)

NUM_TABLES = 32
TARGET_RECALL = 0.97
TUNING_QUERIES = 128
TUNING_ROWS = 2_048
MAX_HASHES = 3

_SIGN_FLIP_ROUNDS = 3
_ROTATION_BATCH_VALUES = 2**20
_PROBES_PER_BATCH = 2**20
# Approximate cost of computing and looking up one probe, in units of reranked rows.
_PROBE_COST = 16


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """Hashes vectors of size ``dimension`` to ``tables`` keys, each combining ``hashes`` signed axes."""

    dimension: int
    tables: int = NUM_TABLES
    hashes: int = 1
    seed: int = 0

    @property
    def width(self) -> int:
        """The dimension, rounded up to a power of two."""
        return 1 << max(self.dimension - 1, 0).bit_length()

    @property
    def buckets(self) -> int:
        """The number of buckets per hash table."""
        return (2 * self.width) ** self.hashes

    @property
    def table_starts(self) -> np.ndarray:
        """Per-table key offsets that make bucket ids unique across tables."""
        return np.arange(self.tables) * self.buckets

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash key in each table."""
        key_batches = []
        for rotated in self._rotations(vectors):
            axis = np.abs(rotated).argmax(axis=-1)
            is_negative = np.take_along_axis(rotated, axis[..., None], -1)[..., 0] < 0
            key_batches.append(
                (axis + self.width * is_negative)
                @ (2 * self.width) ** np.arange(self.hashes)[::-1]
            )
        return np.concatenate(key_batches)

    def probes(self, vectors: np.ndarray, num_probes: int) -> Iterator[np.ndarray]:
        """For each vector, yield the ``num_probes`` keys per table most likely to hold neighbours, best first."""
        for rotated in self._rotations(vectors):
            signed = np.concatenate([rotated, -rotated], axis=-1)
            costs = (signed.max(axis=-1, keepdims=True) - signed) ** 2
            keys = np.zeros((*costs.shape[:2], 1), np.int64)
            total_costs = np.zeros(keys.shape, np.float32)
            for hash_idx in range(self.hashes):
                candidate_costs = (
                    total_costs[..., None] + costs[:, :, hash_idx, None, :]
                ).reshape(*keys.shape[:2], -1)
                best_idx = np.argsort(candidate_costs, axis=-1)[..., :num_probes]
                prefix_idx, axis = np.divmod(best_idx, 2 * self.width)
                keys = np.take_along_axis(keys, prefix_idx, -1) * 2 * self.width + axis
                total_costs = np.take_along_axis(candidate_costs, best_idx, -1)
            yield from keys

    def _rotations(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of normalized, rotated vectors with axes (vector, table, hash, component)."""
        shape = (_SIGN_FLIP_ROUNDS, self.width, 1, self.tables * self.hashes)
        sign_flips = np.random.default_rng(self.seed).choice(
            np.array([-1, 1], np.float32), shape
        )
        batch_size = max(1, _ROTATION_BATCH_VALUES // sign_flips[0].size)
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            batch = batch / np.abs(batch).max(axis=1, keepdims=True)
            rotated = np.zeros((self.width, len(batch), 1), np.float32)
            rotated[: batch.shape[1], :, 0] = (
                batch / np.linalg.norm(batch, axis=1, keepdims=True)
            ).T
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            yield np.moveaxis(rotated, 0, -1).reshape(
                len(batch), self.tables, self.hashes, self.width
            )


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, in place and in O(n log n) time."""
    width = len(values)
    for level in range(width.bit_length() - 1):
        pairs = values.reshape(width >> level + 1, 2, -1)
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] *= -2
        pairs[:, 1] += pairs[:, 0]
    values *= width**-0.5
    return values


class ShardHashTables:
    """In-memory LSH tables for one shard."""

    def __init__(
        self, hasher: CrossPolytopeHasher, vectors: np.ndarray, keys: np.ndarray
    ) -> None:
        self.vectors = vectors
        self._wider_spans = [
            (2 * hasher.width) ** num_dropped
            for num_dropped in range(1, hasher.hashes + 1)
        ]
        self._table_starts = hasher.table_starts
        entries = (keys + self._table_starts).ravel()
        order = np.argsort(entries)
        self._entries = entries[order]
        self._rows = order // hasher.tables

    def candidates(
        self, probes: np.ndarray, is_eligible: np.ndarray, min_candidates: int = 0
    ) -> np.ndarray:
        """Return the indices of eligible rows in any probed bucket.

        While there are fewer than ``min_candidates``, each table's first probe is widened to a prefix
        match by dropping trailing hashes from its key.
        """
        keys = probes + self._table_starts[:, None]
        is_matched = np.zeros(len(is_eligible), bool)
        is_matched[self._rows_between(keys.ravel(), 1)] = True
        for span, table in product(self._wider_spans, range(len(keys))):
            if np.count_nonzero(is_matched & is_eligible) >= min_candidates:
                break
            is_matched[self._rows_between(keys[table, :1] // span * span, span)] = True
        return np.flatnonzero(is_matched & is_eligible)

    def _rows_between(self, start_keys: np.ndarray, span: int) -> np.ndarray:
        return self._rows[
            ranges(*np.searchsorted(self._entries, [start_keys, start_keys + span]))
        ]


@dataclass(frozen=True)
class TuningResult:
    """A hasher, the ``probes`` per table needed for the target recall, and the ``share`` of rows they match."""

    hasher: CrossPolytopeHasher
    probes: int
    share: float

    def favours_routing(self, queries: int, row_count: int, shard_rows: int) -> bool:
        """Return whether routing by bucket shuffles fewer vectors than replicating queries to every shard."""
        return (
            self.hasher.tables * (row_count + queries * self.probes)
            < row_count + queries * row_count / shard_rows
        )

    @classmethod
    def cheapest(
        cls,
        queries: np.ndarray,
        neighbours: Sequence[np.ndarray],
        sample: np.ndarray,
        shard_rows: int,
        hashers: Iterable[CrossPolytopeHasher],
        target_recall: float,
    ) -> TuningResult:
        """Select the hasher and probe count that reach ``target_recall`` at the lowest cost per shard."""
        best = None
        min_cost = np.inf
        all_eligible = np.ones(len(sample), bool)
        for hasher in hashers:
            true_keys = np.split(
                hasher.keys(np.concatenate(neighbours)),
                np.cumsum(list(map(len, neighbours))),
            )
            num_probes = 1
            while (
                cost := _PROBE_COST * hasher.tables * hasher.hashes * num_probes
            ) < min_cost:
                query_probes = list(hasher.probes(queries, num_probes))
                hits = [
                    (keys[:, :, None] == probes).any(axis=(1, 2))
                    for keys, probes in zip(true_keys, query_probes)
                ]
                if (
                    np.concatenate(hits).mean() >= target_recall
                    or num_probes >= hasher.buckets
                ):
                    tables = ShardHashTables(hasher, sample, hasher.keys(sample))
                    selectivity = np.mean(
                        [
                            len(tables.candidates(probes, all_eligible))
                            for probes in query_probes
                        ]
                    ) / len(sample)
                    if cost + selectivity * shard_rows < min_cost:
                        best = cls(hasher, num_probes, float(selectivity))
                        min_cost = cost + selectivity * shard_rows
                    break
                num_probes += (num_probes + 2) // 3
        return best


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tables: int = NUM_TABLES,
    num_hashes: int | None = None,
    target_recall: float = TARGET_RECALL,
    shard_rows: int = SHARD_ROWS,
    routed: bool | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and the distance ``score``.

    Every corpus row is indexed, and bucket sizes are not capped. The search is tuned once: one pass finds
    the exact neighbours of up to 128 queries, then the cheapest ``num_hashes`` per key and probe count
    that reach ``target_recall`` are selected, with cost estimated on up to 2,048 rows. Closer neighbours
    therefore lead to smaller buckets. A query with fewer than ``k`` candidates in a shard widens its probes.
    Empty input returns no rows. ``routed`` controls whether probes are routed to their buckets' tasks; by
    default, the strategy that shuffles less is used. Both compare a query with every row in its probed buckets.

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Duplicate corpus rows
    are separate candidates; duplicate queries are deduplicated. Shorter vectors are zero-padded. Rows with
    a null id are dropped, as are vectors that are null, all zero, or contain a null or non-finite component.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            column(id_column).cast("long"), column(vector_column).cast("array<double>")
        )
        # forall returns null for a null component, so the filter drops that row.
        is_valid_vector = F.forall("vector", is_finite) & F.exists(
            "vector", lambda x: x != 0
        )
        return typed_df.toDF("id", "vector").filter(
            F.col("id").isNotNull() & is_valid_vector
        )

    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = select_valid_vectors(queries), select_valid_vectors(corpus)
    combined_df = corpus.withColumn("is_row", F.lit(True)).unionByName(
        queries.withColumn("is_row", F.lit(False))
    )
    stats_df = combined_df.agg(
        F.count_if(~F.col("is_row")), F.count_if("is_row"), F.max(F.size("vector"))
    )
    query_count, row_count, dimension = stats_df.first()
    hash_counts = range(1, MAX_HASHES + 1) if num_hashes is None else [num_hashes]
    hashers = [
        CrossPolytopeHasher(dimension or 1, tables, count) for count in hash_counts
    ]
    tuning = _tune_hasher(
        queries, corpus, k, min(row_count, shard_rows), hashers, target_recall
    )
    log.info("%s", tuning)
    indexed_df = map_column(
        corpus,
        "vector",
        partial(_hash_rows, tuning.hasher),
        "keys array<long>",
        corpus.columns,
    )
    search_fn = partial(_search_shard, tuning, k)

    def search_all_shards(queries_df: DataFrame) -> DataFrame:
        return search_in_blocks(
            queries_df, indexed_df, row_count, search_fn, k, "double", False, shard_rows
        )

    if routed is None:
        routed = tuning.favours_routing(query_count, row_count, shard_rows)
    if not routed:
        return search_all_shards(queries)
    results_df = store(
        corpus.sparkSession,
        lambda: _search_routed(queries, indexed_df, tuning, k, shard_rows),
    ).df
    complete_ids = results_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    incomplete = store(
        corpus.sparkSession,
        lambda: queries.join(complete_ids.hint("merge"), "id", "left_anti"),
    )
    if not incomplete.row_count:
        return results_df
    retry_ids = incomplete.df.select(F.col("id").alias("query_id")).distinct()
    return results_df.join(retry_ids.hint("merge"), "query_id", "left_anti").union(
        search_all_shards(incomplete.df)
    )


def _search_routed(
    queries: DataFrame,
    indexed_df: DataFrame,
    tuning: TuningResult,
    k: int,
    cell_rows: int,
) -> DataFrame:
    buckets = F.transform(
        "keys", lambda key, table: key + table.cast("long") * tuning.hasher.buckets
    )
    deduplicated_df = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    schema = "id long, vector array<double>, buckets array<long>"
    probes_df = map_batches(deduplicated_df, partial(_probe, tuning), schema)
    return search_buckets(
        probes_df,
        indexed_df.select("id", "vector", buckets.alias("buckets")),
        k,
        cell_rows,
    )


def _probe(tuning: TuningResult, batches: Batches) -> Iterator[Sequence]:
    hasher = tuning.hasher
    chunk_size = max(1, _PROBES_PER_BATCH // (hasher.tables * tuning.probes))
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        query_probes = hasher.probes(
            to_padded_matrix(chunk["vector"], hasher.dimension), tuning.probes
        )
        buckets = [
            (keys + hasher.table_starts[:, None]).ravel() for keys in query_probes
        ]
        yield *chunk.columns, list_array(
            np.concatenate(buckets), lengths_to_offsets(list(map(len, buckets)))
        )


def _tune_hasher(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int,
    hashers: Sequence[CrossPolytopeHasher],
    target_recall: float,
) -> TuningResult:
    dimension = hashers[0].dimension
    query_sample = (
        queries.orderBy(F.xxhash64("id"), "vector").limit(TUNING_QUERIES).toArrow()
    )
    ids = query_sample["id"].to_numpy()
    vectors = to_padded_matrix(query_sample["vector"], dimension)
    schema = "query long, id long, distance double, vector array<double>"
    candidates_df = map_batches(
        corpus, partial(_brute_force_search, ids, vectors, k), schema
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    ground_truth = (
        candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()
    )
    if not len(ground_truth):
        return TuningResult(hashers[0], 1, 1.0)
    query_idx = ground_truth["query"].to_numpy()
    true_vectors = to_padded_matrix(ground_truth["vector"], dimension)
    neighbours = [true_vectors[query_idx == i] for i in range(len(ids))]
    sample = to_padded_matrix(
        corpus.orderBy(F.hash("id"), "id").limit(TUNING_ROWS).toArrow()["vector"],
        dimension,
    )
    return TuningResult.cheapest(
        vectors, neighbours, sample, shard_rows, hashers, target_recall
    )


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Batches
) -> Iterator[Sequence]:
    for batch in batches if len(ids) else ():
        vectors = to_padded_matrix(batch["vector"], queries.shape[1])
        distances = np.square(vectors).sum(axis=1) - 2 * queries @ vectors.T
        distances[ids[:, None] == batch["id"].to_numpy()] = np.inf
        top_k = np.argpartition(distances, min(k, len(batch)) - 1)[:, :k]
        query_idx, top_k_idx = np.nonzero(
            np.take_along_axis(distances, top_k, 1) < np.inf
        )
        row_idx = top_k[query_idx, top_k_idx]
        yield query_idx, batch["id"].take(row_idx), distances[
            query_idx, row_idx
        ], batch["vector"].take(row_idx)


def _hash_rows(hasher: CrossPolytopeHasher, vectors: pa.Array) -> Sequence:
    keys = hasher.keys(to_padded_matrix(vectors))
    return [list_array(keys.ravel(), np.arange(len(keys) + 1) * hasher.tables)]


def _search_shard(
    tuning: TuningResult, k: int, shard: pa.Table, queries: Iterable[pa.RecordBatch]
) -> Iterator[QueryResult]:
    hasher = tuning.hasher
    ids = shard["id"].to_numpy()
    tables = ShardHashTables(
        hasher,
        to_padded_matrix(shard["vector"], hasher.dimension),
        to_padded_matrix(shard["keys"]),
    )
    for batch in queries:
        vectors = to_padded_matrix(batch["vector"], hasher.dimension)
        for query_id, query, probes in zip(
            batch["id"].to_numpy(), vectors, hasher.probes(vectors, tuning.probes)
        ):
            yield query_id, *rerank(
                tables.vectors, query, tables.candidates(probes, ids != query_id, k), k
            )
