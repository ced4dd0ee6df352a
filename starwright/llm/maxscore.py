"""Exact top-k inner product search, with MaxScore pruning in each shard (Turtle and Flood, 1995).

Each vector dimension is treated as a term and each non-zero weight as a posting. Weights are integers,
so score bounds and ties are exact. Negative weights are supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column
from starwright.llm.block_search import (
    SHARD_ROWS,
    QueryResult,
    least,
    to_padded_matrix,
    search_in_blocks,
)
from starwright.llm.integer_vectors import (
    SCORE_LIMIT,
    check_score_overflow,
    has_no_nulls,
)

# Queries whose bounds could sum to this value or more use arbitrary-precision integers to avoid overflow.
_INT64_SAFE_BOUND = 2.0**62
_SEED_TERMS = 4


class ShardPostings:
    """Inverted index for one shard: each term's sorted row indices, weights, and min and max weight."""

    def __init__(self, weights: np.ndarray, k: int) -> None:
        self._vectors, self._k = weights, k
        self._rows = [np.flatnonzero(term_weights) for term_weights in weights.T]
        self._weights = [
            term_weights[rows] for term_weights, rows in zip(weights.T, self._rows)
        ]
        self._highest = weights.max(axis=0, initial=0)
        self._lowest = weights.min(axis=0, initial=0)
        self._magnitudes = np.maximum(
            self._highest.astype(float), -self._lowest.astype(float)
        )
        rows_by_weight = np.argsort(weights, axis=0)
        self._heads = rows_by_weight[-k - 1 :].T
        self._tails = rows_by_weight[: k + 1].T

    def top(
        self, query: np.ndarray, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` eligible rows and their scores, breaking ties by lower row index."""
        if np.abs(query.astype(float)) @ self._magnitudes >= _INT64_SAFE_BOUND:
            query = query.astype(object)
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        seeds = [
            (self._heads if query[term] > 0 else self._tails)[term]
            for term in terms[-_SEED_TERMS:]
        ]
        threshold = self._kth_score(
            query, np.unique(np.concatenate([*seeds, np.arange(0)])), is_eligible
        )

        # Terms whose upper bounds sum to less than the threshold are non-essential:
        # a row that matches only those terms cannot reach the top k.
        cum_bounds = np.cumsum(upper_bounds[terms])
        num_non_essential = np.count_nonzero(cum_bounds < threshold)
        scores = np.zeros(len(is_eligible), query.dtype)
        is_candidate = np.full(len(is_eligible), threshold <= 0)
        for term in terms[num_non_essential:]:
            scores[self._rows[term]] += query[term, None] * self._weights[term]
            is_candidate[self._rows[term]] = True
        rows = np.flatnonzero(is_candidate & is_eligible)
        scores = scores[rows]
        threshold = max(
            threshold,
            self._kth_score(query, rows[least(-scores, 4 * self._k)], is_eligible),
        )

        for term, remaining_bound in zip(
            terms[:num_non_essential][::-1], cum_bounds[:num_non_essential][::-1]
        ):
            is_competitive = scores + remaining_bound >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            scores += query[term, None] * self._probe(term, rows)
        top_k = least(-scores, self._k)
        return rows[top_k], np.clip(scores[top_k], -SCORE_LIMIT, SCORE_LIMIT).astype(
            np.int64
        )

    def _kth_score(
        self, query: np.ndarray, rows: np.ndarray, is_eligible: np.ndarray
    ) -> float:
        """Return a lower bound on the final ``k``-th best score by fully scoring a few candidate rows."""
        scores = np.sort(self._vectors[rows[is_eligible[rows]]] @ query)
        return scores[-self._k] if len(scores) >= self._k else -np.inf

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        posting_rows = self._rows[term]
        if not len(posting_rows):
            return np.zeros(len(rows), np.int64)
        positions = np.minimum(
            np.searchsorted(posting_rows, rows), len(posting_rows) - 1
        )
        return self._weights[term][positions] * (posting_rows[positions] == rows)


def find_top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "weights",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and an integer vector. Ties are broken by the smaller id, and corpus
    rows with the query's own id are excluded. Duplicate corpus rows count as separate candidates, while
    duplicate queries are deduplicated. Shorter vectors are zero-padded. Rows with a null id, a null
    vector or a null element are ignored. An empty input returns no rows. Weights may have any magnitude;
    an error is raised only if a score that would be returned overflows 64 bits.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            column(id_column).cast("long"), column(vector).cast("array<long>")
        )
        return typed_df.toDF("id", "vector").filter(
            F.col("id").isNotNull() & has_no_nulls(F.col("vector"))
        )

    search_fn = partial(_search_shard, k)
    results_df = search_in_blocks(
        select_valid_vectors(queries),
        select_valid_vectors(corpus),
        corpus.count(),
        search_fn,
        k,
        "long",
        True,
        shard_rows,
    )
    return results_df.withColumn("score", check_score_overflow(F.col("score")))


def _search_shard(
    k: int, shard: pa.Table, queries: Iterable[pa.RecordBatch]
) -> Iterator[QueryResult]:
    weights = to_padded_matrix(shard["vector"])
    ids = shard["id"].to_numpy()
    postings = ShardPostings(weights, k)
    dim = weights.shape[1]
    for batch in queries:
        for query_id, query in zip(
            batch["id"].to_numpy(), to_padded_matrix(batch["vector"], dim)[:, :dim]
        ):
            yield query_id, *postings.top(query, ids != query_id)
