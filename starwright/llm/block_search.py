"""Top-k search over all rows as a block nested-loop join, with one (row shard, query block) pair per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.tasks import (
    Batches,
    list_view,
    map_batches,
    offsets_to_parent_indices,
)

SHARD_ROWS = 65_536
BLOCK_QUERIES = 2**20

# (query id, row indices, scores) for a query's top matches within one shard.
QueryResult = tuple[int, np.ndarray, np.ndarray]
ShardSearch = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[QueryResult]]

_QUERIES_PER_OUTPUT_BATCH = 4096


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    row_count: int,
    search: ShardSearch,
    k: int,
    score_type: str,
    highest_first: bool,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs have a long ``id`` and a ``vector``; ``rows`` may have extra columns. ``search`` receives a
    shard sorted by id, indexes it once, and streams a block of queries against it batch by batch. Each task
    therefore holds one shard and one batch in memory regardless of input size; nothing is broadcast.
    Queries are deduplicated by id, keeping the minimum vector. Score ties are broken by the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = rows.sparkSession
    num_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    num_shards = max(
        math.ceil(row_count / shard_rows),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )
    deduped_queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    block_id = F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    shard_id = F.pmod(
        F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(num_shards)
    )
    replicated_queries = deduped_queries.select(
        "*", block_id.alias("block"), F.lit(True).alias("is_query")
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
    replicated_rows = rows.select(
        "*", shard_id.alias("shard"), F.lit(False).alias("is_query")
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
    partitioned_df = replicated_rows.unionByName(
        replicated_queries, allowMissingColumns=True
    ).repartitionById(
        num_shards * num_blocks,
        (F.col("shard") * num_blocks + F.col("block")).cast("int"),
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    candidates_df = map_batches(
        partitioned_df.sortWithinPartitions("is_query"),
        partial(_search_cell, search),
        schema,
    )
    return merge_top_k(candidates_df, k, highest_first)


def merge_top_k(candidates_df: DataFrame, k: int, highest_first: bool) -> DataFrame:
    """Merge per-task results into each query's global top ``k``, breaking ties by the smaller id."""
    score_order = F.desc("score") if highest_first else F.asc("score")
    rank_window = Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    ranked_df = candidates_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``width``, whichever is larger."""
    values, offsets = list_view(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros(
        (len(offsets) - 1, np.diff(offsets).max(initial=width)), values.dtype
    )
    row_indices = offsets_to_parent_indices(offsets)
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = values
    return matrix


def least(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest costs, breaking ties by the lower index."""
    indices = np.arange(len(costs))
    if len(costs) > k:
        indices = indices[costs <= np.partition(costs, k - 1)[k - 1]]
    return indices[np.argsort(costs[indices], kind="stable")[:k]]


def _search_cell(search: ShardSearch, batches: Batches) -> Iterator[Sequence]:
    shard_batches = []
    for batch in batches:
        row_count = batch["is_query"].false_count
        shard_batches.append(batch.slice(0, row_count))
        if row_count < len(batch) and sum(map(len, shard_batches)):
            shard = pa.Table.from_batches(shard_batches).sort_by("id")
            shard_batches.clear()
            results = search(shard, chain([batch.slice(row_count)], batches))
            ids = shard["id"].to_numpy()
            while result_batch := list(islice(results, _QUERIES_PER_OUTPUT_BATCH)):
                query_ids, row_indices, scores = zip(*result_batch)
                counts = [len(matches) for matches in row_indices]
                yield np.repeat(query_ids, counts), ids[
                    np.concatenate(row_indices)
                ], np.concatenate(scores)
