"""Nearest-neighbor search over hash buckets: each probe is shuffled only to the tasks that hold its bucket.

Shuffle size scales with the sum of rows and queries rather than their product. A skewed bucket with too many
rows or probes for one task is split into a grid of cells, so that each (probe, row) pair lands in exactly one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.block_search import merge_top_k, least, to_padded_matrix
from starwright.llm.tasks import (
    Batches,
    map_batches,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    iter_runs,
)
from starwright.operators.lookup import lookup
from starwright.session import get_shuffle_partitions
from starwright.sources.tables import materialize


def search_buckets(
    queries: DataFrame, rows: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and distance ``score`` for the top ``k`` in each query's buckets.

    Both inputs have a long ``id``, a ``vector`` and an array of ``buckets``; query ids must be unique.
    A row matches once even if it shares several buckets with a query, and rows with the query's id are excluded.
    Each task holds about ``cell_rows`` vectors. Ties are broken by the smaller id.
    """
    combined_df = rows.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    tagged = materialize(
        combined_df.withColumn("tag", F.monotonically_increasing_id()),
        n=F.sum(F.size("buckets")),
    )
    entries_df = tagged.df.withColumn("bucket", F.explode("buckets")).drop("buckets")
    num_partitions = max(
        math.ceil((tagged.metrics["n"] or 0) / cell_rows),
        get_shuffle_partitions(rows.sparkSession),
    )
    partitioned_df = assign_cells(entries_df, cell_rows).repartition(
        num_partitions, "cell"
    )
    schema = "query_id long, vec_id long, tag long, score double"
    candidates_df = map_batches(partitioned_df, partial(_search_cells, k), schema)
    deduped_df = candidates_df.groupBy("query_id", "vec_id", "tag").agg(
        F.min("score").alias("score")
    )
    return merge_top_k(deduped_df, k, highest_first=False)


def assign_cells(entries_df: DataFrame, cell_rows: int) -> DataFrame:
    """Replace ``bucket`` with a salted ``cell`` key that has up to about ``cell_rows`` rows and as many probes."""

    def count_splits(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / cell_rows)

    is_query = F.col("is_query")
    num_shards = F.col("shards")
    num_blocks = F.col("blocks")
    grid_sizes_df = entries_df.groupBy("bucket").agg(
        count_splits(~is_query).alias("shards"), count_splits(is_query).alias("blocks")
    )
    skewed_buckets = materialize(
        grid_sizes_df.filter((num_shards > 1) | (num_blocks > 1))
    )
    joined_df = lookup(entries_df, skewed_buckets, "bucket", "left").fillna(
        1, ["shards", "blocks"]
    )
    shard_id, block_id = (
        F.pmod(F.xxhash64("tag"), count) for count in (num_shards, num_blocks)
    )
    query_salts = F.sequence(block_id, num_shards * num_blocks - 1, num_blocks)
    row_salts = F.sequence(shard_id * num_blocks, (shard_id + 1) * num_blocks - 1)
    salted_df = joined_df.filter(num_shards * num_blocks > 0).withColumn(
        "place", F.explode(F.when(is_query, query_salts).otherwise(row_salts))
    )
    cell_key = F.xxhash64("bucket", "place")
    return salted_df.withColumn("cell", cell_key).drop(
        "bucket", "place", "shards", "blocks"
    )


def rerank(
    vectors: np.ndarray, query: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and Euclidean distances of the ``k`` nearest candidates, breaking ties by input order."""
    differences = vectors[candidates]
    differences -= query
    distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    top_k = least(distances, k)
    return candidates[top_k], distances[top_k]


def _search_cells(k: int, batches: Batches) -> Iterator[Sequence]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    table = pa.Table.from_batches(buffered_batches).sort_by(
        [(key, "ascending") for key in ("is_query", "id", "tag")]
    )
    buffered_batches.clear()
    ids, tags, cells = (table[name].to_numpy() for name in ("id", "tag", "cell"))
    vectors = to_padded_matrix(table["vector"])
    row_count = len(table) - pc.sum(table["is_query"]).as_py()
    # A row can reach this partition through several buckets; map its duplicates to the first occurrence.
    tag_offsets = run_offsets(tags)
    cell_order = np.argsort(cells[:row_count])
    canonical_indices = tag_offsets[offsets_to_parent_indices(tag_offsets)][cell_order]
    starts, ends = (
        np.searchsorted(cells[cell_order], cells[row_count:], side)
        for side in ("left", "right")
    )
    results = []
    for start, end in iter_runs(ids[row_count:]):
        query_idx = row_count + start
        candidates = np.unique(
            canonical_indices[ranges(starts[start:end], ends[start:end])]
        )
        top_k, distances = rerank(
            vectors,
            vectors[query_idx],
            candidates[ids[candidates] != ids[query_idx]],
            k,
        )
        results.append(
            (np.full(len(top_k), ids[query_idx]), ids[top_k], tags[top_k], distances)
        )
    if results:
        yield [np.concatenate(values) for values in zip(*results)]
