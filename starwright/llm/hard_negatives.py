"""Exact hard negative mining with a multiway hyperplane tree whose subtrees are distributed over Spark.

The root node partitions the rows into branches, and large branches are split into shards. Each shard's
subtree is built once and persisted to shared storage. An anchor is routed only to the branches that the
root's angle bounds cannot prune, where it is cogrouped with the subtree in a bounded block of anchors.
A subtree is shuffled once per block of anchors routed to it, and not at all if there are none.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cells import column, is_missing
from starwright.llm.block_search import to_padded_matrix
from starwright.llm.gnat import (
    CANDIDATES_PER_SPLIT,
    NO_SCORE,
    SplitNode,
    Gnat,
    LabelledVectors,
    ScoreRanges,
    cosines_to_angles,
    sample_farthest_points,
    project_to_sphere,
)
from starwright.llm.integer_vectors import (
    SCORE_LIMIT,
    check_score_overflow,
    has_no_nulls,
)
from starwright.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    map_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    store,
)
from starwright.operators.lookup import lookup

POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Approximate number of vector components per shard and per anchor block: 65,536 vectors of dimension 64.
SHARD_COMPONENTS = 2**22
MAX_BRANCHES = 256

_ANCHOR_BATCH_SIZE = 1024


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    num_positives: int = POSITIVES,
    num_negatives: int = NEGATIVES,
    min_percent: int = LEAST_PERCENT,
    max_percent: int = MOST_PERCENT,
    id_column: str = "vec_id",
    vector_column: str = "weights",
    label_column: str = "label",
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Find hard negatives for each anchor's top positives.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Both inputs have an integer id, an integer vector and a label. Rows are ranked by descending inner
    product with the anchor, with ties going to the smaller id. An anchor's positives are the top rows
    with the same label, excluding itself. For each positive, the negatives are the top rows with a
    different label that score between ``min_percent`` and ``max_percent`` of the positive's score: hard,
    but unlikely to be mislabelled. A positive that scores below zero has no negatives.

    Rows with a missing id, label or vector, or with a null component, are dropped, and shorter vectors
    are zero-padded. Duplicate rows are separate candidates; anchors are deduplicated by id, keeping the
    smallest label and vector. Other columns are ignored, and empty input returns no rows. Scores are
    exact, and an error is raised if a score that would be used overflows 64 bits.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= min_percent <= max_percent <= 100
    ):
        raise ValueError(
            "counts must be at least 1, and the percentages ascend from 0 to 100"
        )
    spark = rows.sparkSession

    def select_valid_rows(df: DataFrame) -> DataFrame:
        column_types = {
            id_column: "long",
            label_column: "string",
            vector_column: "array<long>",
        }
        cast_columns = (
            column(name).cast(dtype) for name, dtype in column_types.items()
        )
        typed_df = (
            df.filter(~is_missing(df, label_column))
            .select(*cast_columns)
            .toDF("id", "label", "vector")
        )
        return typed_df.filter(F.isnotnull("id") & has_no_nulls(F.col("vector")))

    def build_triplets() -> DataFrame:
        min_row = F.min(F.struct("label", "vector")).alias("least")
        queries = store(
            spark,
            lambda: select_valid_rows(anchors)
            .groupBy("id")
            .agg(min_row)
            .select("id", "least.*"),
        ).df
        tree = DistributedGnat.build(select_valid_rows(rows), shard_components)
        top_positives = store(
            spark, partial(_find_top_positives, tree, queries, num_positives)
        ).df
        one_percent = F.col("score").cast("decimal(20, 0)") / 100
        score_range = _make_score_range(
            F.col("rank"),
            F.ceil(min_percent * one_percent),
            F.floor(max_percent * one_percent),
        )
        ranges_df = (
            top_positives.filter("score >= 0")
            .groupBy("id")
            .agg(F.collect_list(score_range).alias("windows"))
        )
        negatives_df = tree.best(
            queries.join(ranges_df, "id"), num_negatives, same_label=False
        )
        positives_df = top_positives.selectExpr(
            "id", "rank AS tag", "row_id AS positive_id", "score AS positive_score"
        )
        return negatives_df.join(positives_df, ["id", "tag"]).select(
            F.col("id").alias("anchor_id"),
            "positive_id",
            "rank",
            F.col("row_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )

    return store(spark, build_triplets).df


@dataclass(frozen=True)
class DistributedGnat:
    """The ``root`` node and one persisted subtree per shard. Branch b's shards start at ``first_shards[b]``."""

    root: SplitNode
    radius: float
    first_shards: np.ndarray
    subtrees: DataFrame

    @classmethod
    def build(
        cls, rows: DataFrame, shard_components: int = SHARD_COMPONENTS
    ) -> DistributedGnat:
        """Index rows of ``id``, ``label`` and ``vector``. Root splits come from a sample of at most 768 rows."""
        spark = rows.sparkSession
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        stored = store(
            spark,
            lambda: rows,
            width=F.max(F.size("vector")),
            squared=F.max(squared_norm),
        )
        width = stored.metrics["width"] or 1
        radius = math.sqrt(stored.metrics["squared"] or 1)
        rows_per_core = math.ceil(
            stored.row_count / spark.sparkContext.defaultParallelism
        )
        rows_per_shard = max(min(shard_components // width, rows_per_core), 1)
        num_branches = min(stored.row_count // rows_per_shard + 1, MAX_BRANCHES)
        sample = (
            stored.df.orderBy(F.xxhash64("id"))
            .limit(CANDIDATES_PER_SPLIT * num_branches)
            .toArrow()
        )
        candidates = (
            to_padded_matrix(sample["vector"], width)
            if len(sample)
            else np.zeros((1, width))
        )
        splits = sample_farthest_points(
            project_to_sphere(candidates, radius), num_branches
        )

        assign_branches = partial(_assign_branches, splits, radius)
        assigned_df = map_column(
            stored.df, "vector", assign_branches, "branch int", rows.columns
        )
        branch_sizes = dict(assigned_df.groupBy("branch").count().collect())
        first_shards = lengths_to_offsets(
            [
                branch_sizes.get(branch, 0) // rows_per_shard + 1
                for branch in range(num_branches)
            ]
        )
        start, end = (
            F.get(F.lit(first_shards.tolist()), F.col("branch") + offset)
            for offset in (0, 1)
        )
        shard = start + F.pmod(F.xxhash64("id", F.spark_partition_id()), end - start)

        def build_subtree(members: pa.Table) -> pa.Table:
            return _build_subtree(splits, radius, members)

        by_shard = assigned_df.withColumn("shard", shard.cast("long")).groupBy("shard")
        schema = "shard long, branch int, nearest array<double>, farthest array<double>, subtree binary"
        subtrees = store(spark, lambda: by_shard.applyInArrow(build_subtree, schema)).df
        stored.free()
        return cls(
            SplitNode(splits, *_compute_root_ranges(subtrees, num_branches)),
            radius,
            first_shards,
            subtrees,
        )

    def visits(self, asked: DataFrame, scout: bool = False) -> DataFrame:
        """Route each anchor to every ``shard`` its score ranges may overlap, or to just one if ``scout`` is set."""
        route = partial(
            _route_anchors, self.root, self.radius, self.first_shards, scout
        )
        schema = asked.withColumns(
            dict.fromkeys(["first", "last"], F.lit(None).cast("array<long>"))
        ).schema
        routed_df = store(
            asked.sparkSession, lambda: map_batches(asked, route, schema)
        ).df
        branches_df = routed_df.select(
            *asked.columns, F.inline(F.arrays_zip("first", "last"))
        )
        probe_shard = F.col("first") + F.pmod(
            F.xxhash64("id"), F.col("last") - F.col("first") + 1
        )
        shard = probe_shard if scout else F.explode(F.sequence("first", "last"))
        return branches_df.select(*asked.columns, shard.alias("shard"))

    def meetings(
        self, routed_df: DataFrame, anchors_per_block: int
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each routed anchor a ``block`` within its shard, and replicate the subtree for each block."""
        counts_df = routed_df.groupBy("shard").agg(
            F.ceil(F.count("*") / anchors_per_block).alias("blocks")
        )
        block_counts = store(routed_df.sparkSession, lambda: counts_df)
        subtree_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
            "block"
        )
        anchor_block = F.pmod(F.hash("id"), "blocks").alias("block")
        return (
            lookup(routed_df, block_counts, "shard").select(
                *routed_df.columns, anchor_block
            ),
            lookup(self.subtrees, block_counts, "shard").select(
                "shard", "subtree", subtree_block
            ),
        )

    def best(
        self, asked: DataFrame, k: int, same_label: bool, scout: bool = False
    ) -> DataFrame:
        """Return ``rank``, ``row_id`` and ``score`` of the top ``k`` rows per anchor ``id`` and range ``tag``."""
        width = self.root.splits.shape[1] - 1
        anchors, subtrees = self.meetings(
            self.visits(asked, scout), math.ceil(SHARD_COMPONENTS / width)
        )

        def search_block(anchor_block: pa.Table, subtree_table: pa.Table) -> pa.Table:
            return _search_subtree(width, k, same_label, anchor_block, subtree_table)

        cogrouped = anchors.groupBy("shard", "block").cogroup(
            subtrees.groupBy("shard", "block")
        )
        candidates_df = cogrouped.applyInArrow(
            search_block, "id long, tag long, row_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("id", "tag").orderBy(F.desc("score"), "row_id")
        )
        top_k_df = candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        return (
            top_k_df
            if scout
            else top_k_df.withColumn("score", check_score_overflow(F.col("score")))
        )


def _make_score_range(tag: Column, lowest: Column, highest: Column) -> Column:
    return F.struct(tag, lowest, highest).cast(
        "struct<tag: long, lowest: long, highest: long>"
    )


def _find_top_positives(tree: DistributedGnat, asked: DataFrame, k: int) -> DataFrame:
    """Find each anchor's top ``k`` rows with the same label.

    Probing one promising shard first gives a lower bound on the score, which prunes most other shards.
    """

    def with_min_score(anchors: DataFrame, lowest: Column) -> DataFrame:
        ranges = F.array(
            _make_score_range(
                F.lit(0), F.coalesce(lowest, F.lit(-SCORE_LIMIT)), F.lit(SCORE_LIMIT)
            )
        )
        return anchors.select(*asked.columns, ranges.alias("windows"))

    probe_df = tree.best(
        with_min_score(asked, F.lit(None)), k, same_label=True, scout=True
    )
    lower_bounds = probe_df.filter(F.col("rank") == k).select("id", "score")
    return tree.best(
        with_min_score(asked.join(lower_bounds, "id", "left"), F.col("score")),
        k,
        same_label=True,
    )


def _compute_root_ranges(
    subtrees: DataFrame, num_branches: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_bounds = subtrees.select(
        "branch", F.posexplode(F.arrays_zip("nearest", "farthest"))
    )
    branch_bounds = (
        shard_bounds.groupBy("pos", "branch")
        .agg(F.min("col.nearest"), F.max("col.farthest"))
        .toArrow()
    )
    split, branch, min_angles, max_angles = (
        values.to_numpy() for values in branch_bounds.columns
    )
    nearest = np.full((num_branches, num_branches), np.inf)
    farthest = np.full((num_branches, num_branches), -np.inf)
    nearest[split, branch], farthest[split, branch] = min_angles, max_angles
    return nearest, farthest


def _assign_branches(splits: np.ndarray, radius: float, vectors: pa.Array) -> Sequence:
    return (
        (
            project_to_sphere(to_padded_matrix(vectors, splits.shape[1] - 1), radius)
            @ splits.T
        ).argmax(axis=1),
    )


def _build_subtree(splits: np.ndarray, radius: float, members: pa.Table) -> pa.Table:
    labels = members["label"].combine_chunks().dictionary_encode()
    vectors = to_padded_matrix(members["vector"], splits.shape[1] - 1)
    subtree = Gnat.build(
        LabelledVectors(members["id"].to_numpy(), labels.indices.to_numpy(), vectors)
    )
    points = project_to_sphere(vectors, radius)
    cosine_bounds = np.array(
        [(cosines.max(), cosines.min()) for cosines in map(points.dot, splits)]
    )
    columns = {
        "nearest": [cosines_to_angles(cosine_bounds[:, 0])],
        "farthest": [cosines_to_angles(cosine_bounds[:, 1])],
    }
    columns["subtree"] = [pickle.dumps((subtree, labels.dictionary))]
    return pa.table(
        {"shard": members["shard"][:1], "branch": members["branch"][:1], **columns}
    )


def _build_score_ranges(
    anchors: pa.RecordBatch, width: int, labels: pa.Array
) -> ScoreRanges:
    """Convert a batch of anchors to score ranges, encoding any label not in ``labels`` as -1.

    Vectors are truncated to ``width``, since further components would only be multiplied by zero.
    """
    label_codes = pc.index_in(anchors["label"], labels).fill_null(-1).to_numpy()
    queries = LabelledVectors(
        anchors["id"].to_numpy(),
        label_codes,
        to_padded_matrix(anchors["vector"], width)[:, :width],
    )
    _, lowest, highest = (
        values.to_numpy() for values in anchors["windows"].flatten().flatten()
    )
    return ScoreRanges(
        queries,
        offsets_to_parent_indices(
            lengths_to_offsets(anchors["windows"].value_lengths())
        ),
        lowest,
        highest,
    )


def _route_anchors(
    root: SplitNode,
    radius: float,
    first_shards: np.ndarray,
    scout: bool,
    batches: Batches,
) -> Iterator[Sequence]:
    for anchors in batches:
        ranges = _build_score_ranges(
            anchors, root.splits.shape[1] - 1, anchors["label"][:0]
        )
        overlaps = np.zeros((len(anchors), len(root.splits)), bool)
        range_idx, branch_idx = np.nonzero(
            root.subtrees(ranges, np.arange(len(ranges.anchor)), radius, scout)
        )
        overlaps[ranges.anchor[range_idx], branch_idx] = True
        branches, offsets = np.nonzero(overlaps)[1], lengths_to_offsets(
            overlaps.sum(axis=1)
        )
        shard_bounds = (first_shards[branches], first_shards[branches + 1] - 1)
        yield *anchors.columns, *(
            list_array(bounds, offsets) for bounds in shard_bounds
        )


def _search_subtree(
    width: int,
    k: int,
    same_label: bool,
    anchor_block: pa.Table,
    subtree_table: pa.Table,
) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(anchor_block) and len(subtree_table):
        subtree, labels = pickle.loads(subtree_table["subtree"][0].as_buffer())
        for anchors in anchor_block.combine_chunks().to_batches(_ANCHOR_BATCH_SIZE):
            ranges = _build_score_ranges(anchors, width, labels)
            tags = anchors["windows"].flatten().field("tag")
            ids, scores = subtree.best(ranges, k, same_label)
            range_idx, _ = hits = np.nonzero(scores != NO_SCORE)
            anchor_ids = ranges.anchors.ids[ranges.anchor[range_idx]]
            results.append(
                np.array(
                    [anchor_ids, tags.to_numpy()[range_idx], ids[hits], scores[hits]]
                )
            )
    return pa.table(list(np.hstack(results)), ["id", "tag", "row_id", "score"])
