"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.lookup import lookup
from starwright.sources.tables import SizedTable, materialize, materialize_step


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node ``id`` in the edge list (``a``, ``b``) with a representative id as its ``component``.

    Each iteration merges every node into the neighbour (or itself) with the lowest hash and keeps the
    edges that remain between merged nodes. The hash is reseeded every iteration, so the graph shrinks
    by a constant factor even along a chain, and the iteration count is logarithmic in the component
    size. High-degree nodes are handled by aggregations and salted lookups, never by a single task.
    """
    spark = links.sparkSession
    edges = materialize(links.select("a", "b").filter(F.col("a") != F.col("b")))
    merges: list[SizedTable] = []
    for seed in count():
        merges.append(materialize(_choose_merge_targets(edges.df, seed)))
        previous_edges = edges
        edges = materialize_step(
            spark, partial(_contract_edges, previous_edges.df, merges[-1])
        )
        previous_edges.free()
        if not edges.row_count:
            break
    labels = materialize_step(spark, partial(_resolve_final_targets, merges))
    for table in (edges, *merges):
        table.free()
    return labels.df.select(
        F.col("node").alias("id"), F.col("target").alias("component")
    )


def _choose_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = F.xxhash64("a", F.lit(seed)) <= F.xxhash64("b", F.lit(seed))
    candidate_df = links.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("target"),
    )
    min_hash_target = F.min_by("target", F.xxhash64("target", F.lit(seed)))
    return candidate_df.groupBy("node").agg(min_hash_target.alias("target"))


def _contract_edges(links: DataFrame, merges: SizedTable) -> DataFrame:
    """Apply ``merges`` to both endpoints of each edge, then drop self-loops and duplicate edges."""
    relabelled_df = _apply_merges(
        _apply_merges(links, "a", merges), "b", merges, keys_from=links
    )
    canonical_df = relabelled_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_df.filter(F.col("a") != F.col("b")).distinct()


def _resolve_final_targets(merges: list[SizedTable]) -> DataFrame:
    """Compose the merges in reverse order, smallest first, so that each table is joined only once."""

    def resolve(resolved: SizedTable, merge: SizedTable) -> SizedTable:
        return merge.derive(_apply_merges(merge.df, "target", resolved))

    return reduce(resolve, reversed(merges)).df


def _apply_merges(
    df: DataFrame, name: str, merges: SizedTable, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace each node in column ``name`` with its merge target, if it has one."""
    targets = merges.derive(merges.df.withColumnRenamed("target", "_merged"))
    joined_df = lookup(df, targets, {name: "node"}, "left", keys_from=keys_from)
    return joined_df.withColumn(name, F.coalesce("_merged", name)).drop("_merged")
