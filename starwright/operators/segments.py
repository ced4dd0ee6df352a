"""k-means clustering of sparse profiles whose feature count grows with the data.

An explicit centroid would have one entry per feature, making it too large to broadcast. However,
distances to centroids can be derived from the members' pairwise dot products (the Gram matrix).
These are computed once, and each iteration is then just a join and an aggregation over them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import sum_or_zero
from starwright.operators.lookup import lookup
from starwright.operators.similarity import dot_products
from starwright.sources.tables import SizedTable, materialize, materialize_step

# Reassign a member only if the improvement exceeds floating-point error, which guarantees convergence.
_MIN_GAIN = 1e-13


def cluster_profiles(
    profiles: SizedTable, members: SizedTable, seeds: list
) -> DataFrame:
    """Run k-means, initialized from ``seeds``, until every member is assigned to its nearest centroid.

    ``members`` must have one row per ``member`` of the profile table. Returns ``member``, ``segment``
    (the index of the cluster's seed) and ``squared_distance`` to the segment's centroid.
    """
    spark = profiles.df.sparkSession
    products = materialize_step(
        spark, lambda: dot_products(profiles, members.row_count).drop("shared")
    )
    seed_index = F.array_position(F.lit(seeds), F.col("member")).cast("int") - 1
    assignments = members.df.select(
        "member", F.when(seed_index >= 0, seed_index).alias("segment")
    )
    segments = range(len(seeds))
    previous = None
    while True:
        current = _compute_centroid_distances(
            products.df, members.derive(assignments), segments
        )
        if previous is not None:
            previous.free()
        distances_df, previous = current.df, current
        nearest_segment = (
            F.array_position("distances", F.array_min("distances")).cast("int") - 1
        )
        assigned_distance = F.get("distances", F.col("segment"))
        should_reassign = assigned_distance.isNull() | (
            F.array_min("distances") < assigned_distance - _MIN_GAIN
        )
        if distances_df.filter(should_reassign).isEmpty():
            products.free()
            return distances_df.select(
                "member",
                "segment",
                F.greatest(assigned_distance, F.lit(0.0)).alias("squared_distance"),
            )
        assignments = distances_df.select(
            "member",
            F.when(should_reassign, nearest_segment)
            .otherwise(F.col("segment"))
            .alias("segment"),
        )


def _compute_centroid_distances(
    products: DataFrame, assignments: SizedTable, segments: range
) -> SizedTable:
    """Return each member's ``segment`` and squared ``distances`` to all centroids (null for empty segments)."""
    is_self_pair = F.col("member") == F.col("other")
    segment = F.col("segment")
    sums_df = (
        lookup(products, assignments, {"other": "member"})
        .groupBy("member")
        .agg(
            F.max(F.when(is_self_pair, segment)).alias("segment"),
            F.max(F.when(is_self_pair, F.col("dot"))).alias("square"),
            *(
                sum_or_zero(F.when(segment == k, F.col("dot"))).alias(f"with_{k}")
                for k in segments
            ),
        )
    )
    sums = materialize(
        sums_df,
        **{f"size_{k}": F.count_if(segment == k) for k in segments},
        **{
            f"within_{k}": F.sum(F.when(segment == k, F.col(f"with_{k}")))
            for k in segments
        },
    )

    def squared_distance(k: int) -> Column:
        size = sums.metrics[f"size_{k}"]
        within_sum = sums.metrics[f"within_{k}"]
        if not size:
            return F.lit(None)
        return F.col("square") - 2 * F.col(f"with_{k}") / size + within_sum / size**2

    distances = F.array(*(squared_distance(k) for k in segments)).cast("array<double>")
    return replace(
        sums, df=sums.df.select("member", "segment", distances.alias("distances"))
    )
