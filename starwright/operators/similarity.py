"""Pairwise similarity between dimension members, based on their feature profiles.

A profile table has one row per ``member`` and ``feature``, with a ``weight``. The feature count
grows with the data and a common feature can occur in every member, so a self-join on feature is
avoided. Instead, features are sharded, each shard is multiplied as a matrix, and the partial
products are summed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.lookup import lookup
from starwright.session import get_shuffle_partitions
from starwright.sources.tables import SizedTable, materialize

TILE_MEMBERS = 1024
SHARD_ROWS = 250_000
_MIN_SHARD_ROWS = 10_000
_CHUNK_FEATURES = 2048


def dot_products(
    profiles: SizedTable,
    member_count: int,
    tile_members: int = TILE_MEMBERS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Compute the ``dot`` product and ``shared`` feature count for each ``member`` and ``other`` pair.

    Only pairs that share a feature are returned, including self-pairs. Each matrix multiplication
    covers at most about ``shard_rows`` profile rows from two tiles of about ``tile_members`` members,
    so task memory does not depend on the size of the data or of the dimension.
    """
    num_tiles = max(math.ceil(member_count / tile_members), 1)
    num_tasks = min(
        profiles.row_count // _MIN_SHARD_ROWS + 1,
        get_shuffle_partitions(profiles.df.sparkSession),
    )
    num_shards = max(math.ceil(profiles.row_count / num_tiles / shard_rows), num_tasks)
    tile, other_tile = F.col("tile"), F.col("partner")
    sharded_df = profiles.df.select(
        "member",
        "feature",
        F.col("weight").cast("double"),
        F.pmod(F.xxhash64("feature"), F.lit(num_shards)).cast("int").alias("shard"),
        F.pmod(F.xxhash64("member"), F.lit(num_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("partner"),
    ).withColumns(
        {"low": F.least(tile, other_tile), "high": F.greatest(tile, other_tile)}
    )
    chunk_size = _CHUNK_FEATURES

    def multiply_block(pdf: pd.DataFrame) -> pd.DataFrame:
        member_codes, members = pd.factorize(pdf["member"])
        feature_codes, _ = pd.factorize(pdf["feature"])
        weights = pdf["weight"].to_numpy()
        dot, shared = np.zeros((2, len(members), len(members)))
        for offset in range(0, feature_codes.max() + 1, chunk_size):
            in_chunk = (feature_codes >= offset) & (feature_codes < offset + chunk_size)
            weight_matrix, indicator_matrix = np.zeros((2, chunk_size, len(members)))
            weight_matrix[feature_codes[in_chunk] - offset, member_codes[in_chunk]] = (
                weights[in_chunk]
            )
            indicator_matrix[
                feature_codes[in_chunk] - offset, member_codes[in_chunk]
            ] = 1
            dot += weight_matrix.T @ weight_matrix
            shared += indicator_matrix.T @ indicator_matrix
        if pdf["low"].iat[0] != pdf["high"].iat[0]:
            # Skip same-tile pairs, which are computed in that tile's diagonal block.
            member_tiles = np.zeros(len(members))
            member_tiles[member_codes] = pdf["tile"].to_numpy()
            shared[np.equal.outer(member_tiles, member_tiles)] = 0
        left, right = np.nonzero(shared)
        return pd.DataFrame(
            {
                "member": members[left],
                "other": members[right],
                "dot": dot[left, right],
                "shared": shared[left, right].astype("int64"),
            }
        )

    member_type = profiles.df.schema["member"].dataType.simpleString()
    return (
        sharded_df.repartitionById(num_tasks, "shard")
        .groupBy("shard", "low", "high")
        .applyInPandas(
            multiply_block,
            f"member {member_type}, other {member_type}, dot double, shared long",
        )
        .groupBy("member", "other")
        .agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))
    )


def find_most_similar(profiles: DataFrame, top_k: int) -> DataFrame:
    """Find each member's ``top_k`` nearest neighbours by cosine similarity, among those sharing a feature.

    Returns ``member``, ``rank``, ``other``, ``similarity`` and ``shared``. Ranking rounds to nine
    decimals so that floating-point error does not affect it; ties are broken by ``other``, ascending.
    """
    materialized = materialize(profiles)
    weight = F.col("weight").cast("double")
    norms = materialize(
        materialized.df.groupBy("member").agg(
            F.sqrt(F.sum(weight * weight)).alias("norm")
        )
    )
    pairs = dot_products(materialized, norms.row_count).where(
        F.col("member") != F.col("other")
    )
    pairs = lookup(pairs, norms, {"other": "member"}).withColumnRenamed(
        "norm", "other_norm"
    )
    similarity = F.least(
        F.col("dot") / (F.col("norm") * F.col("other_norm")), F.lit(1.0)
    )
    rank_window = Window.partitionBy("member").orderBy(
        F.round("similarity", 9).desc(), "other"
    )
    return (
        lookup(pairs, norms, "member")
        .withColumn("similarity", similarity)
        .select(
            "member",
            F.row_number().over(rank_window).alias("rank"),
            "other",
            "similarity",
            "shared",
        )
        .where(F.col("rank") <= top_k)
    )
