"""Bloom filters for prefiltering a large table against a smaller one without shuffling the large table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import cells
from starwright.operators.lookup import broadcast_limit, fits_broadcast, lookup
from starwright.sources.tables import SizedTable

_BYTES_PER_KEY = 2
_BITS_PER_KEY = 4
# A block has 64 words of 64 bits, so six fingerprint bits index a word, or a bit within a word.
_INDEX_BITS = 6
_BLOCK_WORDS = 2**_INDEX_BITS


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, fingerprint: Column
) -> DataFrame:
    """Return the rows of ``df`` whose 64-bit ``fingerprint`` may occur in ``keys_df``.

    The Bloom filter has no false negatives and a false positive rate of about 0.5%. It is broadcast,
    and its bit array is capped at the broadcast limit. The default limit fits 30 million keys;
    beyond that, the false positive rate increases.
    """
    return split_by_bloom_filter(df, keys_df, fingerprint)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, fingerprint: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that :func:`bloom_filter_rows` keeps and the rest. Each result scans ``df``."""
    filter_bytes = min(
        keys_df.count() * _BYTES_PER_KEY, broadcast_limit(df.sparkSession)
    )
    num_blocks = max(1, filter_bytes // (8 * _BLOCK_WORDS))
    hash_col = F.col("_fingerprint")
    block_idx = (
        F.shiftrightunsigned(hash_col, _INDEX_BITS * (_BITS_PER_KEY + 1)) % num_blocks
    )
    word_idx, *bit_indices = (
        F.shiftright(hash_col, _INDEX_BITS * i).bitwiseAND(_BLOCK_WORDS - 1).cast("int")
        for i in range(_BITS_PER_KEY + 1)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx)
        for bit_idx in bit_indices
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)

    bloom_filter = (
        keys_df.select(fingerprint.alias("_fingerprint"))
        .groupBy(block_idx.alias("_block"), word_idx.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
        .select(
            "_block",
            F.expr(
                f"transform(sequence(0, {_BLOCK_WORDS - 1}), n -> words[n]) AS _words"
            ),
        )
    )
    may_match = [
        block_idx == F.col("_block"),
        F.get("_words", word_idx).bitwiseAND(mask) == mask,
    ]
    hashed_df = df.withColumn("_fingerprint", fingerprint)
    candidate_df, unmatched_df = (
        hashed_df.join(F.broadcast(bloom_filter), may_match, how)
        for how in ("semi", "anti")
    )
    return candidate_df.drop("_fingerprint"), unmatched_df.drop("_fingerprint")


def bloom_lookup(df: DataFrame, table: SizedTable, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe left :func:`lookup`, optimized for when few rows have a match in ``table``.

    If the table is too large to broadcast, only the rows that pass a Bloom filter are shuffled.
    ``df`` is then scanned twice and should be a stored table.
    """
    if fits_broadcast(table):
        return lookup(df, table, keys, "left", match_nulls=True)
    # Cast the join keys to the types in df, because a fingerprint depends on types as well as values.
    keys_df = table.df.select(
        *(cells.column(k).try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    candidate_df, unmatched_df = split_by_bloom_filter(
        df, keys_df, cells.fingerprint(keys)
    )
    joined_df = lookup(candidate_df, table, keys, "left", match_nulls=True)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
