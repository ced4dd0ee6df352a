"""Exact fuzzy matching of strings within edit distance 1 or 2, without an all-pairs comparison.

An edit inserts, deletes or substitutes one Unicode code point. Strings are never truncated.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cells import column
from starwright.operators.lookup import lookup
from starwright.session import get_shuffle_partitions
from starwright.sources.tables import SizedTable, materialize, materialize_step

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 32
_NUM_SEGMENTS = MAX_EDITS + 1


def find_one_edit_edges(
    texts: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the one-edit graph of distinct strings.

    Two strings are one edit apart if deleting a character from one yields the other, or if deleting
    the same position from both yields the same variant. Strings that match this way are linked to one
    representative rather than pairwise. Deletion variants are shuffled as hashes, and only those with
    a repeated hash are rebuilt and compared. The number of strings per variant is bounded by the
    number of ways to insert one character into it. ``texts`` is read twice.
    """
    source_df = texts.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    # Each string explodes into one row per character, so even a small table needs full parallelism.
    source_df = source_df.repartition(get_shuffle_partitions(texts.sparkSession), "id")
    position = F.col("place")
    variant = F.when(position == 0, F.col("text")).otherwise(
        _remove_substring(F.col("text"), position - 1, F.lit(1))
    )
    candidates_df = (
        source_df.withColumn("place", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .select("id", "place", F.xxhash64(variant).alias("residue_hash"))
        .withColumn("sharers", F.count("*").over(Window.partitionBy("residue_hash")))
        .filter(F.col("sharers") > 1)
    )
    full_text_id = F.min(F.when(position == 0, F.col("id"))).over(
        Window.partitionBy("residue")
    )
    same_position_id = F.min("id").over(Window.partitionBy("residue", "place"))
    return (
        candidates_df.join(source_df, "id")
        .select("id", "place", variant.alias("residue"))
        .select(
            F.col("id").alias("a"),
            F.coalesce(full_text_id, same_position_id).alias("b"),
        )
        .filter(F.col("a") != F.col("b"))
    )


def find_nearest_terms(
    values_df: DataFrame,
    value_column: str,
    terms_df: DataFrame,
    term_column: str,
    crowd_size: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Add the ``nearest_term`` within two edits and its ``edit_distance`` to each distinct value.

    Ties go to the term that sorts first. Both columns are null if no term is within two edits.

    Two edits leave at least one of a term's three segments intact, so a value is only compared with
    the blocks of terms that share a segment with it (Li et al., "Pass-Join", 2011). A block with more
    than ``crowd_size`` terms is subdivided rather than compared or truncated: the shared segment and
    the terms' common prefix and suffix are removed, and the remainders are split recursively until
    every block is small. Both inputs are read multiple times.
    """
    value = column(value_column)
    term = column(term_column)
    length = F.col("length")
    entries_df = terms_df.select(
        term.alias("term"), term.alias("rest"), F.length(term).alias("length")
    )
    candidate_lengths = F.sequence(
        F.greatest(F.length(value) - MAX_EDITS, F.lit(0)), F.length(value) + MAX_EDITS
    )
    probes_df = values_df.select(
        value.alias("value"),
        value.alias("rest"),
        F.explode(candidate_lengths).alias("length"),
    )
    entries_df, probes_df = (
        df.withColumn("block", F.xxhash64(length)) for df in (entries_df, probes_df)
    )

    spark = values_df.sparkSession
    match_dfs = []
    tables_to_free = []
    while True:
        term_blocks, probes_df = materialize(
            _split_term_blocks(entries_df)
        ), _split_probe_blocks(probes_df)
        large_blocks = materialize_step(
            spark, partial(_find_large_blocks, term_blocks.df, crowd_size)
        )
        match_dfs.append(
            materialize_step(
                spark,
                partial(_compare_small_blocks, probes_df, term_blocks, large_blocks),
            ).df
        )
        if not large_blocks.row_count:
            break
        entries_df = _trim_common_affixes(lookup(term_blocks.df, large_blocks, "block"))
        pending_probes = materialize(
            _trim_common_affixes(lookup(probes_df, large_blocks, "block")).distinct()
        )
        for table in tables_to_free:
            table.free()
        probes_df, tables_to_free = pending_probes.df, [
            term_blocks,
            large_blocks,
            pending_probes,
        ]
    for table in (*tables_to_free, term_blocks, large_blocks):
        table.free()

    nearest_df = (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy(F.col("value").alias(value_column))
        .agg(F.min("best").alias("best"))
        .select(
            value,
            F.col("best.term").alias("nearest_term"),
            F.col("best.distance").alias("edit_distance"),
        )
    )
    return values_df.join(nearest_df, value_column, "left")


def _find_large_blocks(blocked: DataFrame, crowd_size: int) -> DataFrame:
    """Return each oversized ``block`` with the prefix (``front``) and suffix (``back``) lengths to trim.

    Trimming the same number of characters from the same end of two strings never increases their
    distance. The two innermost common characters are kept, so that edits within the trimmed affix
    cannot shift a differing character out of the remainder.
    """
    block_sizes_df = blocked.groupBy("block").count()
    large_blocks = materialize(
        block_sizes_df.filter(F.col("count") > crowd_size).select("block")
    )

    def get_trimmable_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (
            F.split(agg_func(text), "") for agg_func in (F.min, F.max)
        )
        first_mismatch = F.array_position(
            F.zip_with(min_chars, max_chars, lambda a, b: a == b), False
        )
        return F.greatest(first_mismatch - 1 - MAX_EDITS, F.lit(0)).cast("int")

    by_block = lookup(blocked, large_blocks, "block", "left_semi").groupBy("block")
    prefix_length = get_trimmable_prefix_length(F.col("rest"))
    suffix_length = get_trimmable_prefix_length(F.reverse("rest"))
    return by_block.agg(prefix_length.alias("front"), suffix_length.alias("back"))


def _trim_common_affixes(rows: DataFrame) -> DataFrame:
    affix_length = F.col("front") + F.col("back")
    remainder = F.substr("rest", F.col("front") + 1, F.length("rest") - affix_length)
    return rows.withColumns(
        {"rest": remainder, "length": F.col("length") - affix_length}
    ).drop("front", "back")


def _compare_small_blocks(
    probes: DataFrame, blocked: SizedTable, crowded: SizedTable
) -> DataFrame:
    """Return the ``best`` term and distance for each ``value`` across the small blocks it probes."""
    small_blocks_df = lookup(
        blocked.df.select("block", "term"), crowded, "block", "left_anti"
    )
    pairs_df = lookup(
        probes.select("block", "value"), blocked.derive(small_blocks_df), "block"
    )
    # levenshtein returns -1 above the threshold. Map it to threshold + 1, since a filter would evaluate it twice.
    distance = F.pmod(
        F.levenshtein("value", "term", MAX_EDITS), F.lit(MAX_EDITS + 2)
    ).alias("distance")
    by_value = pairs_df.select(
        "value", F.struct(distance, "term").alias("best")
    ).groupBy("value")
    return by_value.agg(F.min("best").alias("best")).filter(
        F.col("best.distance") <= MAX_EDITS
    )


def _split_term_blocks(entries_df: DataFrame) -> DataFrame:
    """Assign each term to one sub-block for each of its three segments.

    A remainder too short to split is keyed by every subset of its characters. Terms that share such a
    key differ only at positions that need an edit anyway, so only the one that sorts first is kept.
    """
    segments_df = _explode_segments(entries_df).withColumn("at", F.col("start"))
    first_chars, second_chars = (
        F.array(F.lit(""), F.substring("rest", position, 1)) for position in (1, 2)
    )
    short_df = (
        _block_short_remainders(entries_df, "term", first_chars, second_chars)
        .groupBy("block")
        .agg(F.min("term").alias("term"))
    )
    return _block_by_segment(segments_df, "term").unionByName(
        short_df, allowMissingColumns=True
    )


def _split_probe_blocks(probes: DataFrame) -> DataFrame:
    """Assign each value to every sub-block whose segment it contains at an offset reachable in two edits."""
    length_diff = F.length("rest") - F.col("length")
    edits_before = F.col("segment")
    edits_after = MAX_EDITS - F.col("segment")
    offset, shift = F.col("at"), F.col("shift")
    segments_df = (
        _explode_segments(probes)
        .withColumn("shift", F.explode(F.sequence(-edits_before, edits_before)))
        .withColumn("at", F.col("start") + shift)
        .filter(F.abs(length_diff - shift) <= edits_after)
        .filter((offset >= 0) & (offset + F.col("size") <= F.length("rest")))
    )
    candidate_chars = F.array_distinct(
        F.array(
            F.lit(""),
            *(
                F.substring("rest", position + 1, 1)
                for position in range(2 * MAX_EDITS)
            ),
        )
    )
    short_df = _block_short_remainders(
        probes, "value", candidate_chars, candidate_chars
    )
    return _block_by_segment(segments_df, "value").unionByName(
        short_df, allowMissingColumns=True
    )


def _explode_segments(rows: DataFrame) -> DataFrame:
    """Emit one row per segment, with its ``start`` and ``size`` in a term remainder of the row's ``length``."""

    def get_segment_start(segment: Column) -> Column:
        return F.floor(segment * F.col("length") / _NUM_SEGMENTS).cast("int")

    segment = F.col("segment")
    return (
        rows.filter(F.col("length") >= _NUM_SEGMENTS)
        .withColumn("segment", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .withColumns(
            {
                "start": get_segment_start(segment),
                "size": get_segment_start(segment + 1) - get_segment_start(segment),
            }
        )
    )


def _block_by_segment(segments_df: DataFrame, text: str) -> DataFrame:
    remainder = F.col("rest")
    offset = F.col("at")
    size = F.col("size")
    return segments_df.select(
        text,
        _remove_substring(remainder, offset, size).alias("rest"),
        (F.col("length") - size).alias("length"),
        F.xxhash64("block", "segment", remainder.substr(offset + 1, size)).alias(
            "block"
        ),
    )


def _block_short_remainders(
    rows: DataFrame, text: str, first_chars: Column, second_chars: Column
) -> DataFrame:
    return (
        rows.filter(F.col("length") < _NUM_SEGMENTS)
        .withColumn("first", F.explode(first_chars))
        .withColumn("second", F.explode(second_chars))
        .select(text, F.xxhash64("block", "first", "second").alias("block"))
    )


def _remove_substring(text: Column, offset: Column, size: Column) -> Column:
    """Remove ``size`` characters from ``text``, starting at the zero-based ``offset``."""
    return F.concat(F.left(text, offset), F.substr(text, offset + size + 1))
