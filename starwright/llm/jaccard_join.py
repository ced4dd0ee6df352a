"""Near-duplicate document detection using an exact distributed Jaccard join over word shingles.

1. Each document is converted to a set of shingle fingerprints. Sets with too many unique shingles
   to match any other set are filtered out, and identical sets are deduplicated.
2. Prefix filtering: with tokens ordered by ascending frequency, two sets can only match if their
   prefixes share a token. A token's *owner* is the smallest id of any set containing it, and a set is
   sent to the *neighbourhood* of every owner in its prefix. Near-duplicates share most of their
   owners, so replication stays low.
3. A neighbourhood that fits in one task forms a single *cell*. In a larger one, members that match a
   pivot are settled immediately; the rest are compared with all members in cells of two blocks each.
4. Each cell is self-joined using set-relation skipping and emits a spanning forest of its matches
   rather than all pairs. A pair that occurs in several cells is evaluated in only one, in the
   neighbourhood of its smallest shared owner. Connected components then merges the forests.

Shingles are compared by 64-bit fingerprint. A hash collision would change one overlap count by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns
from starwright.llm.set_skipping import SetCollection, find_component_roots
from starwright.llm.shared_fingerprints import shared_places
from starwright.llm.tasks import (
    Batches,
    chunks,
    list_array,
    list_view,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    store,
    count_text_bytes,
)
from starwright.llm.words import Words, combine_hashes, row_key, ngram_fingerprints
from starwright.operators.components import connected_components
from starwright.operators.lookup import lookup
from starwright.session import get_shuffle_partitions
from starwright.sources.tables import SizedTable

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BLOCK_TOKENS = 200_000

_BYTES_PER_WORD = 5
# Sets are prefiltered on a fingerprint sample, taken at this multiple of the fraction a match may lack.
_SCREEN_MARGIN = 1.6
# Fixed per-set contribution to a block's size, on top of its tokens; bounds the number of sets per cell.
_SET_OVERHEAD_TOKENS = 100


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and the row ``key`` for every row.

    A document's set contains its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter document becomes a single shingle. Two documents match if the Jaccard
    similarity of their sets is at least ``percent`` percent. ``component_id`` is the smallest id in
    the document's connected component, and ``is_first`` flags that row.

    Null or blank text has an empty set and matches nothing. Rows with null or duplicate ids are treated
    as separate documents, null ids sort last, and duplicate rows are preserved in the output. Other
    columns are ignored, and empty input returns no rows. ``documents`` is scanned three times, so pass
    a materialized table.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must lie in 1 to 100 percent"
        )
    spark = documents.sparkSession
    texts = documents.select(
        row_key(id_column, text).alias("key"),
        column(id_column).alias("doc_id"),
        column(text).alias("text"),
    )

    def assign_groups() -> DataFrame:
        rows = store(spark, partial(_build_shingle_sets, texts, shingle_words, percent))
        sets = store(spark, partial(_deduplicate_sets, rows.df))
        edges = store(spark, partial(_find_spanning_edges, sets, percent, block_tokens))
        representatives = store(
            spark, partial(_get_component_representatives, sets.df, edges.df)
        )
        docs_df = rows.df.select("key", "doc_id", "n_shingles", "digest")
        assigned_df = lookup(docs_df, representatives, "digest", "left").withColumn(
            "first", F.coalesce("first", _row_sort_key())
        )
        return assigned_df.select(
            "doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == _row_sort_key()).alias("is_first"),
            "key",
        )

    return store(spark, assign_groups).df


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one copy of the first row of each group from :func:`find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(
        documents, shingle_words, percent, id_column, text
    )
    # Wrapping the id in a struct makes the join null-safe, so it can share a shuffle with the deduplication.
    join_keys = ["key", "id"]
    representatives = groups.filter("is_first").select(
        "key", F.struct("doc_id").alias("id")
    )
    keyed_df = documents.select(
        row_key(id_column, text).alias("key"),
        F.struct(column(id_column).alias("doc_id")).alias("id"),
        F.struct(*columns(documents.columns)).alias("row"),
    )
    return (
        keyed_df.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _row_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")


def _compute_shingles(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints as a flat array with per-text offsets."""
    words = Words.of(texts, fold_case=True)
    word_hashes = words.fingerprints()
    shingles = ngram_fingerprints(word_hashes, shingle_words).copy()
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    short_starts = words.offsets[short_texts]
    short_hashes = np.zeros(len(short_texts), np.uint64)
    for position in range(shingle_words - 1):
        has_word = words.counts[short_texts] > position
        short_hashes[has_word] = combine_hashes(
            short_hashes[has_word], word_hashes[short_starts[has_word] + position]
        )
    shingles[short_starts] = short_hashes
    starts = np.sort(
        np.concatenate([words.window_starts(shingle_words), short_starts]),
        kind="stable",
    )
    shingles = shingles[starts]
    offsets = np.searchsorted(starts, words.offsets)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _screen_fraction(percent: int) -> float:
    return min(1.0, _SCREEN_MARGIN * max(100 - percent, 1) / 100)


def _is_screened(shingles: np.ndarray, percent: int) -> np.ndarray:
    return shingles >> np.uint64(32) < _screen_fraction(percent) * 2**32


def _sample_shingles(
    shingle_words: int, percent: int, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    shingles, offsets = _compute_shingles(shingle_words, texts)
    sampled = np.flatnonzero(_is_screened(shingles, percent))
    row_indices = offsets_to_parent_indices(offsets)[sampled]
    return row_indices, sampled - offsets[row_indices], shingles[sampled]


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute ``n_shingles`` for every row, plus ``tokens`` and their ``digest`` for rows that may match."""
    expected_samples = (
        count_text_bytes(texts) / _BYTES_PER_WORD * _screen_fraction(percent)
    )
    sampler = partial(_sample_shingles, shingle_words, percent)

    def count_shared() -> DataFrame:
        shared_df = shared_places(
            texts.select("key", "text"), sampler, expected_samples
        )
        return shared_df.select("key", F.size("places").alias("shared"))

    with_counts = texts.join(store(texts.sparkSession, count_shared).df, "key", "left")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(
        with_counts.select(
            "key", "doc_id", F.coalesce("shared", F.lit(0)).alias("shared"), "text"
        ),
        partial(_build_set_batches, shingle_words, percent),
        f"key long, doc_id {id_type}, n_shingles long, digest binary, tokens array<long>",
    )


def _build_set_batches(
    shingle_words: int, percent: int, batches: Batches
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        shingles, offsets = _compute_shingles(shingle_words, chunk["text"])
        sizes = np.diff(offsets)
        sample_sizes = np.diff(
            lengths_to_offsets(_is_screened(shingles, percent))[offsets]
        )
        unique_counts = sample_sizes - chunk["shared"].to_numpy()
        may_match = (sizes > 0) & (100 * (sizes - unique_counts) >= percent * sizes)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if is_candidate else None
            for start, end, is_candidate in zip(offsets, offsets[1:], may_match)
        ]
        tokens = list_array(
            shingles[np.repeat(may_match, sizes)].view(np.int64),
            lengths_to_offsets(sizes * may_match),
        )
        yield chunk["key"], chunk["doc_id"], sizes, digests, tokens


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, with a ``set_id`` and the ``first`` row that has that set."""
    by_digest = rows.filter(F.col("digest").isNotNull()).groupBy("digest", "n_shingles")
    distinct_sets = by_digest.agg(
        F.min(_row_sort_key()).alias("first"), F.first("tokens").alias("tokens")
    )
    return distinct_sets.withColumn("set_id", F.monotonically_increasing_id())


def _with_prefix_owners(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared ``tokens`` and its prefix ``owners``, dropping sets with an empty prefix."""
    postings = sets.select("set_id", "n_shingles", F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("owner")
    )
    shared_tokens = store(
        sets.sparkSession, lambda: token_stats.filter(F.col("holders") > 1)
    )
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "token", "owner"))
    )
    by_set = lookup(postings, shared_tokens, "token").groupBy("set_id", "n_shingles")
    ordered_df = by_set.agg(tokens_by_frequency.alias("shared"))
    min_overlap = F.ceil(percent * F.col("n_shingles") / 100)
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    return ordered_df.filter(prefix_length > 0).select(
        "set_id",
        "n_shingles",
        F.col("shared.token").alias("tokens"),
        F.sort_array(F.array_distinct(F.slice("shared.owner", 1, prefix_length))).alias(
            "owners"
        ),
    )


def _find_spanning_edges(
    sets: SizedTable, percent: int, block_tokens: int
) -> DataFrame:
    """Return enough edges ``a``, ``b`` between matching sets to span every connected component."""
    spark = sets.df.sparkSession
    prefixed = store(spark, partial(_with_prefix_owners, sets.df, percent)).df
    members = store(
        spark, partial(_build_neighbourhoods, prefixed, percent, block_tokens)
    ).df
    member_struct = F.struct("set_id", "n_shingles", "tokens", "elsewhere")
    cells = (
        _assign_cells(members, block_tokens)
        .repartition(get_shuffle_partitions(spark), "owner", "cell")
        .groupBy("owner", "cell")
        .agg(F.collect_list(member_struct).alias("members"))
        .filter(F.size("members") > 1)
    )
    cell_edges = map_batches(
        cells.select("members"), partial(_join_cells, percent), "a long, b long"
    )
    pivot_edges = members.filter(F.col("pivot").isNotNull()).selectExpr(
        "set_id AS a", "pivot AS b"
    )
    return cell_edges.unionByName(pivot_edges)


def _set_weight() -> Column:
    return F.size("tokens") + _SET_OVERHEAD_TOKENS


def _build_neighbourhoods(
    prefixed: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Return one row per set and ``owner``, with the ``pivot`` it matches, if any, in oversized neighbourhoods.

    ``elsewhere`` lists the set's smaller owners. Two members that share one are compared in that
    owner's neighbourhood instead.
    """
    exploded = prefixed.select("*", F.posexplode("owners").alias("place", "owner"))
    members = exploded.withColumn(
        "elsewhere", F.slice("owners", 1, F.col("place"))
    ).drop("owners", "place")
    skewed_owners = (
        members.groupBy("owner")
        .agg(
            F.sum(_set_weight()).alias("weight"),
            F.min_by("set_id", F.xxhash64("set_id")).alias("set_id"),
        )
        .filter(F.col("weight") > 2 * block_tokens)
    )
    pivots = skewed_owners.join(prefixed, "set_id").selectExpr(
        "owner", "set_id AS pivot", "n_shingles AS pivot_size", "tokens AS pivot_tokens"
    )
    with_pivots = lookup(
        members, store(prefixed.sparkSession, lambda: pivots), "owner", "left"
    )
    overlap = F.size(F.array_intersect("tokens", "pivot_tokens"))
    matches_pivot = (100 + percent) * overlap.cast("long") >= percent * (
        F.col("n_shingles") + F.col("pivot_size")
    )
    return with_pivots.select(
        *members.columns, F.when(matches_pivot, F.col("pivot")).alias("pivot")
    )


def _assign_cells(members: DataFrame, block_tokens: int) -> DataFrame:
    """Hash members into blocks and replicate each to every ``cell`` pairing its block with one to compare.

    Open members (those without a pivot) fill a neighbourhood's first blocks and settled members the rest.
    Settled members are already connected through their pivot, so two settled blocks are never paired.
    Pairs within an open block are compared only in its cell with the next block; in all other cells, a
    block's members share a marker in ``elsewhere`` so that those pairs are skipped.
    """
    is_open = F.col("pivot").isNull()

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _set_weight()).otherwise(0)) / block_tokens
        ).cast("int")

    block_counts = members.groupBy("owner").agg(
        count_blocks(is_open).alias("open_blocks"),
        count_blocks(~is_open).alias("settled_blocks"),
    )
    with_counts = lookup(
        members,
        store(members.sparkSession, lambda: block_counts.filter("open_blocks > 0")),
        "owner",
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    member_hash = F.xxhash64("set_id", "owner")
    block = F.when(is_open, F.pmod(member_hash, open_blocks))
    block = block.otherwise(open_blocks + F.pmod(member_hash, settled_blocks))
    total_blocks = open_blocks + settled_blocks
    other_blocks = F.sequence(
        F.lit(0), F.when(is_open, total_blocks).otherwise(open_blocks) - 1
    )
    is_self_join_cell = is_open & (
        F.col("other") == (F.col("block") + 1) % total_blocks
    )
    with_block_marker = F.array_append("elsewhere", -1 - F.col("block"))
    return (
        with_counts.withColumn("block", block)
        .withColumn("other", F.explode(other_blocks))
        .filter((F.col("other") != F.col("block")) | (total_blocks == 1))
        .withColumn(
            "cell",
            F.least("block", "other") * total_blocks + F.greatest("block", "other"),
        )
        .withColumn(
            "elsewhere",
            F.when(is_self_join_cell, F.col("elsewhere")).otherwise(with_block_marker),
        )
    )


def _join_cells(percent: int, batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        cell_offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        set_ids, sizes, *list_columns = batch["members"].flatten().flatten()
        set_ids, sizes, (tokens, markers) = (
            set_ids.to_numpy(),
            sizes.to_numpy(),
            map(list_view, list_columns),
        )
        roots = np.arange(len(set_ids))
        for start, end in zip(cell_offsets, cell_offsets[1:]):
            cell_markers, marker_offsets = _slice_lists(*markers, start, end)
            if np.diff(run_offsets(np.sort(cell_markers))).max(initial=0) < end - start:
                cell_sets = SetCollection(
                    sizes[start:end], *_slice_lists(*tokens, start, end)
                )
                skip_markers = SetCollection(
                    np.diff(marker_offsets), cell_markers, marker_offsets
                )
                roots[start:end] = start + find_component_roots(
                    cell_sets, percent, skip_markers
                )
        is_non_root = roots != np.arange(len(roots))
        yield set_ids[is_non_root], set_ids[roots[is_non_root]]


def _slice_lists(
    values: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, ...]:
    return (
        values[offsets[start] : offsets[end]],
        offsets[start : end + 1] - offsets[start],
    )


def _get_component_representatives(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Map each set's ``digest`` to the ``first`` row of its connected component."""
    spark = sets.sparkSession
    components = connected_components(links).withColumnRenamed("id", "set_id")
    assigned_df = sets.join(components, "set_id", "left").select(
        "digest", "first", F.coalesce("component", "set_id").alias("component")
    )
    stored_df = store(spark, lambda: assigned_df).df
    representatives = store(
        spark, lambda: stored_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    return lookup(stored_df.drop("first"), representatives, "component").drop(
        "component"
    )
