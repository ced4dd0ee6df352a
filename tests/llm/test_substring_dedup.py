"""Substring deduplication removes the same words as a brute-force reference implementation."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import queries, queries_sql, substring_dedup
from starwright.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from starwright.llm.suffix_tree import (
    PrefixPartitioner,
    Subtrees,
    get_branch_depths,
    compute_leaf_labels,
    compute_prefix_fingerprints,
)
from starwright.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    random_words,
    split_into_words,
)
from tests.support import assert_matches_sql, make_df, sort_rows, collect_rows


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def brute_force(rows, size):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_into_words(text), size)
    )
    for doc_id, text in rows:
        words = split_into_words(text)
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, size))
            if counts[window] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + size)}
        yield doc_id, [
            word for pos, word in enumerate(words) if pos not in removed
        ], len(words), len(removed)


def assert_equals_brute_force(spark, rows, size):
    actual = collect_rows(remove_repeated_spans(make_documents(spark, rows), size))
    assert sort_rows(
        (doc_id, split_into_words(text), *counts) for doc_id, text, *counts in actual
    ) == sort_rows(brute_force(rows, size))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.none(), st.text("ab  \t\n\x0b\x1f" + "é" * 3, max_size=90)),
        min_size=1,
    )
)
def test_words_split_on_ascii_whitespace_and_have_distinct_fingerprints(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_into_words(text)]
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.fingerprints()))
        == len(set(zip(actual, words.fingerprints())))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("ab", max_size=80), st.integers(1, 9))
def test_branch_depths_match_common_prefixes_and_deep_nodes_group_duplicate_windows(
    letters, size
):
    depths = get_branch_depths(size)
    windows = sliding_windows(letters, size)
    tree = Subtrees(
        compute_leaf_labels(
            compute_prefix_fingerprints(Words.of(pa.array([" ".join(letters)])), size)[
                1
            ]
        ),
        depths,
    )
    leaves = [windows[leaf] for leaf in tree.leaves]
    prefix_depths = [
        max((d for d in depths if a[:d] == b[:d]), default=0)
        for a, b in zip(leaves, leaves[1:])
    ]
    assert tree.fork_depths.tolist() == prefix_depths
    node_sizes = {
        leaves[start]: end - start for start, end in zip(*tree.deep_nodes(size))
    }
    assert node_sizes == {
        window: count for window, count in Counter(windows).items() if count > 1
    }


@pytest.mark.parametrize("size", [1, 2, 7, 35])
def test_repetitive_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    vocab_size = {1: 3000, 2: 60, 7: 3, 35: 2}[size]
    rows = [
        (n, " ".join(random_words(n, rng.randrange(120), vocab_size)))
        for n in range(60)
    ]
    for period in (1, 3, 34, 35):
        rows.append(
            (100 + period, " ".join(random_words(period, period) * (70 // period)))
        )
    assert_equals_brute_force(spark, rows, size)


def test_removes_repeated_spans_of_at_least_35_words_at_any_offset(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, random_text(8, 40)),
        (8, random_text(8, 40)),
        (None, random_text(9, 50)),
        (None, random_text(10, 50)),
    ]
    for length in (34, 35, 36, 80):
        passage = random_text(-length, length)
        rows.append((length, f"{passage}\n{random_text(length + 1000, 9)}"))
        rows.append((-length, f"{random_text(length + 2000, 21)}\t{passage}"))
    rows.append(
        (
            11,
            f"{random_text(11, 60_000)} {random_text(-80, 80)} {random_text(12, 60_000)} {random_text(11, 50)}",
        )
    )
    assert_equals_brute_force(spark, rows, 35)


def test_boilerplate_and_shared_prefixes_match_brute_force(spark):
    boilerplate = random_text(1, 60)
    prefix = random_text(2, 28)
    rows = [
        (
            n,
            f"{random_text(n + 9, 3)} {boilerplate} {n} {prefix} {random_text(n // 2 + 999, n % 20)}",
        )
        for n in range(400)
    ]
    assert_equals_brute_force(spark, rows, 35)


def test_frequent_prefixes_are_extended_until_partitions_are_balanced(spark):
    texts = [
        " ".join(f"the same {n} {word}" for word in random_words(n, 50))
        for n in range(40)
    ]
    texts.append("z " * 3000)
    passages_df = make_df(spark, list(enumerate(texts)), "passage long, text string")
    _, prefixes = compute_prefix_fingerprints(Words.of(pa.array(texts)), 35)
    partitioner = substring_dedup._plan_prefix_partitions(
        passages_df, 35, prefixes.shape[1], 16
    )
    partition_ids, is_known_duplicate = partitioner.route(prefixes)
    assert is_known_duplicate.sum() == 3000 - 34
    sizes = np.bincount(partition_ids[~is_known_duplicate])
    assert sizes.max() < 2 * sizes.mean()
    first_word_partition_ids, _ = PrefixPartitioner(16, partitioner.frequent[:0]).route(
        prefixes
    )
    assert np.bincount(first_word_partition_ids).max() > 4 * sizes.mean()


def test_removes_only_repeated_words_and_their_trailing_whitespace(spark):
    rows = [
        (1, " keep\n\na b  c\n\tthis \n"),
        (2, "a\tb c"),
        (3, None),
        (4, " as  it was "),
    ]
    df = make_documents(spark, rows).selectExpr(
        "*", "7 AS key", "8 AS n_words", "9 AS bounds"
    )
    deduplicated_df = remove_repeated_spans(df, 3, keep=df.columns)
    assert deduplicated_df.columns == [
        "doc_id",
        "key",
        "bounds",
        "text",
        "n_words",
        "n_removed",
    ]
    assert [row[3] for row in collect_rows(deduplicated_df)] == [
        " keep\n\nthis \n",
        "",
        None,
        " as  it was ",
    ]
    assert collect_rows(find_repeated_spans(df, 3).drop("key")) == [
        (1, 1, 4),
        (2, 0, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()


def test_substring_dedup_job_matches_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.REPEATED_PASSAGES)
