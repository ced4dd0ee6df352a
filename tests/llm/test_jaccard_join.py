"""Tests that the Jaccard join returns the same pairs and connected components as an all-pairs comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import jaccard_join, queries, queries_sql, set_skipping
from starwright.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from starwright.llm.set_skipping import SetCollection, SkippingIndex, find_similar_sets
from starwright.llm.tasks import lengths_to_offsets
from starwright.sources.tables import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    random_text,
    random_words,
    split_into_words,
)
from tests.support import assert_matches_sql, executed_plan, sort_rows, collect_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_collection(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return SetCollection(
        sizes,
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(sizes),
    )


def expected_similar_pairs(sets, percent):
    indexed_pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in indexed_pairs
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    }


def actual_similar_pairs(sets, percent):
    return sorted(
        (min(a, b), max(a, b))
        for a, matches in find_similar_sets(make_collection(sets), percent)
        for b in matches
    )


def brute_force(rows, size=5, percent=75):
    tokenized = [split_into_words((text or "").translate(LOWER)) for _, text in rows]
    sets = [
        {tuple(w[n : n + size]) for n in range(max(len(w) - size + 1, 1)) if w}
        for w in tokenized
    ]
    groups = list(range(len(rows)))
    for a, b in expected_similar_pairs(sets, percent):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), shingles, doc_group in zip(rows, sets, groups):
        ids = [
            other_id
            for (other_id, _), group in zip(rows, groups)
            if group == doc_group and other_id is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None)


def assert_equals_brute_force(spark, rows, size=5, percent=75, **options):
    actual_df = find_near_duplicate_groups(
        make_documents(spark, rows), size, percent, **options
    )
    expected = sort_rows(brute_force(rows, size, percent))
    assert (
        collect_rows(actual_df.select("doc_id", "n_shingles", "component_id"))
        == expected
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 24), max_size=9), min_size=1, max_size=14),
    st.integers(1, 18),
    st.sampled_from([1, 30, 50, 75, 90, 100]),
)
def test_skipping_finds_all_similar_pairs(differences, base_size, percent):
    sets = [
        frozenset(range(base_size)) ^ difference or frozenset([99])
        for difference in differences
    ]
    assert actual_similar_pairs(sets, percent) == sorted(
        expected_similar_pairs(sets, percent)
    )


def test_sparse_sets_use_token_lists_instead_of_bitmaps():
    sets = [set(range(n, n + 8)) for n in range(1000)] + [{-1}]
    assert make_collection(sets)._bitmaps is None and actual_similar_pairs(
        sets, 75
    ) == [(n, n + 1) for n in range(999)]


def test_near_duplicates_reuse_results_of_single_probe_set(monkeypatch):
    probes = []
    original_candidates = SkippingIndex.candidates
    monkeypatch.setattr(
        SkippingIndex,
        "candidates",
        lambda index, n: probes.append(n) or original_candidates(index, n),
    )
    sets = [set(range(100)) - {n} | {100 + n} for n in range(50)]
    assert actual_similar_pairs(sets, 75) == list(combinations(range(50), 2))
    assert set(probes) == {0}


def test_index_skips_entries_by_token_position():
    # Tokens 0 to 7 are in all but the last two sets. Those two share only one token, which is
    # too late in the token order for the pair to reach the threshold.
    sets = [{*range(8), 50 + n} for n in range(3)] + [
        {40, *range(60, 68)},
        {40, *range(70, 78)},
    ]
    index = SkippingIndex(make_collection(sets), 75)
    assert index.candidates(0).tolist() == [1, 2] and index.candidates(3).tolist() == []


def test_edge_cases_thresholds_and_transitive_chains_match_brute_force(spark):
    words = [f"c{n}" for n in range(200)]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, "Éa b"),
        (22, "éa b"),
        (23, "éA\n\tB "),
        (None, "éa b"),
        *((30 + n, " ".join(words[8 * n : 8 * n + 60])) for n in range(12)),
        *((50 + length, " ".join(random_words(1, length))) for length in (44, 34)),
        *((150 + length, " ".join(random_words(2, length))) for length in (44, 33)),
        (300, random_text(3, 30_000)),
        (301, replace_random_words(random_words(3, 30_000), 1, 500)),
    ]
    assert_equals_brute_force(spark, rows)


@pytest.mark.parametrize(("size", "percent"), [(5, 75), (2, 60)])
def test_dense_clusters_match_brute_force(spark, nothing_is_small, size, percent):
    rng = random.Random(size)
    base_words = random_words(0, 120)
    rows = [
        (n, replace_random_words(base_words, n, rng.choice([0, 1, 2, 3, 4, 6, 9, 14])))
        for n in range(150)
    ]
    rows += [
        (200 + n, replace_random_words(split_into_words(rows[n][1]), -n, 1))
        for n in range(0, 150, 3)
    ]
    rows += [
        (400 + n, f"{' '.join(base_words[:70])} {random_text(n + 1, n)}")
        for n in range(40)
    ]
    assert_equals_brute_force(spark, rows, size, percent, block_tokens=3000)


def test_templated_pages_match_brute_force_and_no_pair_is_verified_twice(
    spark, monkeypatch
):
    rng = random.Random(4)
    template = random_words(5, 200)
    cells = []
    verify_counts = Counter()
    pages = [
        [f"v{rng.randrange(5)}" if n % 16 == 8 else w for n, w in enumerate(template)]
        for _ in range(300)
    ]
    original_map_batches = jaccard_join.map_batches
    original_overlaps = SetCollection.overlaps

    def spy_map_batches(df, func, schema):
        if df.columns == ["members"]:
            cells.extend(df.toArrow().to_batches(1))
        return original_map_batches(df, func, schema)

    def spy_overlaps(sets, probe, candidates):
        if sets.sizes.min() > 100:
            verify_counts.update(
                frozenset([ids[probe], ids[candidate]]) for candidate in candidates
            )
        return original_overlaps(sets, probe, candidates)

    monkeypatch.setattr(jaccard_join, "map_batches", spy_map_batches)
    assert_equals_brute_force(
        spark,
        [(n, " ".join(page)) for n, page in enumerate(pages)],
        block_tokens=15_000,
    )
    # Deriving results from a similar set computes overlaps beyond a cell's own pairs,
    # so rerun the join on the captured cells with derivation disabled.
    monkeypatch.setattr(set_skipping, "DERIVE_PERCENT", 0)
    monkeypatch.setattr(SetCollection, "overlaps", spy_overlaps)
    for cell in cells:
        ids = cell["members"].flatten().field("set_id").to_pylist()
        list(jaccard_join._join_cells(75, [cell]))
    assert (
        len(cells) > 20
        and len(verify_counts) > 10_000
        and max(verify_counts.values()) == 1
    )


def test_deduplication_keeps_one_full_row_per_group_and_shuffles_text_once(
    spark, nothing_is_small
):
    text = random_text(1, 50)
    rows = [(3, text), (2, f"{text} more"), (2, f"{text} more"), (None, text)]
    rows += [(None, "alone"), (5, None), (6, None)]
    docs_df = materialize(make_documents(spark, rows)).df.selectExpr(
        "*", "'k' AS key", "'r' AS row", "0 AS id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and executed_plan(deduped_df).count("Exchange") == 2
    )
    assert [row[:2] for row in collect_rows(deduped_df)] == [
        (2, f"{text} more"),
        (5, None),
        (6, None),
        (None, "alone"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_near_duplicate_components_query_matches_sql(spark, sample_dir):
    components_df = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(components_df, sample_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
