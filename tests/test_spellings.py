"""Tests for fuzzy matching and connected components against brute-force references."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from starwright.operators import edit_distance
from starwright.operators.components import connected_components
from starwright.operators.edit_distance import find_nearest_terms, find_one_edit_edges
from starwright.plans import translation
from tests.support import assert_same_rows, make_df, collect_rows, fetch_sql_rows


@cache
def distance(a, b):
    """Return the Levenshtein distance, capped at 3."""
    if abs(len(a) - len(b)) > 2 or len(set(a) ^ set(b)) > 4:
        return 3
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        curr_row = [i]
        for j, char_b in enumerate(b):
            curr_row.append(
                min(
                    prev_row[j] + (char_a != char_b),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return min(prev_row[-1], 3)


def long_edit_distance(a, b, max_edits=2):
    """Compute :func:`distance` for long code point arrays by trying each edit at the first mismatch."""
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    if not len(mismatches):
        return min(abs(len(a) - len(b)), max_edits + 1)
    a, b = a[mismatches[0] :], b[mismatches[0] :]
    suffix_pairs = [(a[1:], b[1:]), (a[1:], b), (a, b[1:])] if max_edits else []
    return 1 + min(
        (long_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs), default=0
    )


def group_spellings_reference(texts):
    groups = []
    for text in texts:
        linked = [
            group
            for group in groups
            if any(distance(text, other) == 1 for other in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            {text}.union(*linked)
        ]
    return groups


def find_nearest_term_reference(value, terms):
    edits, term = min(
        ((distance(value, term), term) for term in terms), default=(3, None)
    )
    return (term, edits) if edits <= 2 else (None, None)


def random_texts(seed, count, alphabet, lengths, prefix=""):
    rng = random.Random(seed)
    return sorted(
        {
            prefix + "".join(rng.choices(alphabet, k=rng.choice(lengths)))
            for _ in range(count)
        }
    )


def partition(components_df):
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    return sorted(map(sorted, nodes_by_component.values()))


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    hub_edges = [(n, 1000) for n in range(1001, 1400)]
    edges_df = make_df(
        spark,
        [*chain_edges, *hub_edges, *hub_edges[:5], (-1, -2), (-2, -1), (-7, -7)],
        "a long, b long",
    )
    expected = [[-2, -1], list(range(301)), list(range(1000, 1400))]
    assert partition(connected_components(edges_df)) == expected


def test_one_edit_edges_yield_same_components_as_reference(spark):
    texts = random_texts(1, 300, "aع😀 ", range(0, 9))
    df = make_df(spark, list(enumerate(texts)), "id long, text string")
    edges = collect_rows(find_one_edit_edges(df, "id", "text"))
    assert all(distance(texts[a], texts[b]) == 1 for a, b in edges)
    actual = partition(connected_components(make_df(spark, edges, "a long, b long")))
    expected = [
        sorted(map(texts.index, group))
        for group in group_spellings_reference(texts)
        if len(group) > 1
    ]
    assert actual == sorted(expected)


@pytest.mark.parametrize("crowd_size", [1, 1000])
def test_nearest_terms_match_reference_regardless_of_block_size(spark, crowd_size):
    terms = random_texts(2, 120, "abع😀", range(0, 8)) + random_texts(
        3, 60, "0123", [3, 4], "BSc "
    )
    terms += random_texts(7, 40, "01a", [1, 2, 3], "Master of aa")
    values = random_texts(4, 200, "abcع😀", range(0, 10)) + random_texts(
        5, 80, "01239", [2, 4, 5], "BSx "
    )
    for prefix in ("Mster of aa", "Msterof aa", "Masster of aa", "Master of a"):
        values = sorted({*values, *random_texts(8, 30, "01a9", range(5), prefix)})
    result_df = find_nearest_terms(
        make_df(spark, [(value,) for value in values], "text string"),
        "text",
        make_df(spark, [(term,) for term in terms], "text string"),
        "text",
        crowd_size,
    )
    assert_same_rows(
        collect_rows(result_df),
        [(value, *find_nearest_term_reference(value, terms)) for value in values],
    )


@pytest.mark.parametrize("layout", ["{stem}{own}", "{own}{stem}", "{half}{own}{half}"])
def test_terms_with_long_common_substring_need_few_passes_and_intermediate_rows(
    spark, layout, monkeypatch
):
    stem = "".join(random.Random(1).choices("abcdefgh ع😀", k=1600))
    rng = random.Random(2)
    unique_parts = random_texts(6, 110, "0123456789", [3])[:100]
    terms = [
        layout.format(stem=stem, half=stem[:800], own=part) for part in unique_parts
    ]

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [0, 1, 799, 801, 802, 1600, 1602, rng.randrange(1600)]
            )
            text = (
                text[:position]
                + rng.choice(["", "7", "77"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    terms_df = make_df(spark, [(term,) for term in terms], "term string")
    texts = set(map(add_typos, terms))
    values_df = make_df(spark, [(text,) for text in texts], "text string")
    materialized = []
    materialize = edit_distance.materialize
    monkeypatch.setattr(
        edit_distance,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    result_df = find_nearest_terms(values_df, "text", terms_df, "term")
    assert sum("term" in table.df.columns for table in materialized) <= 4
    assert sum(table.row_count for table in materialized) < 10_000

    code_points = {text: np.array(list(map(ord, text))) for text in (*texts, *terms)}
    nearest = {
        text: min(
            (long_edit_distance(code_points[text], code_points[t]), t) for t in terms
        )
        for text in texts
    }
    expected = [
        (text, *((term, n) if n <= 2 else (None, None)))
        for text, (n, term) in nearest.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def spelling_counts(data_dir):
    query = "SELECT specialization FROM scholarship_batches WHERE specialization IS NOT NULL"
    return Counter(text for (text,) in fetch_sql_rows(data_dir, query))


def test_variant_groups_use_most_frequent_spelling_as_canonical(spark, data_dir):
    counts = spelling_counts(data_dir)
    expected = [
        (
            text,
            counts[text],
            min(group, key=lambda spelling: (-counts[spelling], spelling)),
            len(group),
            sum(map(counts.get, group)),
        )
        for group in group_spellings_reference(counts)
        for text in group
    ]
    assert_same_rows(
        collect_rows(translation.specialization_variant_groups(spark, data_dir)),
        expected,
    )


def test_suggestions_use_nearest_term_from_either_dictionary(spark, data_dir):
    labels = dict(
        fetch_sql_rows(data_dir, "FROM title_dictionary")
        + fetch_sql_rows(data_dir, "FROM value_dictionary")
    )
    expected = [
        (text, count, term, labels.get(term), edits)
        for text, count in spelling_counts(data_dir).items()
        if text not in labels
        for term, edits in [find_nearest_term_reference(text, labels)]
    ]
    assert_same_rows(
        collect_rows(translation.suggest_translations(spark, data_dir)), expected
    )
