"""MaxScore matches brute-force search, and cross-polytope LSH reaches at least 90% recall."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from starwright.llm import block_search, queries, queries_sql
from starwright.llm.bucket_search import assign_cells, search_buckets
from starwright.llm.cross_polytope import (
    CrossPolytopeHasher,
    ShardHashTables,
    TuningResult,
    hadamard_transform,
    find_nearest_neighbours,
)
from starwright.llm.integer_vectors import SCORE_LIMIT, quantize
from starwright.llm.maxscore import ShardPostings, find_top_inner_products
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    fetch_sql_rows,
)

NAN, INFINITY = float("nan"), float("inf")


def brute_force(query_rows, rows, k, cost_fn):
    for query_id, query in query_rows:
        costs = sorted(
            (cost_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, value)
            for rank, (value, vec_id) in enumerate(costs[:k], 1)
        )


def recall(actual, expected):
    pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in pairs for row in expected])


@settings(max_examples=400, deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(2, 40), st.integers(0, 7)),
        elements=st.integers(-4, 9),
    ),
    st.integers(1, 6),
)
def test_pruning_preserves_top_k(weights, k):
    scores = weights @ weights[0]
    expected = sorted(range(1, len(weights)), key=lambda row: (-scores[row], row))[:k]
    rows, top_scores = ShardPostings(weights, k).top(
        weights[0], np.arange(len(weights)) > 0
    )
    assert (
        rows.tolist() == expected and top_scores.tolist() == scores[expected].tolist()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        np.int64,
        (12, 3),
        elements=st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1),
    )
)
def test_ranking_is_exact_across_int64_range(weights):
    scores = weights.astype(object) @ weights[0].astype(object)
    expected = sorted(range(12), key=lambda row: -scores[row])[:3]
    rows, top_scores = ShardPostings(weights, 3).top(weights[0], np.ones(12, bool))
    assert (
        rows.tolist() == expected
        and (top_scores == np.clip(scores[expected], -SCORE_LIMIT, SCORE_LIMIT)).all()
    )


def test_frequent_low_weight_terms_are_probed_for_few_rows(monkeypatch):
    rng = np.random.default_rng(1)
    weights = np.hstack(
        [rng.integers(1, 3, (5000, 10)), 100 * (rng.random((5000, 2)) < 0.01)]
    )
    probe_sizes, probe = [], ShardPostings._probe
    monkeypatch.setattr(
        ShardPostings,
        "_probe",
        lambda *args: probe_sizes.append(len(args[2])) or probe(*args),
    )
    ShardPostings(weights, 10).top(np.ones(12, np.int64), np.ones(5000, bool))
    assert len(probe_sizes) == 10 and max(probe_sizes) < 150


def test_shards_and_blocks_merge_to_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(block_search, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(2)
    rows = [(n, rng.integers(-2, 3, n % 6).tolist()) for n in range(90)]
    rows += [rows[5], rows[11], (100, [2**40]), (101, [2**60 + 1, -(2**60), 2**60])]
    invalid_rows = [(None, [1]), (200, None), (201, [1, None])]
    df = make_df(spark, rows + invalid_rows, "vec_id long, weights array<long>")
    df = df.selectExpr("*", "1 AS id", "2 AS score")
    result_df = find_top_inner_products(
        df.filter("vec_id < 12 OR vec_id >= 200"), df, 7, shard_rows=20
    )
    expected = brute_force(
        rows[:12], rows, 7, lambda a, b: -sum(x * y for x, y in zip(a, b))
    )
    assert_same_rows(collect_rows(result_df), [(*row[:3], -row[3]) for row in expected])


def test_quantize_floors_weights_and_nulls_non_finite_components(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [NAN], [-INFINITY], [1e6]]
    df = make_df(spark, list(enumerate(vectors)), "id long, vector array<float>")
    actual = collect_rows(df.select("id", quantize(F.col("vector"), 1024)))
    assert [weights for _, weights in actual] == [
        [512, -1],
        [],
        None,
        [1024, None],
        [None],
        [None],
        [1024 * 10**6],
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        spark.range(1).select(quantize(F.array(F.col("id") + 1e30), 1024)).collect()


def test_int64_overflow_raises_only_for_returned_scores(spark):
    df = make_df(
        spark,
        [(1, [2**40]), (2, [3]), (3, [-(2**40)])],
        "vec_id long, weights array<long>",
    )
    assert collect_rows(find_top_inner_products(df.filter("vec_id = 1"), df, 1)) == [
        (1, 1, 2, 3 * 2**40)
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        find_top_inner_products(df.filter("vec_id = 1"), df, 2).collect()


def test_exact_search_job_matches_sql(spark, sample_dir):
    result_df = queries.top_scoring_vectors(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.TOP_SCORING_VECTORS)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & col).bit_count() for col in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    values = np.random.default_rng(1).normal(size=(16, 3, 2))
    assert hadamard_transform(values.copy()) == pytest.approx(
        np.tensordot(matrix, values, 1)
    )


@pytest.mark.parametrize("hashes", [1, 2])
def test_probe_sequence_starts_at_hash_key_and_covers_all_buckets(hashes):
    hasher = CrossPolytopeHasher(7, 5, hashes)
    vectors = np.random.default_rng(1).normal(size=(20, 7))
    probes = np.array(list(hasher.probes(vectors, hasher.buckets)))
    assert (probes[:, :, 0] == hasher.keys(1e200 * vectors)).all()
    assert (np.sort(probes) == np.arange(hasher.buckets)).all()


def test_tuned_lsh_finds_neighbours_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + 0.2 * rng.normal(
        size=(4000, 32)
    )
    nearest = [
        np.linalg.norm(vectors - query, axis=1).argsort()[1:11]
        for query in vectors[::20]
    ]
    hashers = [CrossPolytopeHasher(32, 16, hashes) for hashes in (1, 2, 3)]
    tuning = TuningResult.cheapest(
        vectors[:2000:20], vectors[nearest[:100]], vectors[::3], 65_536, hashers, 0.97
    )
    tables = ShardHashTables(tuning.hasher, vectors, tuning.hasher.keys(vectors))
    query_probes = tuning.hasher.probes(vectors[2000::20], tuning.probes)
    candidates = [
        tables.candidates(probes, np.ones(4000, bool), 10) for probes in query_probes
    ]
    assert (
        tuning.hasher.hashes > 1
        and np.mean([len(rows) for rows in candidates]) < 0.05 * 4000
    )
    assert (
        np.mean(
            [
                np.isin(expected, rows)
                for expected, rows in zip(nearest[100:], candidates)
            ]
        )
        >= 0.9
    )


def test_routed_search_matches_brute_force_within_probed_buckets(
    spark, nothing_is_small
):
    rng = np.random.default_rng(4)

    def make_bucketed_rows(ids):
        return [
            (n, rng.integers(0, 3, 3).tolist(), [n % 2 * n % 7, 10 + n % 11, 30 + n])
            for n in ids
        ]

    rows = make_bucketed_rows(range(150)) * 2
    query_rows = [*make_bucketed_rows(range(0, 400, 3)), (999, [1], [-1])]
    schema = "id long, vector array<double>, buckets array<long>"
    result_df = search_buckets(
        make_df(spark, query_rows, schema),
        make_df(spark, rows, schema),
        5,
        cell_rows=60,
    )
    expected = []
    for query_id, query, buckets in query_rows:
        candidates = [row[:2] for row in rows if set(buckets) & set(row[2])]
        expected += brute_force(
            [(query_id, query)],
            candidates,
            5,
            lambda a, b: np.linalg.norm(np.subtract(a, b)),
        )
    assert_same_rows(collect_rows(result_df), expected)


def test_only_skewed_buckets_are_split_into_cells(spark):
    entries_df = spark.range(9000).selectExpr("id AS tag", "id % 2 = 0 AS is_query")
    cells_df = assign_cells(
        entries_df.withColumn("bucket", F.expr("if(tag < 3000, 0, tag)")), 500
    )
    assert (
        cells_df.groupBy("cell", "is_query").count().agg(F.max("count")).first()[0]
        < 600
    )
    assert cells_df.count() == 6000 + 3 * 3000


def test_routing_is_chosen_when_shards_outnumber_probes():
    tuning = TuningResult(CrossPolytopeHasher(64, 32, 2), probes=4, share=0.001)
    assert not tuning.favours_routing(
        10**4, 10**6, 65_536
    ) and not tuning.favours_routing(10, 10**10, 65_536)
    assert tuning.favours_routing(10**8, 10**10, 65_536)


@pytest.mark.parametrize("routed", [False, True])
def test_recall_holds_for_unnormalized_vectors(spark, routed):
    rng = np.random.default_rng(3)
    rows = list(
        enumerate(
            (rng.normal(0.3, 1, (3000, 20)) * rng.uniform(0.2, 3, (3000, 1))).tolist()
        )
    )
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    actual = collect_rows(
        find_nearest_neighbours(df.filter("vec_id < 60"), df, routed=routed)
    )
    assert (
        len(actual) == 600
        and recall(actual, list(brute_force(rows[:60], rows, 10, math.dist))) >= 0.9
    )
    assert all(
        math.isclose(score, math.dist(rows[a][1], rows[b][1]))
        for a, _, b, score in actual
    )


@pytest.mark.parametrize("routed", [False, True])
def test_small_input_returns_all_valid_rows_with_ties_broken_by_id(spark, routed):
    rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (2, [0.0, -1.0]),
        (1, [-1.0]),
        (4, [1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        *enumerate([None, [], [0.0, 0.0], [1.0, None], [NAN], [INFINITY]], 5),
    ]
    df = make_df(
        spark, rows + invalid_rows, "vec_id long, embedding array<float>"
    ).selectExpr("*", "1 AS keys")
    result_df = find_nearest_neighbours(
        df.filter("vec_id = 0 OR vec_id > 4"), df, tables=1, routed=routed
    )
    expected = [(4, 0.0), (2, 2**0.5), (2, 2**0.5), (3, 2**0.5), (1, 2.0)]
    assert_same_rows(
        collect_rows(result_df),
        [(0, rank, *row) for rank, row in enumerate(expected, 1)],
    )


def test_empty_input_returns_no_results(spark):
    empty_df = make_df(
        spark, [], "vec_id long, embedding array<float>, weights array<long>"
    )
    assert (
        find_nearest_neighbours(empty_df, empty_df).isEmpty()
        and find_top_inner_products(empty_df, empty_df).isEmpty()
    )
    assert find_nearest_neighbours(empty_df, empty_df, routed=True).isEmpty()


def test_nearest_neighbour_job_reaches_90_percent_recall(spark, sample_dir):
    rows = fetch_sql_rows(sample_dir, "SELECT vec_id, embedding FROM embeddings")
    expected = list(
        brute_force([row for row in rows if row[0] % 100 == 0], rows, 10, math.dist)
    )
    actual = collect_rows(queries.nearest_vectors(spark, sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
