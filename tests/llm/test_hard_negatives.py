"""Tests that GNAT search matches brute force exactly and prunes most rows on clustered vectors."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starwright.llm import gnat, hard_negatives, queries, queries_sql
from starwright.llm.gnat import NO_SCORE, SplitNode, Gnat, LabelledVectors, ScoreRanges
from starwright.llm.hard_negatives import DistributedGnat, mine_hard_negatives
from starwright.llm.integer_vectors import SCORE_LIMIT, inner_products
from tests.support import assert_matches_sql, make_df, collect_rows

SCHEMA = "vec_id long, label string, weights array<long>"


def brute_force(anchors, rows, num_positives, num_negatives):
    for anchor_id, anchor_label, anchor in anchors:
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), n, label)
            for n, label, vector in rows
        ]
        candidates = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in candidates if row[2] == anchor_label
        ][:num_positives]:
            negatives = [
                row
                for row in candidates
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[:num_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def make_clustered_vectors(num_vectors, num_clusters, seed=1):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, 32))
    vectors = centroids[np.arange(num_vectors) % num_clusters] + 0.02 * rng.normal(
        size=(num_vectors, 32)
    )
    return np.floor(
        1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)


def leaves(node, depth=0):
    if isinstance(node, SplitNode):
        return [leaf for child in node.children for leaf in leaves(child, depth + 1)]
    return [(len(node.ids), depth)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 4), st.integers(1, 4)),
        elements=st.integers(-(2**63), 2**63 - 1),
    )
)
def test_inner_products_are_exact_and_saturate_on_overflow(vectors):
    exact = vectors.astype(object) @ vectors.astype(object).T
    assert (
        inner_products(vectors, vectors).tolist()
        == np.clip(exact, -SCORE_LIMIT, SCORE_LIMIT).tolist()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 50), st.integers(1, 3)),
        elements=st.integers(-6, 6),
    ),
    st.lists(
        st.tuples(st.integers(-40, 40), st.integers(0, 60)), min_size=1, max_size=5
    ),
    st.sampled_from([1, 10**7]),
    st.booleans(),
)
def test_pruning_preserves_range_query_results(
    vectors, spans, outlier_scale, same_label
):
    vectors[-1] *= outlier_scale
    rows, (min_scores, widths) = (
        LabelledVectors(np.arange(len(vectors)), np.arange(len(vectors)) % 2, vectors),
        np.array(spans).T,
    )
    ranges = ScoreRanges(
        rows, np.arange(len(spans)) % len(vectors), min_scores, min_scores + widths
    )
    ids, scores = Gnat.build(rows, leaf_rows=2, arity=3).best(ranges, 3, same_label)
    for i, anchor in enumerate(ranges.anchor):
        products = vectors @ vectors[anchor]
        is_eligible = ((rows.labels == anchor % 2) == same_label) & (rows.ids != anchor)
        in_range = np.flatnonzero(
            is_eligible & (products >= min_scores[i]) & (products <= ranges.highest[i])
        )
        assert (
            ids[i, scores[i] != NO_SCORE].tolist()
            == sorted(in_range, key=lambda n: -products[n])[:3]
        )


def test_range_search_prunes_most_leaves_on_clustered_vectors(monkeypatch):
    vectors = make_clustered_vectors(20_000, 200)
    pair_counts = []
    rows = LabelledVectors(np.arange(20_000), np.arange(20_000) % 7, vectors)
    monkeypatch.setattr(
        gnat,
        "inner_products",
        lambda a, b: pair_counts.append(len(a) * len(b)) or a @ b.T,
    )
    ranges = ScoreRanges(
        rows.take(np.arange(100)),
        np.arange(100),
        np.full(100, 300_000),
        np.full(100, 900_000),
    )
    _, scores = Gnat.build(rows, leaf_rows=128).best(ranges, 10, same_label=False)
    products = np.where(
        rows.labels[:100, None] != rows.labels, vectors[:100] @ vectors.T, 0
    )
    assert (
        scores == -np.sort(-np.where(products <= 900_000, products, 0))[:, :10]
    ).all()
    assert sum(pair_counts) < 0.1 * products.size


def test_duplicate_vectors_keep_leaf_size_and_depth_bounded():
    vectors = np.vstack(
        [np.ones((9_000, 32), np.int64), make_clustered_vectors(1_000, 10)]
    )
    sizes, depths = zip(
        *leaves(
            Gnat.build(
                LabelledVectors(np.arange(10_000), np.zeros(10_000), vectors)
            ).root
        )
    )
    assert sum(sizes) == 10_000 and max(sizes) <= gnat.LEAF_ROWS and max(depths) <= 8


def test_root_routes_anchors_to_few_shards_and_splits_skewed_branch(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(2_000, 10),
            np.repeat(make_clustered_vectors(1, 1, seed=2), 1_000, axis=0),
        ]
    )
    vectors_df = make_df(
        spark,
        [(n, "a", v) for n, v in enumerate(vectors.tolist())],
        "id long, label string, vector array<long>",
    )
    tree = DistributedGnat.build(vectors_df, shard_components=32 * 150)
    ranges_expr = "array(named_struct('tag', 0L, 'lowest', 900000L, 'highest', 2000000L)) AS windows"
    shard_counts = dict(
        collect_rows(
            tree.visits(vectors_df.selectExpr("*", ranges_expr)).groupBy("id").count()
        )
    )
    assert (
        shard_counts[2_500] >= 1_000 / 150
        and 0 < max(shard_counts[n] for n in range(2_000)) < tree.first_shards[-1] / 5
    )


def test_edge_cases_match_brute_force_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_COMPONENTS", 40)
    rng = np.random.default_rng(2)
    rows = [
        (n, ["a", "", "b"][n % 3], rng.integers(-3, 5, n % 5).tolist())
        for n in range(-3, 150)
    ]
    rows += [
        rows[5],
        rows[60],
        (300, "a", [2**56 + 1, 3]),
        (301, "b", [2**55 + 1]),
        (302, "alone", [1, 1]),
    ]
    invalid_rows = [
        (None, "a", [9]),
        (400, None, [9]),
        (401, "a", None),
        (402, "b", [9, None]),
    ]
    anchors = [
        *rows[:25],
        rows[-1],
        (500, "a", [1, 0, 0, 0, 0, 7]),
        (501, "unknown", [1]),
    ]
    anchors_df, corpus_df = (
        make_df(spark, valid_rows + invalid_rows, SCHEMA).selectExpr(
            "*", "1 AS id", "2 AS rank"
        )
        for valid_rows in (anchors * 2, rows)
    )
    actual_df = mine_hard_negatives(anchors_df, corpus_df, 4, 6, shard_components=80)
    assert Counter(collect_rows(actual_df)) == Counter(brute_force(anchors, rows, 4, 6))


def test_empty_input_returns_no_rows_and_selected_score_overflow_raises(spark):
    empty_df = make_df(spark, [], SCHEMA)
    overflow_df = make_df(spark, [(1, "a", [2**40]), (2, "a", [2**40])], SCHEMA)
    assert (
        mine_hard_negatives(empty_df, overflow_df).isEmpty()
        and mine_hard_negatives(overflow_df, empty_df).isEmpty()
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        mine_hard_negatives(overflow_df, overflow_df)


def test_training_triples_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.training_triples(spark, sample_dir),
        sample_dir,
        queries_sql.TRAINING_TRIPLES,
    )


def test_subtree_is_replicated_once_per_block_of_routed_anchors(spark):
    subtrees_df = spark.range(50).selectExpr(
        "id AS shard", "binary(string(id)) AS subtree"
    )
    routed_df = spark.range(1200).selectExpr(
        "id", "if(id < 1000, 0, 1 + id % 10) AS shard"
    )
    anchors_df, replicated_df = DistributedGnat(
        None, 1.0, np.arange(51), subtrees_df
    ).meetings(routed_df, 100)
    expected_keys = sorted(
        [*((0, block) for block in range(10)), *((shard, 0) for shard in range(1, 11))]
    )
    block_counts = sorted(collect_rows(anchors_df.groupBy("shard", "block").count()))
    assert (
        sorted(collect_rows(replicated_df["shard", "block"]))
        == [row[:2] for row in block_counts]
        == expected_keys
    )
    assert max(row[2] for row in block_counts) < 130
    assert anchors_df["shard", "block"].dtypes == replicated_df["shard", "block"].dtypes
