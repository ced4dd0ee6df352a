"""Tests for dot products, segmentation and statistics against dense reference calculations."""

import numpy as np
import pandas as pd
import pytest

from starwright.operators.similarity import dot_products
from starwright.operators.statistics import associations, correlation_matrix
from starwright.plans import comparisons
from starwright.plans.comparisons_sql import PROFILES
from starwright.sources.tables import measure
from tests.support import assert_same_rows, make_df, collect_rows, fetch_sql_rows


def test_tiled_and_sharded_dot_products_match_dense_product(spark):
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 9, (13, 5000)) * (rng.random((13, 5000)) < 0.05)
    weights[0] = 0
    weights[0, 0], weights[1:, 0] = 4, 0
    rows = [(f"m{m}", int(f), int(weights[m, f])) for m, f in zip(*np.nonzero(weights))]
    profiles = measure(make_df(spark, rows, "member string, feature long, weight long"))
    dot = weights @ weights.T
    shared_counts = np.sign(weights) @ np.sign(weights).T
    expected = [
        (f"m{a}", f"m{b}", float(dot[a, b]), shared_counts[a, b])
        for a, b in zip(*np.nonzero(shared_counts))
    ]
    assert_same_rows(collect_rows(dot_products(profiles, 13)), expected)
    assert_same_rows(
        collect_rows(dot_products(profiles, 13, tile_members=4, shard_rows=200)),
        expected,
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_segments_converge_and_cost_does_not_exceed_initial_assignment(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    profiles = pd.DataFrame(fetch_sql_rows(data_dir, f"WITH {PROFILES} FROM profiles"))
    counts = profiles.pivot_table(2, 0, 1, fill_value=0)
    sizes = counts.sum(axis=1)
    shares = counts.div(sizes, axis=0).to_numpy()
    actual = comparisons.destination_segments(spark, data_dir).toPandas()
    actual = actual.set_index("country_name").sort_index()
    assert (
        actual.batches.to_dict() == sizes.to_dict()
        and actual.segment.between(0, 5).all()
    )

    def squared_distances_to(centroids):
        return np.stack(
            [((shares - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
        )

    def within_segment_squared_distances(segments):
        return (
            (shares - pd.DataFrame(shares).groupby(segments).transform("mean")) ** 2
        ).sum(axis=1)

    segments = actual.segment.to_numpy()
    final_centroids = [
        shares[segments == segment].mean(axis=0) for segment in set(segments)
    ]
    assert np.allclose(
        actual.squared_distance,
        within_segment_squared_distances(segments),
        rtol=0,
        atol=1e-12,
    )
    assert np.allclose(
        actual.squared_distance,
        squared_distances_to(final_centroids).min(axis=1),
        rtol=0,
        atol=1e-12,
    )
    initial_centroids = shares[np.argsort(-sizes.to_numpy(), kind="stable")[:6]]
    assert (
        actual.squared_distance.sum()
        <= within_segment_squared_distances(
            squared_distances_to(initial_centroids).argmin(axis=1)
        ).sum()
        + 1e-12
    )


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert comparisons.destination_segments(spark, empty_dir).isEmpty()


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D AS flat", "id AS up", "-3 * id AS down"
    )
    assert_same_rows(
        collect_rows(correlation_matrix(df, df.columns)),
        [
            ("flat", "up", 1000, None),
            ("flat", "down", 1000, None),
            ("up", "down", 1000, -1.0),
        ],
    )


def test_cramers_v_is_zero_for_independent_and_one_for_identical_columns(spark):
    df = spark.range(2100).selectExpr(
        "string(id % 3) AS a", "string(id % 7) AS b", "string(id % 3) AS c"
    )
    scores = collect_rows(
        associations(df, df.columns).select("column_a", "column_b", "cramers_v")
    )
    assert scores == [("a", "b", 0.0), ("a", "c", pytest.approx(1.0)), ("b", "c", 0.0)]
