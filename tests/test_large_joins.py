"""Tests that tables above the broadcast limit cause no unnecessary sort, shuffle or materialization."""

from pyspark.sql import functions as F

from starwright.operators import numbering
from starwright.operators.additive_models import with_regression_prediction
from starwright.operators.bloom import bloom_lookup
from starwright.operators.lookup import BROADCAST_LIMIT_SETTING, lookup
from starwright.sources.tables import materialize
from tests.support import executed_plan, collect_rows, settings, collect_stage_metrics


def test_unique_key_lookup_avoids_sort_merge_join(spark):
    lookup_table = materialize(spark.range(50).selectExpr("id AS key", "-id AS value"))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(lookup_table.byte_count - 1)}):
        joined_df = lookup(
            spark.range(200).selectExpr("id % 50 AS key"),
            lookup_table,
            "key",
            unique=True,
        )
        assert sorted(collect_rows(joined_df)) == sorted(
            (n % 50, -(n % 50)) for n in range(200)
        )
        assert "SortMergeJoin" not in executed_plan(joined_df)


def test_dense_key_partition_count_scales_with_table_size(spark, monkeypatch):
    table = materialize(spark.range(2_000))
    monkeypatch.setattr(numbering, "MOST_RANGE_BYTES", table.byte_count // 10)
    keyed_df = numbering.with_dense_key(table, "key", ["id"])
    assert sorted(collect_rows(keyed_df)) == [(n, n) for n in range(2_000)]
    assert keyed_df.rdd.getNumPartitions() >= 10


def test_regression_with_large_last_term_materializes_rows_once(spark):
    df = spark.range(5_000).selectExpr(
        "id % 2 AS broad", "id % 100 AS narrow", "id % 7 AS size"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        metrics = collect_stage_metrics(
            spark,
            lambda: with_regression_prediction(
                df, [["broad"], ["narrow"]], F.col("size"), "guess"
            ),
        )
    assert metrics.rows_written == 5_000 + 2 + 100


def test_bloom_lookup_does_not_shuffle_unmatched_rows(spark):
    df = materialize(
        spark.range(20_000).selectExpr(
            "id", "sha2(string(nullif(id, 0)), 512) AS title"
        )
    ).df
    lookup_table = materialize(
        df.filter("id < 100").selectExpr("title", "id AS partner")
    )
    actual = []
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "4096", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        metrics = collect_stage_metrics(
            spark,
            lambda: actual.extend(bloom_lookup(df, lookup_table, ["title"]).collect()),
        )
    expected = [(n, n if n < 100 else None) for n in range(20_000)]
    assert sorted((row.id, row.partner) for row in actual) == expected
    assert metrics.shuffled_bytes < 20_000 * 10
