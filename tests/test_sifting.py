"""Tests that deduplication prefiltering avoids shuffling unique rows without changing the results."""

import pytest
from pyspark.sql import functions as F

from starwright.operators import cleaning
from starwright.sources.tables import materialize
from tests.support import executed_plan, make_df, collect_rows, collect_stage_metrics


@pytest.fixture(scope="module")
def titles(spark):
    return materialize(
        spark.range(20_000).selectExpr("id", "sha2(string(id % 19900), 512) AS title")
    ).df


def test_deduplication_does_not_shuffle_unique_rows(spark, titles, monkeypatch):
    monkeypatch.setattr(cleaning, "LEAST_SIFTED_BYTES", 1)
    actual = []
    metrics = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            collect_rows(cleaning.deduplicate_rows(titles, ["title"], "id"))
        ),
    )
    assert sorted(row[1:] for row in actual) == [
        (n, 1 + (n < 100)) for n in range(19_900)
    ]
    assert metrics.shuffled_bytes < 20_000 * 30


@pytest.mark.parametrize("collide", [False, True])
def test_prefiltering_does_not_change_deduplicated_rows(spark, monkeypatch, collide):
    key_values = [
        ("a", None),
        ("a", float("nan")),
        ("b", -0.0),
        ("c", 0.0),
        ("c", -0.0),
        (None, 1.0),
        ("", 1.0),
    ]
    rows = [
        (n or None, *row)
        for n, row in enumerate([*key_values, (None, None), (None, 1.0)])
    ]
    df = materialize(make_df(spark, rows, "id long, name string, count double")).df
    baseline_df = cleaning.deduplicate_rows(df, ["name", "count"], "id")
    monkeypatch.setattr(cleaning, "LEAST_SIFTED_BYTES", 1)
    if collide:
        monkeypatch.setattr(
            cleaning, "fingerprint", lambda columns: F.xxhash64(F.isnull(columns[0]))
        )
    prefiltered_df = cleaning.deduplicate_rows(df, ["name", "count"], "id")
    assert prefiltered_df.dtypes == baseline_df.dtypes and repr(
        collect_rows(prefiltered_df)
    ) == repr(collect_rows(baseline_df))


@pytest.mark.parametrize("last", [False, True])
def test_first_per_key_prefilters_candidates_with_semi_join(spark, monkeypatch, last):
    rows = [
        ("a", 2, 1),
        ("a", None, 2),
        ("a", 2, 3),
        (None, 5, 4),
        (None, 4, 5),
        *[("b", None, 6)] * 2,
    ]
    df = materialize(make_df(spark, rows, "key string, time long, id long")).df
    baseline_df = cleaning.first_per_key(df, ["key"], ["time", "id"], last=last)
    monkeypatch.setattr(cleaning, "LEAST_SIFTED_BYTES", 1)
    prefiltered_df = cleaning.first_per_key(df, ["key"], ["time", "id"], last=last)
    assert prefiltered_df.dtypes == baseline_df.dtypes and collect_rows(
        prefiltered_df
    ) == collect_rows(baseline_df)
    assert "LeftSemi" in executed_plan(prefiltered_df)


def test_deduplication_task_count_scales_with_rows_without_extra_shuffle(
    spark, monkeypatch
):
    df = materialize(
        spark.range(20_000).selectExpr("id", "double(id % 10000) AS size")
    ).df
    monkeypatch.setattr(cleaning, "LEAST_SIFTED_BYTES", 1)
    monkeypatch.setattr(cleaning, "SIFTED_ROWS_PER_TASK", 1_000, raising=False)
    deduplicated_df = cleaning.deduplicate_rows(df, ["size"], "id")
    assert sorted(collect_rows(deduplicated_df)) == [(n, n, 2) for n in range(10_000)]
    assert collect_stage_metrics(spark, deduplicated_df.collect).most_tasks >= 15
    assert "Exchange hashpartitioning(_mark" not in executed_plan(deduplicated_df)


def test_deduplication_aggregates_hot_key_map_side(spark, monkeypatch):
    title_expr = "sha2(string(if(id < 100, id % 50, -1)), 512) AS title"
    df = materialize(spark.range(50_000).selectExpr("id", title_expr)).df
    actual = []
    monkeypatch.setattr(cleaning, "LEAST_SIFTED_BYTES", 1)
    monkeypatch.setattr(cleaning, "SIFTED_ROWS_PER_TASK", 10_000, raising=False)
    metrics = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            collect_rows(cleaning.deduplicate_rows(df, ["title"], "id"))
        ),
    )
    assert sorted(row[1:] for row in actual) == [
        *((n, 2) for n in range(50)),
        (100, 49_900),
    ]
    assert metrics.shuffled_bytes < 50_000
