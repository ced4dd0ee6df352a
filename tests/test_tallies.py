"""Tests that duplicate fingerprints are counted exactly, in a single pass with bounded sort sizes."""

from collections import Counter

import pytest

from starwright.operators import cleaning, tallies
from starwright.sources.tables import materialize
from tests.support import make_df, collect_rows, settings, collect_stage_metrics


@pytest.mark.parametrize("most_rows", [0, 1_000])
def test_counts_are_merged_across_sorts_tasks_and_buckets(
    spark, monkeypatch, most_rows
):
    spaced_values = [(n % 300) * 2**55 - 2**63 for n in range(450)]
    values = [*spaced_values, *[2**63 - 1, -1, 0] * 2, 1, *[7] * 400]
    df = make_df(spark, [(n,) for n in values], "mark long").repartition(3)
    monkeypatch.setattr(tallies, "NUMBERS_PER_SORT", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        duplicates_df = tallies.count_duplicate_values(df, most_rows)
        assert duplicates_df.dtypes == [("mark", "bigint"), ("count", "bigint")]
        assert sorted(collect_rows(duplicates_df)) == sorted(
            item for item in Counter(values).items() if item[1] > 1
        )


@pytest.mark.parametrize("rows", [0, 5])
def test_returns_no_rows_when_there_are_no_duplicates(spark, rows):
    assert collect_rows(tallies.count_duplicate_values(spark.range(rows), rows)) == []


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(tallies, "NUMBERS_PER_SORT", 100)
    duplicates_df = tallies.count_duplicate_values(
        spark.range(2_000).selectExpr("xxhash64(id)"), 2_000
    )
    assert collect_stage_metrics(spark, duplicates_df.collect).most_tasks == 20


def test_clean_scans_large_table_only_four_times(spark, monkeypatch):
    df = materialize(
        spark.range(20_000).selectExpr("id", "string(id % 19900) AS title")
    ).df
    monkeypatch.setattr(cleaning, "LEAST_SIFTED_BYTES", 1)
    actual = []
    metrics = collect_stage_metrics(
        spark,
        lambda: actual.extend(collect_rows(cleaning.clean(df, ["title"], "id").df)),
    )
    assert sorted(row[1:] for row in actual) == [
        (n, 1 + (n < 100)) for n in range(19_900)
    ]
    assert metrics.rows_read < 4.5 * 20_000
