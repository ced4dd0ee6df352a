"""Sketches stay within their error bounds, and stratified samples have exact sizes."""

import math

import pytest
from pyspark.sql import functions as F

from starwright.operators import sketches
from starwright.operators.sampling import stratified_sample
from starwright.plans.staging_sql import RECORDS_CTE
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def record_columns(data_dir, columns):
    rows = fetch_sql_rows(
        data_dir, f"WITH {RECORDS_CTE} SELECT {', '.join(columns)} FROM records"
    )
    return {name: [row[index] for row in rows] for index, name in enumerate(columns)}


def test_sketches_stay_within_error_bounds_on_long_tailed_data(spark):
    value = F.when(F.col("id") % 100 == 0, "one percent").otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(400_000, numPartitions=9).select(
        value.alias("value"), F.lit(1).alias("all")
    )
    [(_, frequent_value, estimate, _)] = collect_rows(
        sketches.approx_frequent_values(df, ["value"])
    )
    assert frequent_value == "one percent" and abs(estimate - 4000) <= 400
    for *_, distinct_count in collect_rows(
        sketches.approx_distinct_counts(df, ["value"], "all")
    ):
        assert distinct_count == pytest.approx(396_001, rel=0.03)


def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, nothing_is_small
):
    df = spark.range(60_001).withColumn("stratum", F.when(F.col("id") % 3 > 0, "large"))
    expected_dfs = [
        df.filter(predicate)
        .orderBy(F.xxhash64("id", F.lit(0)))
        .limit(quota)
        .select("id")
        for predicate, quota in [("stratum IS NULL", 201), ("stratum = 'large'", 400)]
    ]
    sample = collect_rows(
        stratified_sample(df.repartition(7), "stratum", "id", 100).select("id")
    )
    assert sample == collect_rows(expected_dfs[0].union(expected_dfs[1]))
    assert (
        0.4 < sum(sampled_id < 30_000 for (sampled_id,) in sample) / len(sample) < 0.6
    )
