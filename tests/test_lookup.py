"""Tests that broadcast and salted lookups match a plain join, and that salting spreads hot keys."""

import pytest
from pyspark.sql import functions as F

from starwright.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    materialize_unless_scan,
    lookup,
)
from starwright.sources.tables import materialize, measure
from tests.support import (
    executed_plan,
    make_df,
    count_spark_jobs,
    collect_rows,
    settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows are duplicates of one hot key and a quarter have null keys."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, F.col("id"))
    note = F.when(key != 7, F.col("id"))
    return spark.range(4000, numPartitions=16).select(
        key.cast("long").alias("key"), note.alias("note")
    )


@pytest.fixture(scope="module")
def entries(spark):
    rows = [(7, "hot"), (7, "hot again"), (None, "null"), (5, "five"), (-1, "unused")]
    return make_df(spark, rows, "code int, label string")


@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, entries, how, match_nulls, limit):
    condition = (
        skewed.key.eqNullSafe(entries.code)
        if match_nulls
        else skewed.key == entries.code
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        joined_df = lookup(
            skewed, measure(entries), {"key": "code"}, how, match_nulls=match_nulls
        )
    assert collect_rows(joined_df) == collect_rows(
        skewed.join(entries, condition, how).drop("code")
    )


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(
    spark, skewed, entries, nothing_is_small
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup(skewed, measure(entries), {"key": "code"}, "left_semi")
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 2001
    assert max(partition_sizes) < 1000


def test_broadcast_limit_applies_to_uncompressed_size(spark, skewed):
    wide_table = materialize(
        spark.range(200).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    )
    assert wide_table.byte_count > 2_000_000
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        assert "SortMergeJoin" in executed_plan(
            lookup(skewed.limit(20), wide_table, {"key": "id"})
        )
    assert "SortMergeJoin" not in executed_plan(
        lookup(skewed.limit(20), wide_table, {"key": "id"})
    )


@pytest.mark.parametrize("sampled_at_source", [False, True])
def test_job_count_grows_linearly_with_chained_lookups(
    spark, nothing_is_small, sampled_at_source
):
    source_df = materialize(spark.range(500).select((F.col("id") % 3).alias("key"))).df
    lookup_table = materialize(
        spark.range(3).select(F.col("id").alias("key"), F.lit("x").alias("label"))
    )

    def run_lookup_chain(length):
        df = source_df
        for i in range(length):
            labels = lookup_table.derive(
                lookup_table.df.withColumnRenamed("label", f"label_{i}")
            )
            df = lookup(
                df, labels, "key", keys_from=source_df if sampled_at_source else None
            )
        assert len(df.collect()) == 500

    short_chain_jobs, medium_chain_jobs, long_chain_jobs = (
        count_spark_jobs(spark, lambda: run_lookup_chain(length))
        for length in (2, 4, 6)
    )
    assert (
        long_chain_jobs - medium_chain_jobs
        <= medium_chain_jobs - short_chain_jobs
        <= 2 * 10
    )


def test_only_plain_scans_skip_materialization(spark):
    scan_df = materialize(spark.range(10)).df
    narrow_df = (
        scan_df.filter("id > 2").union(scan_df).select(F.explode(F.array("id", "id")))
    )
    assert materialize_unless_scan(narrow_df) is narrow_df
    for expensive_df in (
        scan_df.hint("rebalance"),
        scan_df.limit(3),
        scan_df.distinct(),
    ):
        assert (
            materialize_unless_scan(expensive_df).inputFiles() != scan_df.inputFiles()
        )
