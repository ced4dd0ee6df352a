"""Tests for dense keys, ranks and running totals across multiple range partitions."""

from datetime import datetime
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from starwright.operators.numbering import (
    MIN_RANGE_BYTES_SETTING,
    with_dense_key,
    with_rank,
    with_running_totals,
)
from starwright.plans import storage
from starwright.sources.tables import measure, write_table
from tests.support import executed_plan, make_df, collect_rows, fetch_sql_rows
from tests.support import settings as session_settings

pytestmark = pytest.mark.usefixtures("nothing_is_small")

TEXTS = st.one_of(st.none(), st.just("hot"), st.text("aA ￮😀", max_size=2))


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(
    texts=st.lists(TEXTS, max_size=60),
    partitions=st.integers(1, 7),
    start=st.integers(0, 2**40),
)
def test_dense_keys_follow_sort_order_under_any_partitioning(
    spark, texts, partitions, start
):
    rows = [(text, row_id) for row_id, text in enumerate(texts)]
    df = make_df(spark, rows, "text string, id long").repartition(partitions)
    keyed_df = with_dense_key(measure(df), "key", ["text", "id"], start)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert sorted(map(tuple, keyed_df.collect())) == [
        (n, *row) for n, row in enumerate(sorted_rows, start)
    ]


@pytest.mark.parametrize("tasks", [2, 4, 7, 37])
def test_skewed_leading_sort_column_yields_balanced_partitions(spark, tasks):
    table = measure(spark.range(20_000).withColumn("hot", F.lit("same")))
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        keyed_df = with_dense_key(table, "key", ["hot", "id"])
    partition_sizes = [
        row_count
        for _, row_count in keyed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == tasks and max(partition_sizes) < 1.5 * 20_000 / tasks
    assert keyed_df.filter("key != id").isEmpty()


def test_task_retries_do_not_change_keys_or_row_count(spark, root):
    @F.udf("int")
    def flaky_attempt_number(key):
        if key % 700 == 699 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up failure")
        return TaskContext.get().attemptNumber()

    keyed_df = with_dense_key(
        measure(spark.range(4000).repartition(5)), "key", [-F.col("id")]
    )
    written_table = write_table(
        keyed_df.withColumn("attempt", flaky_attempt_number("key")), root, "keyed"
    )
    assert (
        written_table.row_count == 4000
        and written_table.df.agg(F.max("attempt")).first()[0] == 1
    )
    assert sorted(collect_rows(written_table.df.select("key", "id"))) == [
        (n, 3999 - n) for n in range(4000)
    ]


def test_numbering_uses_one_shuffle_and_parses_range_boundaries_once(spark):
    table = measure(spark.range(1000).withColumn("weight", F.col("id") % 7))
    keyed_df = with_dense_key(table, "key", ["weight", "id"])
    totals_df = with_running_totals(table, ["weight", "id"], {"total": F.col("weight")})
    for plan in map(executed_plan, (keyed_df, totals_df)):
        assert plan.count("Exchange") == 1
        assert "SinglePartition" not in plan and "from_json" not in plan


def test_small_table_does_not_coalesce_large_join_into_one_task(spark):
    small_table = measure(spark.range(10))
    joined_df = small_table.df.join(
        spark.range(100_000).withColumn("half", F.col("id") / 2), "id"
    )
    with session_settings(spark, {MIN_RANGE_BYTES_SETTING: str(2**21)}):
        plan = executed_plan(with_dense_key(small_table, "key", ["id"], rows=joined_df))
    assert "Coalesce" not in plan and plan.index("Exchange") < plan.index(
        "SortMergeJoin"
    )


def test_only_range_boundaries_are_collected_to_driver(spark, monkeypatch):
    long_key = F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit("x" * 2000))
    table = measure(spark.range(8000).select(long_key.alias("text")))
    collected_rows = []
    original_collect = type(table.df).collect
    monkeypatch.setattr(
        type(table.df),
        "collect",
        lambda df: collected_rows.extend(rows := original_collect(df)) or rows,
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        with_dense_key(table, "key", ["text"])
    assert str(collected_rows).count("x" * 2000) == 39


def test_range_boundaries_support_special_floats_and_microsecond_timestamps(spark):
    numbers = [float("-inf"), -1.5, 0.0, 1e300, float("inf"), float("nan"), None]
    timestamps = [datetime(2017, 1, 1, microsecond=n) for n in range(4)]
    rows = [
        (number, timestamp, -n)
        for number in numbers
        for n, timestamp in enumerate(timestamps)
    ]
    df = make_df(
        spark,
        [(*row, position) for position, row in enumerate(rows)][::-1],
        "number double, time timestamp_ntz, other int, place long",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        keyed_df = with_dense_key(measure(df), "key", ["number", "time", "other"])
    assert sorted(collect_rows(keyed_df.select("key", "place"))) == [
        (n, n) for n in range(len(rows))
    ]


def test_running_totals_and_ranks_match_sequential_reference(spark):
    weights = [(n * 37) % 11 for n in range(300)]
    df = make_df(spark, list(enumerate(weights)), "id long, weight long").repartition(5)
    totals_df = with_running_totals(measure(df), ["id"], {"total": F.col("weight")})
    assert [row.total for row in totals_df.orderBy("id").collect()] == list(
        accumulate(weights)
    )
    ranked_rows = with_rank(df, "rank", F.col("weight")).orderBy("id").collect()
    assert [row.rank for row in ranked_rows] == [
        1 + sum(other > weight for other in weights) for weight in weights
    ]


def test_duplicate_rows_get_unique_stable_tags(spark, awkward_dir):
    tagged_df = storage.row_tag(spark, awkward_dir)
    tags = [tag for tag, _, _ in collect_rows(tagged_df)]
    assert len(set(tags)) == 120 and min(tags) >= 0
    assert collect_rows(tagged_df.repartition(3)) == collect_rows(tagged_df)
    expected = fetch_sql_rows(
        awkward_dir, "SELECT revision_id, country FROM country_revisions"
    )
    assert sorted(collect_rows(tagged_df.drop("row_tag")), key=repr) == sorted(
        expected, key=repr
    )
