"""Tests that the data mart preserves all rows, joins facts without a shuffle and salts hot keys."""

import pytest
from pyspark.sql import functions as F

from starwright import cli
from starwright.operators import mart as mart_operators
from starwright.operators.mart import open_mart, write_mart
from starwright.operators.star import IncompleteStarError, Star
from starwright.plans import stored, stored_sql
from starwright.sources.tables import materialize, measure, read_table
from tests.sales import ITEM_DIM, SALES_STAR
from tests.support import (
    assert_matches_sql,
    executed_plan,
    snapshot_files,
    collect_rows,
    settings,
    count_shuffles,
    stop,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a star where a third of the facts are duplicates of one row and a sixth have null keys.

    Two dimension rows share the hot key.
    """
    item_id_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id % 2000 END AS item_id"
    )
    facts_df = spark.range(24_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS sale_id", "0L AS shop_id", item_id_expr
    )
    items_df = (
        spark.range(1500)
        .union(spark.range(7, 9))
        .selectExpr("int(id) AS item_id", "string(id) AS item_name")
    )
    shops_df = spark.range(1).selectExpr("id AS shop_id", "'north' AS shop_name")
    return Star(
        SALES_STAR,
        materialize(facts_df).df,
        {"items": measure(items_df), "shops": measure(shops_df)},
    )


def test_new_session_joins_facts_in_balanced_partitions_without_exchange(
    spark, skewed, tmp_path
):
    root = str(tmp_path / "the shop's mart")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        write_mart(skewed, ITEM_DIM, root)
    mart = open_mart(spark.newSession(), root)
    assert spark.catalog.listTables("default", "starwright*") == []
    assert collect_rows(mart.facts) == collect_rows(skewed.facts)
    assert collect_rows(mart.members) == collect_rows(skewed.dimensions["items"].df)

    joined_df = mart.paired()
    assert collect_rows(joined_df) == collect_rows(
        skewed.joined(ITEM_DIM).select(*joined_df.columns)
    )
    assert "SortMergeJoin" in executed_plan(
        joined_df
    ) and "Exchange" not in executed_plan(joined_df)
    partition_sizes = [
        row_count
        for _, row_count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 12 and max(partition_sizes) < sum(partition_sizes) / 5
    )

    def count_facts(section):
        return section.facts.groupBy(*section.per_key).count()["item_id", "count"]

    counts_df = mart.by_member(count_facts)
    assert collect_rows(counts_df) == collect_rows(
        skewed.facts.groupBy("item_id").count()
    )
    assert count_shuffles(executed_plan(counts_df)) == 1


def test_open_mart_rejects_interrupted_write(spark, skewed, root, monkeypatch):
    monkeypatch.setattr(mart_operators, "commit", stop)
    with pytest.raises(InterruptedError):
        write_mart(skewed, ITEM_DIM, root)
    with pytest.raises(IncompleteStarError):
        open_mart(spark, root)


def test_report_reads_from_mart_and_shuffles_only_hot_keys(
    spark, awkward_dir, empty_dir, root
):
    input_files = snapshot_files(awkward_dir)
    mart_path = f"{root}/{stored.SPECIALIZATION_MART_TABLE}"
    stored.specialization_report_mart(spark, empty_dir, root)
    plan = executed_plan(stored.specialization_report_mart(spark, awkward_dir, root))
    assert (
        plan.count("Exchange hashpartitioning(spec_id") == 2
        and "hashpartitioning(_mart_salt" not in plan
    )
    cli.main(["mart-report", mart_path, "--output", root])
    summary_df = read_table(spark, f"{root}/{cli.RESULTS}", "specialization_summary")
    assert_matches_sql(summary_df, awkward_dir, stored_sql.SPECIALIZATION_REPORT_MART)
    assert snapshot_files(awkward_dir) == input_files
