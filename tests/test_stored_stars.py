"""Tests for persisted job output and for recovery when a job is interrupted between writes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starwright import cli
from starwright.operators import growing_star
from starwright.operators.bloom import bloom_filter_rows
from starwright.operators.growing_star import GrowingStar
from starwright.operators.integrity import check_integrity
from starwright.operators.lookup import BROADCAST_LIMIT_SETTING
from starwright.operators.star import (
    IncompleteStarError,
    Star,
    build_star,
    open_star,
    write_dimensions,
)
from starwright.plans import audits, increments
from starwright.plans.inputs import read_input, read_value_dictionary
from starwright.plans.star import TRACEABLE_STAR
from starwright.sources.tables import materialize, measure, read_table
from tests.sales import SALES_STAR, collect_joined_rows, make_sales, make_shops
from tests.support import (
    executed_plan,
    make_df,
    collect_rows,
    settings,
    collect_stage_metrics,
)


def test_interrupted_rebuild_cannot_be_opened_until_rerun(spark, root):
    build_star(
        SALES_STAR,
        make_sales(spark, (1, "north", "tea")),
        make_shops(spark, "north"),
        root,
    )
    staged = make_sales(
        spark,
        (1, "north", "tea"),
        (2, "east", None),
        (3, None, "jam"),
        (4, "west", "bun"),
    )
    members = make_shops(spark, "north", "east", None)
    write_dimensions(SALES_STAR, staged, members, root)
    with pytest.raises(IncompleteStarError):
        open_star(spark, SALES_STAR, root)

    build_star(SALES_STAR, staged, members, root)
    star = open_star(spark, SALES_STAR, root)
    assert star.facts.columns == ["sale_id", "shop_id", "item_id"]
    assert collect_joined_rows(star) == [(0, "north", 2, "tea"), (1, "east", 3, None)]


def test_integrity_check_counts_every_type_of_key_violation(spark):
    fact_rows = [(0, 0, 0), (0, 0, 0), (None, 7, 0), (4, 7, None), (-1, 1, 0)]
    dimensions = {
        "shops": make_df(
            spark,
            [(0, "a"), (1, "a"), (3, None), (3, None)],
            "shop_id long, shop_name string",
        ),
        "items": make_df(
            spark, [(0, None), (1, None)], "item_id long, item_name string"
        ),
    }
    star = Star(
        SALES_STAR,
        make_df(spark, fact_rows, "sale_id long, shop_id long, item_id long"),
        {name: measure(df) for name, df in dimensions.items()},
    )
    assert collect_rows(check_integrity(star)) == [
        ("items", "key_gaps", 0, True),
        ("items", "orphan_facts", 1, False),
        ("items", "repeated_keys", 0, True),
        ("items", "repeated_names", 1, False),
        ("sales", "key_gaps", 3, False),
        ("sales", "repeated_keys", 2, False),
        ("shops", "key_gaps", 1, False),
        ("shops", "orphan_facts", 2, False),
        ("shops", "repeated_keys", 1, False),
        ("shops", "repeated_names", 1, False),
    ]


def test_load_interrupted_before_fact_write_is_not_visible(spark, root, monkeypatch):
    star = GrowingStar(spark, SALES_STAR, root)
    members = make_shops(spark, "north")
    star.append(
        1, make_sales(spark, (5, "north", "tea"), (6, "closed", "jam")), members
    )

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(growing_star, "key_facts", interrupt)
        star.append(2, make_sales(spark, (7, "north", "abandoned")), members)
    assert collect_rows(star.open().dimensions["items"].df) == [(0, "tea", 1)]

    next_load = make_sales(
        spark, (1, "north", "bun"), (2, "north", "tea"), (3, "north", None)
    )
    star.append(3, next_load, members)
    star.append(3, next_load, members)
    assert collect_joined_rows(star.open()) == [
        (0, "north", 0, "tea"),
        (1, "north", 1, "bun"),
        (2, "north", 0, "tea"),
        (3, "north", 2, None),
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        star.append(2, next_load, members)


def test_small_load_does_not_count_or_shuffle_existing_data(spark, root, monkeypatch):
    def make_load(start, end):
        exprs = ("id AS receipt", "'north' AS shop", "sha2(string(id), 256) AS item")
        return materialize(spark.range(start, end).selectExpr(*exprs))

    star = GrowingStar(spark, SALES_STAR, root)
    star.append(1, make_load(0, 100_000), make_shops(spark, "north"))
    monkeypatch.setattr(growing_star, "measure", None)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        shuffled_bytes = collect_stage_metrics(
            spark, lambda: star.append(2, make_load(99_500, 100_500), {})
        ).shuffled_bytes
    assert (
        0 < shuffled_bytes < 1_000_000 < star.open().dimensions["items"].byte_count / 10
    )
    assert all(check.passed for check in check_integrity(star.open()).collect())
    assert star.open().dimensions["items"].row_count == 100_500


@pytest.mark.parametrize(
    ("limit", "most_rows"), [(2**26, 21_500), (20_000, 40_000), (0, 200_000)]
)
def test_bloom_filter_does_not_shuffle_history_at_any_broadcast_limit(
    spark, limit, most_rows
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        filtered_df = bloom_filter_rows(
            spark.range(200_000), spark.range(20_000), F.xxhash64("id")
        )
    assert (
        filtered_df.filter("id < 20000").count()
        == 20_000
        <= filtered_df.count()
        <= most_rows
    )
    assert "Exchange" not in executed_plan(filtered_df).split("BroadcastExchange")[0]


def test_full_build_does_not_overwrite_incremental_star(spark, root):
    staged = make_sales(spark, (1, "north", "tea"))
    members = make_shops(spark, "north")
    GrowingStar(spark, SALES_STAR, root).append(1, staged, members)
    with pytest.raises(FileExistsError):
        build_star(SALES_STAR, staged, members, root)
    assert collect_joined_rows(GrowingStar(spark, SALES_STAR, root).open()) == [
        (0, "north", 0, "tea")
    ]


def test_reloading_same_records_under_new_load_number_adds_no_rows(
    spark, awkward_dir, root
):
    star = GrowingStar(spark, TRACEABLE_STAR, root)
    records_df = read_input(spark, awkward_dir, "scholarship_batches")
    countries_df = read_input(spark, awkward_dir, "country_stats")
    loader = increments.BatchLoader(
        star, countries_df, read_value_dictionary(spark, awkward_dir)
    )
    loader.load_records(1, records_df)
    rows_before = collect_rows(star.open().joined())
    loader.load_records(1, records_df)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        loader.load_records(2, records_df)
    assert star.finished_loads() == [1, 2]
    assert rows_before and collect_rows(star.open().joined()) == rows_before

    cli.main(["check", "--star", root])
    cli.main(
        [
            "sql",
            "SELECT count(*) AS facts FROM scholarships",
            "--star",
            root,
            "--output",
            root,
        ]
    )
    assert collect_rows(read_table(spark, f"{root}/{cli.RESULTS}", "query")) == [
        (len(rows_before),)
    ]


def test_upsert_is_idempotent_and_ignores_stale_revisions(spark, awkward_dir, root):
    initial_rows = collect_rows(
        increments.country_dimension_upsert(spark, awkward_dir, root)
    )
    assert (
        collect_rows(increments.country_dimension_upsert(spark, awkward_dir, root))
        == initial_rows
    )
    stale_df = read_input(spark, awkward_dir, "country_revisions").withColumns(
        {
            "published_at": F.lit(datetime(2000, 1, 1)).cast("timestamp_ntz"),
            "population": F.lit(-1),
        }
    )
    assert (
        collect_rows(increments.merge_revisions(stale_df, root).drop("published_at"))
        == initial_rows
    )


def test_every_record_is_written_to_passed_or_failed_partition(
    spark, awkward_dir, root
):
    violations_df = audits.batch_rule_violations(spark, awkward_dir, root)
    passed_df, failed_df = (
        spark.read.parquet(f"{root}/{audits.CHECKED_BATCHES}/verdict={verdict}").select(
            "record_id"
        )
        for verdict in ("passed", "failed")
    )
    records_df = read_input(spark, awkward_dir, "scholarship_batches").select(
        "record_id"
    )
    assert collect_rows(passed_df.union(failed_df)) == collect_rows(records_df)
    assert collect_rows(failed_df) == collect_rows(
        violations_df.select("record_id").distinct()
    )


def test_unmatched_batches_output_covers_every_reason(spark, awkward_dir, root):
    audits.unmatched_batches(spark, awkward_dir, root)
    reasons_df = (
        read_table(spark, root, audits.UNMATCHED_BATCHES).select("reason").distinct()
    )
    assert collect_rows(reasons_df) == [
        ("case",),
        ("missing",),
        ("padding",),
        ("unknown",),
    ]
