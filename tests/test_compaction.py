"""Tests that compaction bounds the number of files read without changing rows or affecting existing readers."""

import logging
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starwright import cli
from starwright.operators.growing_star import GrowingStar
from starwright.plans import storage, storage_sql
from starwright.plans.inputs import read_input
from starwright.sources import compaction, versions
from starwright.sources.compaction import CompactionResult, compact
from starwright.sources.versions import (
    list_committed_versions,
    read_increments,
    write_version,
    write_versions,
)
from tests.sales import SALES_STAR, collect_joined_rows, make_sales, make_shops
from tests.support import (
    assert_matches_sql,
    snapshot_files,
    run_check_per_data_dir,
    collect_rows,
    stop,
)


def make_versioned_batches(spark, start, end):
    return spark.range(10 * start, 10 * end).selectExpr(
        "id", "int(id div 10) AS version"
    )


def expected_rows(*version_numbers):
    return sorted(
        (10 * version + offset, version)
        for version in version_numbers
        for offset in range(10)
    )


def stored(spark, root, version_numbers=None):
    return sorted(collect_rows(read_increments(spark, root, "t", version_numbers)))


def test_compaction_bounds_file_count_and_preserves_existing_files(spark, root):
    write_version(spark.range(1, numPartitions=1), root, "t", 0)
    for version in range(1, 100):
        shutil.copytree(f"{root}/t/version=0", f"{root}/t/version={version}")
    pre_compaction_df = read_increments(spark, root, "t")
    old_files = snapshot_files(root)
    assert compact(spark, root, "t") == CompactionResult(100, 8, 100)
    assert old_files.items() <= snapshot_files(root).items()
    assert sorted(collect_rows(pre_compaction_df)) == [
        (0, version) for version in range(100)
    ]

    for version_dir in Path(root, "t").glob("version=*"):
        shutil.rmtree(version_dir)
    assert list_committed_versions(spark, root, "t") == list(range(100))
    assert stored(spark, root) == [(0, version) for version in range(100)]
    assert len(read_increments(spark, root, "t").inputFiles()) == 8
    assert len(read_increments(spark, root, "t", [3, 97]).inputFiles()) == 2
    assert (
        stored(spark, root, [3, 97]) == [(0, 3), (0, 97)]
        and stored(spark, root, []) == []
    )


def test_compaction_is_atomic_and_idempotent(spark, root, monkeypatch):
    assert write_versions(make_versioned_batches(spark, 0, 22), root, "t") == list(
        range(22)
    )
    for operation in (
        lambda: compact(spark, root, "t"),
        lambda: write_versions(make_versioned_batches(spark, 0, 24), root, "t"),
    ):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(versions, "commit", stop)
            operation()
        assert stored(spark, root) == expected_rows(*range(22))
    assert write_versions(make_versioned_batches(spark, 0, 24), root, "t") == [22, 23]
    assert compact(spark, root, "t") == CompactionResult(24, 8, 240)
    files_after_compaction = snapshot_files(root)
    assert write_versions(make_versioned_batches(spark, 0, 24), root, "t") == []
    assert (
        compact(spark, root, "t") == CompactionResult(8, 8, 0)
        and snapshot_files(root) == files_after_compaction
    )
    assert write_versions(make_versioned_batches(spark, 0, 27), root, "t") == [
        24,
        25,
        26,
    ]
    assert compact(spark, root, "t") == CompactionResult(11, 9, 30) and stored(
        spark, root
    ) == expected_rows(*range(27))


def test_compaction_splits_large_loads_and_skips_full_files_and_incomplete_loads(
    spark, root
):
    write_version(spark.range(1000, 1400, numPartitions=40), root, "t", -1)
    assert compact(spark, root, "t", file_rows=100, least_files=1) == CompactionResult(
        40, 4, 400
    )
    write_version(spark.range(2000, 2100, numPartitions=1), root, "t", 0)
    for version in (1, 2, 3, 4):
        write_version(
            make_versioned_batches(spark, version, version + 1)
            .drop("version")
            .coalesce(1),
            root,
            "t",
            version,
        )
    assert compact(
        spark, root, "t", range(4), file_rows=100, least_files=1
    ) == CompactionResult(8, 6, 30)
    assert (
        stored(spark, root, [2, 4]) == expected_rows(2, 4)
        and len(stored(spark, root)) == 540
    )


def test_incremental_star_auto_compacts_and_accepts_further_loads(
    spark, root, monkeypatch
):
    monkeypatch.setattr(compaction, "LOADS_PER_COMPACTION", 3)
    monkeypatch.setitem(compact.__kwdefaults__, "least_files", 1)
    star = GrowingStar(spark, SALES_STAR, root)
    for load_id in (1, 2, 3):
        sales = make_sales(
            spark, (load_id, "north", f"item {load_id}"), (load_id, "late", "tea")
        )
        star.append(load_id, sales, make_shops(spark, "north") if load_id == 1 else {})
    assert len(star.open().facts.inputFiles()) == len(star.waiting().inputFiles()) == 1

    star.append(4, make_sales(spark, (4, "north", "item 2")), make_shops(spark, "late"))
    assert [row[1:] for row in collect_joined_rows(star.open())] == [
        *(("north", load_id - 1, f"item {load_id}") for load_id in (1, 2, 3)),
        *[("late", 3, "tea")] * 3,
        ("north", 1, "item 2"),
    ]
    assert star.finished_loads() == [1, 2, 3, 4] and star.waiting().isEmpty()


def test_compacting_weekly_loads_preserves_rows_and_bounds_file_count(
    spark, small_dir, awkward_dir, empty_dir
):
    def check(session, data_dir):
        compacted_df = storage.load_compaction(session, data_dir)
        assert_matches_sql(
            compacted_df.drop("file_no"),
            data_dir,
            storage_sql.COMPACTED_LOADS_WITHOUT_FILES,
        )
        file_numbers = sorted(
            file_no
            for (file_no,) in collect_rows(compacted_df.select("file_no").distinct())
        )
        assert (
            file_numbers == list(range(len(file_numbers))) and len(file_numbers) <= 20
        )

    run_check_per_data_dir(spark, [small_dir, awkward_dir, empty_dir], check)


def test_reading_selected_weeks_prunes_other_files(spark, small_dir, root, caplog):
    with caplog.at_level(logging.INFO, "starwright"):
        cli.main(["run", "load_compaction", "--data", small_dir, "--output", root])
    assert "files_after=8" in caplog.text
    records = read_input(spark, small_dir, "scholarship_batches")
    day = records.first().received_at.date()
    week_df = storage.read_weekly_loads(spark, root, [day, day + timedelta(weeks=1000)])
    expected_df = records.filter(
        F.trunc(F.to_date("received_at"), "week") == day - timedelta(day.weekday())
    )
    assert len(week_df.inputFiles()) <= 2 and collect_rows(
        week_df[["record_id"]]
    ) == collect_rows(expected_df[["record_id"]])
