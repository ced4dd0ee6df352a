"""Tests for table storage, versioning and scratch directories."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from starwright.plans import storage
from starwright.session import run_concurrently, shared_folder
from starwright.sources.scratch import (
    remove_scratch_dir,
    create_scratch_dir,
    scratch_scope,
)
from starwright.sources.tables import (
    materialize,
    materialize_step,
    read_table,
    write_table,
)
from starwright.sources.versions import (
    list_committed_versions,
    read_increments,
    read_snapshot,
    list_snapshot_versions,
    write_snapshot,
    write_version,
)
from tests.support import (
    assert_matches_sql,
    collect_rows,
    settings,
    collect_stage_metrics,
)


def test_write_overwrites_existing_table(spark, root):
    write_table(spark.range(100), root, "numbers")
    table = write_table(spark.range(3), root + "/", "numbers")
    assert table.row_count == 3
    assert collect_rows(read_table(spark, root, "numbers")) == [(0,), (1,), (2,)]


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, root):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_table(
            spark.range(2).selectExpr("id", "id AS part"),
            root,
            "t",
            partition_by=["part"],
        )
        write_table(
            spark.range(1).selectExpr("id", "id AS part"),
            root,
            "t",
            partition_by=["part"],
        )
    assert collect_rows(read_table(spark, root, "t")) == [(0, 0)]


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b"])
def test_rejects_empty_or_path_like_table_names(spark, root, name):
    with pytest.raises(ValueError):
        write_table(spark.range(1), root, name)


@pytest.mark.parametrize(
    "tables, total", [("sample_dir", 40_000), ("awkward_dir", 867), ("empty_dir", 0)]
)
def test_rebalanced_files_are_evenly_sized_and_preserve_all_rows(
    spark, request, root, tables, total
):
    data_dir = request.getfixturevalue(tables)
    files = sorted(storage.rebalance_write(spark, data_dir, root).collect())
    assert [file.file_no for file in files] == list(range(20))
    assert (
        {file.total_rows for file in files}
        == {total}
        == {sum(file.row_count for file in files)}
    )
    assert all(abs(file.row_count - total / 20) <= 5 for file in files)
    written_df = read_table(spark, root, "scholarship_batches")
    assert_matches_sql(written_df, data_dir, "SELECT * FROM scholarship_batches")


def test_uncommitted_version_is_ignored(spark, root):
    for version in (9, 10, 11):
        write_version(spark.range(version, version + 1), root, "t", version)
    Path(root, "t", "version=11", "_SUCCESS").unlink()
    assert list_committed_versions(spark, root, "t") == [9, 10]
    assert collect_rows(read_increments(spark, root, "t")) == [(10, 10), (9, 9)]


def test_snapshots_rotate_through_three_dirs_and_uncommitted_snapshot_is_ignored(
    spark, root
):
    assert read_snapshot(spark, root, "t") is None
    for version in (6, 7, 8, 9, 10, 10):
        write_snapshot(spark.range(version, version + 1), root, "t", version)
    with pytest.raises(Exception, match="a made-up failure"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('a made-up failure')) AS id"
        )
        write_snapshot(failing_df, root, "t", 11)
    assert len(os.listdir(f"{root}/t")) == 3 and list_snapshot_versions(
        spark, root, "t"
    ) == [9, 10]
    assert collect_rows(read_snapshot(spark, root, "t")) == [(10,)]
    assert collect_rows(read_snapshot(spark, root, "t", before=10)) == [(9,)]


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    def exists(path):
        return os.path.isdir(path.removeprefix("file:"))

    unscoped_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, lambda: create_scratch_dir(spark), lambda: create_scratch_dir(spark)
        )
        assert all(map(exists, scoped_dirs))
    assert exists(unscoped_dir) and not any(map(exists, scoped_dirs))
    assert unscoped_dir.startswith(shared_folder(spark))


def test_materialize_step_removes_intermediates_and_keeps_result_until_freed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "starwright.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    doubled = materialize_step(
        spark, lambda: materialize(spark.range(3)).df.selectExpr("2 * id")
    )
    assert (
        collect_rows(doubled.df) == [(0,), (2,), (4,)]
        and len(os.listdir(tmp_path)) == 1
    )
    doubled.free()
    remove_scratch_dir(str(tmp_path))
    assert os.listdir(tmp_path) == []


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert shared_folder(configured_session) == "hdfs:///scratch"


def test_few_partitions_are_written_concurrently_without_sorting(spark, root):
    df = spark.range(4, numPartitions=1).selectExpr("id", "id % 2 AS part")
    metrics = collect_stage_metrics(
        spark, lambda: write_table(df, root, "t", partition_by=["part"], open_files=3)
    )
    assert collect_rows(read_table(spark, root, "t")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    assert metrics.working_memory == 0
