"""Tests that publishing is atomic: readers see the complete old or new star, even if a writer fails."""

import shutil
from functools import partial
from itertools import count

import pytest

from starwright import cli
from starwright.operators import star as star_operators
from starwright.operators.growing_star import GrowingStar
from starwright.operators.publishing import PublishedStar, store_star
from starwright.operators.quality import QualityCheckError
from starwright.operators.star import build_star, open_star
from starwright.plans import stored
from starwright.plans.star import SCHOLARSHIP_STAR, open_scholarship_star
from starwright.sources import manifests
from starwright.sources.manifests import CommitConflictError, commit, read_manifest
from tests.sales import SALES_STAR, collect_joined_rows, make_sales, make_shops
from tests.support import snapshot_files

OLD_ROWS = [(0, "north", 0, "tea")]
NEW_ROWS = [(0, "east", 0, "bun"), (1, "north", 1, "jam")]


def publish_initial_star(spark, root):
    return store_star(
        SALES_STAR,
        make_sales(spark, (1, "north", "tea")),
        make_shops(spark, "north"),
        root,
        publish=True,
    )


def rebuild_star(spark, root, **options):
    staged = make_sales(spark, (1, "east", "bun"), (2, "north", "jam"))
    return store_star(
        SALES_STAR, staged, make_shops(spark, "north", "east"), root, **options
    )


def test_reads_latest_manifest_and_rejects_stale_commit(spark, root):
    assert read_manifest(spark, root).number == 0
    for version in range(1, 20):
        base_manifest = read_manifest(spark, root)
        assert (
            commit(spark, base_manifest, {"n": version}) == read_manifest(spark, root)
            and base_manifest.number == version - 1
        )
    with pytest.raises(CommitConflictError):
        commit(spark, base_manifest, {"n": "late"})
    assert read_manifest(spark, root).contents == {"n": 19} and read_manifest(
        spark, root, 4
    ).contents == {"n": 4}


def test_failure_after_any_write_leaves_previous_star_intact(spark, root, monkeypatch):
    publish_initial_star(spark, root)
    old_star = open_star(spark, SALES_STAR, root)
    old_files = snapshot_files(root)

    def write_then_fail(write_fn, write_counter, fail_after, *args, **kwargs):
        result = write_fn(*args, **kwargs)
        if next(write_counter) == fail_after:
            raise InterruptedError
        return result

    for fail_after in count(1):
        with monkeypatch.context() as patch:
            write_counter = count(1)
            for module, name in (
                (star_operators, "write_table"),
                (star_operators, "write_text"),
                (manifests, "write_text"),
            ):
                patch.setattr(
                    module,
                    name,
                    partial(
                        write_then_fail,
                        getattr(module, name),
                        write_counter,
                        fail_after,
                    ),
                )
            try:
                rebuild_star(spark, root)
                break
            except InterruptedError:
                assert (
                    collect_joined_rows(open_star(spark, SALES_STAR, root)) == OLD_ROWS
                )
    # Six writes: two status markers, three tables and the temporary manifest file.
    assert fail_after - 1 == 6
    assert collect_joined_rows(open_star(spark, SALES_STAR, root)) == NEW_ROWS
    assert (
        collect_joined_rows(old_star) == OLD_ROWS
        and old_files.items() <= snapshot_files(root).items()
    )

    expired_folders = PublishedStar(spark, SALES_STAR, root).expired_folders(keep=1)
    for folder in expired_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert (
        len(expired_folders) == 7
        and collect_joined_rows(open_star(spark, SALES_STAR, root)) == NEW_ROWS
    )


def test_star_is_not_published_on_quality_failure_or_commit_conflict(spark, root):
    published = PublishedStar(spark, SALES_STAR, root)
    old_star = publish_initial_star(spark, root)
    with pytest.raises(QualityCheckError, match="sales"):
        store_star(
            SALES_STAR,
            make_sales(spark, (1, "nowhere", "tea")),
            make_shops(spark, "north"),
            root,
            strict=True,
        )
    assert collect_joined_rows(published.open()) == OLD_ROWS

    def build_with_concurrent_publish(folder):
        assert published.expired_folders(keep=1) == []
        rebuild_star(spark, root)
        return old_star

    with pytest.raises(CommitConflictError):
        published.publish(build_with_concurrent_publish)
    assert (
        collect_joined_rows(published.open()) == NEW_ROWS
        and collect_joined_rows(published.open(edition=1)) == OLD_ROWS
    )


def test_rejects_mixing_versioned_and_unversioned_layouts(spark, tmp_path):
    staged = make_sales(spark, (1, "north", "tea"))
    shops = make_shops(spark, "north")
    unversioned_star = build_star(SALES_STAR, staged, shops, str(tmp_path / "plain"))
    PublishedStar(spark, SALES_STAR, str(tmp_path / "published")).publish_copy(
        unversioned_star
    )
    with pytest.raises(FileExistsError, match="in place"):
        rebuild_star(spark, str(tmp_path / "plain"), publish=True)
    with pytest.raises(FileExistsError, match="new edition"):
        build_star(SALES_STAR, staged, shops, str(tmp_path / "published"))
    with pytest.raises(FileExistsError, match="another folder"):
        GrowingStar(spark, SALES_STAR, str(tmp_path / "published")).append(
            1, staged, shops
        )


def test_cli_restores_earlier_edition(spark, awkward_dir, empty_dir, root, capsys):
    for data_dir in (awkward_dir, empty_dir):
        PublishedStar(spark, SCHOLARSHIP_STAR, root).publish_copy(
            stored.resolve_star(spark, data_dir, None)
        )
    assert open_scholarship_star(spark, root).facts.isEmpty()
    cli.main(["editions", "--star", root, "--restore", "1"])
    assert open_scholarship_star(spark, root).facts.count() == 231
    assert [
        "'scholarships': 231" in line for line in capsys.readouterr().out.splitlines()
    ] == [True, False, True]
