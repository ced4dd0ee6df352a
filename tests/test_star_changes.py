"""Tests for star schema diffs and the quality gates that block a bad rebuild. All sales data is synthetic."""

import random
from collections import Counter

import pytest

from starwright import cli
from starwright.operators.publishing import PublishedStar, store_star
from starwright.operators.quality import QualityCheckError
from starwright.operators.star_changes import (
    MaxFactLossCheck,
    compare_stars,
    has_sound_keys,
    diff_rows,
)
from tests.sales import SALES_STAR, collect_joined_rows, make_sales, make_shops
from tests.support import make_df, sort_rows, collect_rows, write_file

SALES_ROWS = [
    (1, "north", "tea"),
    (2, "north", "tea"),
    (3, "north", None),
    (4, "south", "jam"),
]


def test_diff_rows_matches_multiset_difference(spark):
    rng = random.Random(1)
    choices = [["a", "A", "", None], [0.0, -0.0, 1.5, None, float("nan")]]
    old_rows, new_rows = (
        [(n, *map(rng.choice, choices)) for n in ids]
        for ids in (range(90), range(50, 120))
    )
    before, after = (
        Counter((a, b if b == b else None) for _, a, b in rows)
        for rows in (old_rows, new_rows)
    )
    expected = [
        (*r, (before & after)[r], (before - after)[r], (after - before)[r])
        for r in before | after
    ]
    old_df, new_df = (
        make_df(spark, rows, "id long, `a.b` string, size double")
        for rows in (old_rows, new_rows)
    )
    assert collect_rows(
        diff_rows(old_df.selectExpr("1 AS more", "*"), new_df, ["id"])
    ) == sort_rows(expected)
    with pytest.raises(ValueError, match="Kept"):
        diff_rows(old_df.toDF("Kept", "a", "b"), new_df.toDF("Kept", "a", "b"))


def test_comparison_ignores_reassigned_surrogate_keys(spark, tmp_path):
    old_star = store_star(
        SALES_STAR,
        make_sales(spark, *SALES_ROWS),
        make_shops(spark, "north", "south"),
        str(tmp_path / "old"),
    )
    staged = make_sales(spark, (0, "east", "bun"), *SALES_ROWS[1:])
    members = make_shops(spark, "east", "north", "south")
    new_star = store_star(SALES_STAR, staged, members, str(tmp_path / "new"))
    assert not set(collect_joined_rows(old_star)) & set(collect_joined_rows(new_star))
    assert collect_rows(compare_stars(old_star, new_star)) == [
        ("items", 3, 0, 1),
        ("sales", 3, 1, 1),
        ("shops", 2, 0, 1),
    ]
    assert MaxFactLossCheck(25)(old_star, new_star) == [] and MaxFactLossCheck(24)(
        old_star, new_star
    ) == ["1 of 4 facts would be lost"]


def test_rebuild_failing_a_quality_gate_is_not_published(spark, root):
    def publish(rows, *shop_names):
        gates = [MaxFactLossCheck(50, per=["shop_name"]), has_sound_keys]
        return store_star(
            SALES_STAR,
            make_sales(spark, *rows),
            make_shops(spark, *shop_names),
            root,
            publish=True,
            gates=gates,
        )

    initial_star = publish(SALES_ROWS, "north", "south")
    expected_error = (
        "1 of 1 facts would be lost for shop_name 'south'; shops has 1 repeated_names"
    )
    with pytest.raises(QualityCheckError, match=expected_error):
        publish(SALES_ROWS, "north", "north")
    assert collect_joined_rows(
        PublishedStar(spark, SALES_STAR, root).open()
    ) == collect_joined_rows(initial_star)
    with pytest.raises(ValueError, match="published"):
        store_star(
            SALES_STAR,
            make_sales(spark, *SALES_ROWS),
            make_shops(spark, "north"),
            f"{root}-2",
            gates=[has_sound_keys],
        )


def test_cli_rejects_export_with_missing_year(
    spark, tmp_path, awkward_dir, root, capsys
):
    def build(*years):
        header = ",academic_year,country,scholarship_type,educational_level,specialization,sex,student_count"
        rows = "".join(
            f"{n},{year},nor,grant,msc,law,1,10,,\n" for n, year in enumerate(years)
        )
        export_path = write_file(
            tmp_path / "export.csv", f"{header},remarks,remarks\n{rows}"
        )
        cli.main(
            [
                "build-from-export",
                export_path,
                "--data",
                awkward_dir,
                "--output",
                root,
                "--most-lost",
                "0",
            ]
        )

    build(2016)
    with pytest.raises(QualityCheckError, match="academic_year '2016'"):
        build(2015, 2017)
    build(2015, 2016, 2017)
    cli.main(["editions", "--star", root, "--compare", "1", "2"])
    assert "scholarships: 1 kept, 0 removed, 2 added" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="needs --data"):
        cli.main(["run", "star_rebuild_changes", "--star", root])
