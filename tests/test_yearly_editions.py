"""Tests that replacing a year partition is atomic and reuses all other years' files. The sales data is synthetic."""

import shutil
from dataclasses import replace

import pytest

from starwright.operators import publishing
from starwright.operators.publishing import PublishedStar, store_star
from starwright.operators.quality import QualityCheckError
from starwright.operators.star import Star
from starwright.operators.star_changes import MaxFactLossCheck
from starwright.operators.yearly_editions import YearPartitionedEditions
from starwright.sources.tables import measure
from tests.sales import SALES_STAR, make_shops
from tests.support import (
    snapshot_files,
    make_df,
    collect_rows,
    stop,
    collect_stage_metrics,
)

YEARLY_SALES = replace(SALES_STAR, fact_columns=(*SALES_STAR.fact_columns, "year"))
OLD_ROWS = [(0, "2020", 1, "tea"), (1, "2021", 0, "jam"), (2, None, 1, "tea")]
NEW_ROWS = [OLD_ROWS[0], OLD_ROWS[2], (3, "2021", 2, "bun"), (4, "2021", 1, "tea")]


def make_yearly_sales(spark, *rows):
    sales_rows = [(receipt, "north", *row) for receipt, row in enumerate(rows)]
    return measure(
        make_df(
            spark, sales_rows, "receipt long, shop string, year string, item string"
        )
    )


def collect_joined_rows(star):
    return collect_rows(star.joined().select("sale_id", "year", "item_id", "item_name"))


@pytest.fixture
def yearly(spark, root):
    return YearPartitionedEditions(PublishedStar(spark, YEARLY_SALES, root), "year")


def test_interrupted_or_rejected_year_replacement_is_not_visible_to_readers(
    spark, root, yearly, monkeypatch
):
    staged = make_yearly_sales(spark, ("2020", "tea"), ("2021", "jam"), (None, "tea"))
    original_star = store_star(
        YEARLY_SALES, staged, make_shops(spark, "north"), root, publish=True
    )
    old_files = snapshot_files(root)
    replacement = make_yearly_sales(spark, ("2021", "bun"), ("2021", "tea"))
    with pytest.raises(ValueError, match="not of the year"):
        yearly.replace_year("2021", staged)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(publishing, "commit", stop)
        yearly.replace_year("2021", replacement)
    with pytest.raises(
        QualityCheckError, match="1 of 1 facts would be lost for year '2021'"
    ):
        yearly.replace_year("2021", replacement, [MaxFactLossCheck(50, per=["year"])])
    assert collect_joined_rows(yearly.published.open()) == OLD_ROWS

    yearly.replace_year("2021", replacement)
    assert collect_joined_rows(yearly.published.open()) == NEW_ROWS
    assert (
        collect_joined_rows(original_star) == OLD_ROWS
        and old_files.items() <= snapshot_files(root).items()
    )


def test_unchanged_partitions_are_reused_and_retained_after_their_edition_expires(
    spark, yearly
):
    column_exprs = (
        "id AS sale_id",
        "0L AS shop_id",
        "0L AS item_id",
        "string(2019 + id % 3) AS year",
    )
    dimensions = {
        "shops": measure(
            make_df(spark, [(0, "north")], "shop_id long, shop_name string")
        ),
        "items": measure(
            make_df(spark, [(0, "tea")], "item_id long, item_name string")
        ),
    }
    facts_df = spark.range(300_000).selectExpr(*column_exprs, "xxhash64(id) AS till")
    first = yearly.publish_copy(Star(YEARLY_SALES, facts_df, dimensions))
    replacement = make_yearly_sales(spark, ("2021", "bun"))
    stored_bytes = sum(
        len(contents) for contents, _ in snapshot_files(yearly.published.root).values()
    )
    metrics = collect_stage_metrics(
        spark, lambda: yearly.replace_year("2021", replacement)
    )
    assert metrics.rows_written < 20 and metrics.bytes_read < stored_bytes / 10

    latest = yearly.replace_year("2020", make_yearly_sales(spark))
    shared_files = set(first.facts.inputFiles()) & set(latest.facts.inputFiles())
    assert (
        shared_files
        == {path for path in first.facts.inputFiles() if "=2019/" in path}
        != set()
    )
    assert not any(
        "edition-1" in path for path in yearly.published.expired_folders(keep=3)
    )
    yearly.published.restore(2)
    expired = yearly.published.expired_folders(keep=1)
    assert sorted(path.rpartition("/")[2][:9] for path in expired) == [
        "edition-3",
        "year_fold",
    ]
    for folder in expired:
        shutil.rmtree(folder.removeprefix("file:"))
    counts_df = (
        yearly.published.open()
        .joined()
        .groupBy("year", "item_name")
        .agg({"till": "count"})
    )
    assert collect_rows(counts_df) == [
        ("2019", "tea", 100_000),
        ("2020", "tea", 100_000),
        ("2021", "bun", 0),
    ]
