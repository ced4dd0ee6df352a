"""Tests for late-arriving dimensions.

Fact rows stay pending until their dimension members arrive. Each row ends up in either the
fact table or the pending table, exactly once.
"""

from dataclasses import replace

import pytest

from starwright.operators import growing_star
from starwright.operators.growing_star import PENDING_ROWS_TABLE, GrowingStar
from starwright.operators.integrity import check_integrity
from tests.sales import (
    ITEM_DIM,
    SALES_STAR,
    SHOP_DIM,
    collect_joined_rows,
    make_sales,
    make_shops,
)
from tests.support import snapshot_files, make_df, collect_rows, stop

ROWS = [
    (1, "north", "tea"),
    (2, "east", None),
    (3, None, "jam"),
    (4, "west", "bun"),
    (5, "east", "tea"),
]


def facts(star):
    return collect_rows(star.open().joined()["shop_name", "item_name"])


@pytest.mark.parametrize("rows_first", [True, False])
def test_facts_are_independent_of_arrival_order(spark, root, rows_first):
    star = GrowingStar(spark, SALES_STAR, root)
    batches = [(ROWS, []), ([], ["north", "east", None])]
    for batch_id, (rows, shop_names) in enumerate(
        batches if rows_first else batches[::-1]
    ):
        star.append(batch_id, make_sales(spark, *rows), make_shops(spark, *shop_names))
    assert facts(star) == [("east", "tea"), ("east", None), ("north", "tea")]
    assert collect_rows(star.waiting()["receipt", "shop", "item"]) == [
        (3, None, "jam"),
        (4, "west", "bun"),
    ]


def test_interrupted_or_repeated_replay_loads_each_pending_row_once(
    spark, root, monkeypatch
):
    star = GrowingStar(spark, SALES_STAR, root)
    star.append(1, make_sales(spark, *ROWS), make_shops(spark, "north"))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(growing_star, "key_facts", stop)
        star.append(2, make_sales(spark), make_shops(spark, "east", "west"))
    assert star.waiting().count() == 4 and facts(star) == [("north", "tea")]

    for batch_id in (3, 3, 4):
        star.append(batch_id, make_sales(spark), make_shops(spark, "east", "north"))
    assert collect_joined_rows(star.open()) == [
        (0, "north", 0, "tea"),
        (1, "east", 1, None),
        (2, "east", 0, "tea"),
    ]
    assert collect_rows(star.waiting()) == [(3, None, "jam", 1), (4, "west", "bun", 1)]
    assert all(check.passed for check in check_integrity(star.open()).collect())


def test_pending_rows_require_all_dimensions_and_are_rewritten_only_when_some_resolve(
    spark, root
):
    def make_dimensions(shop_names, *item_names):
        return make_shops(spark, *shop_names) | {
            "items": make_df(spark, list(zip(item_names)), "item_name string")
        }

    star = GrowingStar(
        spark,
        replace(SALES_STAR, dimensions=(SHOP_DIM, replace(ITEM_DIM, derived=False))),
        root,
    )
    star.append(1, make_sales(spark, *ROWS), make_dimensions(["north"], "jam"))
    star.append(2, make_sales(spark), make_dimensions(["west"]))
    assert (
        facts(star) == []
        and spark.read.parquet(f"{root}/{PENDING_ROWS_TABLE}/version=2").isEmpty()
    )
    pending_files = snapshot_files(f"{root}/{PENDING_ROWS_TABLE}")
    star.append(3, make_sales(spark), make_dimensions([], "bun"))
    assert facts(star) == [("west", "bun")] and star.waiting().count() == 4
    assert (
        pending_files.items() <= snapshot_files(f"{root}/{PENDING_ROWS_TABLE}").items()
    )
