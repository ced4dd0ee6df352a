"""A minimal star schema for operator tests: sales facts, a source shop dimension and a derived item dimension."""

from starwright.operators.star import Dimension, StarModel
from starwright.sources.tables import measure
from tests.support import make_df, collect_rows

SHOP_DIM = Dimension("shops", "shop_id", "shop_name", "shop")
ITEM_DIM = Dimension("items", "item_id", "item_name", "item", derived=True)
SALES_STAR = StarModel(
    "sales",
    "sale_id",
    ("receipt", "shop_id"),
    ("shop_id", "item_id"),
    (SHOP_DIM, ITEM_DIM),
)


def make_sales(spark, *rows):
    return measure(make_df(spark, rows, "receipt long, shop string, item string"))


def make_shops(spark, *names):
    return {"shops": make_df(spark, [(name,) for name in names], "shop_name string")}


def collect_joined_rows(star):
    return collect_rows(
        star.joined().select("sale_id", "shop_name", "item_id", "item_name")
    )
