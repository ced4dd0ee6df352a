"""Star schema of orders by nation and market segment, reusing the same star builder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import nan_to_null
from starwright.operators.lookup import lookup
from starwright.operators.quality import report_row_checks
from starwright.operators.publishing import store_star
from starwright.operators.star import Dimension, StarModel
from starwright.plans.inputs import resolve_output_root, read_input
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import materialize, measure

NATIONS = Dimension(
    table="nations",
    key="nation_id",
    natural_key="n_nationkey",
    source_column="c_nationkey",
    attributes=("nation_name", "region_name"),
    order_by=("nation_name", "n_nationkey"),
)
SEGMENTS = Dimension(
    table="segments",
    key="segment_id",
    natural_key="segment",
    source_column="c_mktsegment",
    derived=True,
)
ORDER_STAR = StarModel(
    fact_table="order_facts",
    fact_key="fact_id",
    fact_order=("o_orderkey",),
    fact_columns=(
        "nation_id",
        "segment_id",
        "order_year",
        "priority",
        "status",
        "amount",
    ),
    dimensions=(NATIONS, SEGMENTS),
)


def order_star_build(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and validate the order star schema, and return its facts joined to the dimensions.

    Orders with no matching customer, or whose customer has no matching nation, are dropped.
    """
    root = resolve_output_root(spark, output_root)
    regions = read_input(spark, data_dir, "region").select(
        "r_regionkey", F.col("r_name").alias("region_name")
    )
    nations = read_input(spark, data_dir, "nation").withColumnRenamed(
        "n_name", "nation_name"
    )
    nation_members = lookup(
        nations, measure(regions), {"n_regionkey": "r_regionkey"}, "left"
    )
    with scratch_scope():
        staged = materialize(_stage_orders(spark, data_dir, nations))
        star = store_star(ORDER_STAR, staged, {NATIONS.table: nation_members}, root)
    report_row_checks(star.tables())
    return star.joined().select(
        "fact_id",
        "nation_id",
        "segment_id",
        "nation_name",
        "region_name",
        "segment",
        "order_year",
        "priority",
        "status",
        "amount",
    )


def _stage_orders(spark: SparkSession, data_dir: str, nations: DataFrame) -> DataFrame:
    customers = read_input(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey", "c_mktsegment"
    )
    matched_customers = lookup(
        customers,
        measure(nations.select("n_nationkey")),
        {"c_nationkey": "n_nationkey"},
        "left_semi",
    )
    orders = nan_to_null(read_input(spark, data_dir, "orders")).select(
        "o_orderkey",
        "o_custkey",
        F.year("o_orderdate").cast("string").alias("order_year"),
        F.col("o_orderpriority").alias("priority"),
        F.col("o_orderstatus").alias("status"),
        F.col("o_totalprice").alias("amount"),
    )
    return lookup(
        orders, measure(customers).derive(matched_customers), {"o_custkey": "c_custkey"}
    )


JOBS = (order_star_build,)
