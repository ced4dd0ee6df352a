"""Tests that an incremental load adds no extra scans when a dimension exceeds the broadcast limit."""

from starwright.operators.growing_star import GrowingStar
from starwright.operators.lookup import BROADCAST_LIMIT_SETTING
from starwright.operators.star import Dimension, StarModel
from starwright.sources.tables import materialize
from tests.support import collect_rows, settings, collect_stage_metrics

TITLES = Dimension("titles", "title_id", "title_text", "title", derived=True)
MODEL = StarModel("facts", "fact_id", ("id",), ("id", "title_id"), (TITLES,))


def test_load_is_scanned_once_for_dimension_values(spark, root):
    def make_batch(ids_df, title_expr):
        return materialize(ids_df.selectExpr("id", f"string({title_expr}) AS title"))

    star = GrowingStar(spark, MODEL, root)
    star.append(1, make_batch(spark.range(500), "id"), {})
    second_batch = make_batch(spark.range(500, 20_500), "495 + id % 10")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        metrics = collect_stage_metrics(spark, lambda: star.append(2, second_batch, {}))
    expected = [(n, str(n if n < 500 else 495 + n % 10)) for n in range(20_500)]
    assert (
        sorted(collect_rows(star.open().joined().select("id", "title_text")))
        == expected
    )
    assert metrics.rows_read < 2.5 * second_batch.row_count
