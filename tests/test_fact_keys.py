"""Tests that facts get surrogate keys from a large derived dimension without shuffling its text values."""

import pytest
from pyspark.sql import functions as F

from starwright.operators import star
from starwright.operators.lookup import BROADCAST_LIMIT_SETTING
from starwright.sources.tables import materialize
from tests.support import executed_plan, collect_rows, settings, count_shuffles

TITLES = star.Dimension("titles", "title_id", "title_text", "title", derived=True)
MODEL = star.StarModel("facts", "fact_id", ("id",), ("id", "title_id"), (TITLES,))


def build_keyed_facts(spark, broadcast_limit):
    title_expr = "CASE id % 200 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE repeat(sha2(string(id % 200), 512), 4) END"
    staged = materialize(spark.range(400).selectExpr("id", f"{title_expr} AS title"))
    dimension = materialize(
        spark.range(200).selectExpr("id AS title_id", f"{title_expr} AS title_text")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}):
        facts_df = star.key_facts(MODEL, staged, {"titles": dimension})
    assert sorted(collect_rows(facts_df)) == [(n, n, n % 200) for n in range(400)]
    return facts_df


def test_facts_are_shuffled_only_for_id_assignment(spark):
    assert count_shuffles(executed_plan(build_keyed_facts(spark, 20_000))) == 1


@pytest.mark.parametrize("collide", [False, True])
def test_keys_are_correct_with_and_without_hash_collisions(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(
            star, "fingerprint", lambda columns: F.xxhash64(F.isnull(columns[0]))
        )
    build_keyed_facts(spark, 0)
