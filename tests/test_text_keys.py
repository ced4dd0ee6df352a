"""Tests that broadcast lookups on hashed string keys return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from starwright.operators.lookup import lookup
from starwright.sources.tables import measure
from tests.support import executed_plan, make_df, collect_rows

NAMES = ["Peru", "Peru", "peru", "Peru ", "Chad", "Mali", "", "مصر", None, None]
LOOKUP_ROWS = [
    ("Peru", 1),
    ("Chad", 2),
    ("Chad", 3),
    ("", 4),
    ("مصر", 5),
    (None, 6),
    (None, 7),
    ("Togo", 8),
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, list(enumerate(NAMES)), "id long, name string")


@pytest.fixture(scope="module")
def entries(spark):
    return measure(make_df(spark, LOOKUP_ROWS, "term string, code int"))


def test_broadcast_join_uses_hashed_join_key(rows, entries):
    plan = executed_plan(lookup(rows, entries, {"name": "term"}, "left"))
    assert "BroadcastHashJoin [xxhash64(name" in plan and ", 42)], [xxhash64(" in plan


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("collide", [False, True])
def test_lookup_matches_plain_join_even_with_hash_collisions(
    rows, entries, monkeypatch, collide, match_nulls
):
    if collide:
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda col: F.coalesce(F.length(col), F.lit(0)).cast("bigint"),
        )
    condition = (
        rows.name.eqNullSafe(entries.df.term)
        if match_nulls
        else rows.name == entries.df.term
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        result_df = lookup(
            rows, entries, {"name": "term"}, how, match_nulls=match_nulls
        )
        assert collect_rows(result_df) == collect_rows(
            rows.join(entries.df, condition, how).drop("term")
        )


def test_lookup_respects_join_key_collation(rows, entries):
    collated_df = rows.withColumn("name", F.collate("name", "UTF8_LCASE"))
    collated_entries = entries.derive(
        entries.df.withColumn("term", F.collate("term", "UTF8_LCASE"))
    )
    result_df = lookup(collated_df, collated_entries, {"name": "term"}).filter(
        "code = 1"
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 1, 2]
