"""Tests that rows with skewed join keys are joined to a large lookup table without being shuffled."""

import pytest

from starwright.operators.lookup import BROADCAST_LIMIT_SETTING, lookup
from starwright.sources.tables import materialize
from tests.support import make_df, collect_rows, settings, collect_stage_metrics


def test_only_rows_with_infrequent_keys_are_shuffled(spark):
    key_expr = "if(id % 20 = 0, id div 20, id % 10) AS key"
    df = materialize(
        spark.range(20_000).selectExpr("id", key_expr, "sha2(string(id), 512) AS note")
    ).df
    lookup_table = materialize(
        spark.range(1_000).selectExpr("id AS key", "-id AS value")
    )
    actual = []
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(lookup_table.byte_count // 2)}):
        metrics = collect_stage_metrics(
            spark,
            lambda: actual.extend(
                collect_rows(lookup(df, lookup_table, "key", unique=True))
            ),
        )
    expected = [(n, -(n % 10 if n % 20 else n // 20)) for n in range(20_000)]
    assert sorted((row[0], row[3]) for row in actual) == expected
    assert metrics.shuffled_bytes < 20_000 * 25


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_matches_inner_join_for_null_duplicate_and_unmatched_keys(
    spark, match_nulls
):
    keys = [*[None, 7, -1] * 20, 5, 6, 500]
    df = materialize(make_df(spark, list(enumerate(keys)), "id long, key long")).df
    lookup_rows = [
        (None, "null"),
        (7, "again"),
        (5, "again"),
        *((n, "first") for n in range(100)),
    ]
    lookup_table = materialize(make_df(spark, lookup_rows, "code int, label string"))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(lookup_table.byte_count // 2)}):
        joined_df = lookup(
            df, lookup_table, {"key": "code"}, match_nulls=match_nulls, unique=True
        )
    join_condition = (
        df.key.eqNullSafe(lookup_table.df.code)
        if match_nulls
        else df.key == lookup_table.df.code
    )
    assert collect_rows(joined_df) == collect_rows(
        df.join(lookup_table.df, join_condition).drop("code")
    )
