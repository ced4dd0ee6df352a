"""Tests for Spark settings scoped to a context manager."""

from contextlib import ExitStack

from starwright.session import default_settings


def test_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(default_settings(spark, {key: "3"}))
        second.enter_context(default_settings(spark, {key: "3"}))
        first.close()
        assert spark.conf.get(key, None) == "3"
    assert spark.conf.get(key, None) is None
