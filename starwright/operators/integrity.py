"""Key and referential integrity checks for a stored star schema, since Parquet enforces no constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, sum_or_zero
from starwright.operators.star import Dimension, Star


def check_integrity(star: Star) -> DataFrame:
    """Return one row per table and check, with ``table_name``, ``check_name``, ``faults`` and ``passed``.

    Every table is checked for ``repeated_keys`` (duplicate or null surrogate keys) and ``key_gaps``
    (unused values below the maximum key). Dimensions are also checked for ``repeated_names``
    (duplicate natural keys) and ``orphan_facts`` (facts whose foreign key matches no member).
    Rows are aggregated by key before joining, so hot keys do not cause skew.
    """
    model = star.model
    reports = [_check_surrogate_keys(star.facts, model.fact_table, model.fact_key)]
    for dimension in model.dimensions:
        members_df = star.dimensions[dimension.table].df
        reports += [
            _check_surrogate_keys(members_df, dimension.table, dimension.key),
            _check_natural_keys(members_df, dimension),
            _check_foreign_keys(star.facts, members_df, dimension),
        ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("faults") == 0
    )


def _check_surrogate_keys(df: DataFrame, name: str, key: str) -> DataFrame:
    return _build_check_report(
        _count_rows_per_value(df, key),
        name,
        repeated_keys=sum_or_zero("rows") - F.count("value"),
        key_gaps=F.greatest(F.max("value") + 1, F.lit(0))
        - F.count_if(F.col("value") >= 0),
    )


def _check_natural_keys(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    key_counts_df = _count_rows_per_value(members_df, dimension.natural_key)
    # Staged rows can match a null natural key only in a derived dimension.
    matchable_df = (
        key_counts_df
        if dimension.derived
        else key_counts_df.filter(F.col("value").isNotNull())
    )
    return _build_check_report(
        matchable_df, dimension.table, repeated_names=sum_or_zero(F.col("rows") - 1)
    )


def _check_foreign_keys(
    facts_df: DataFrame, members_df: DataFrame, dimension: Dimension
) -> DataFrame:
    member_keys_df = _count_rows_per_value(members_df, dimension.key).select("value")
    orphans_df = _count_rows_per_value(facts_df, dimension.key).join(
        member_keys_df, "value", "left_anti"
    )
    return _build_check_report(
        orphans_df, dimension.table, orphan_facts=sum_or_zero("rows")
    )


def _count_rows_per_value(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(column(name).alias("value")).agg(F.count("*").alias("rows"))


def _build_check_report(
    counts_df: DataFrame, table_name: str, **checks: Column
) -> DataFrame:
    totals_df = counts_df.agg(
        F.lit(table_name).alias("table_name"),
        *(expr.alias(name) for name, expr in checks.items()),
    )
    return totals_df.unpivot("table_name", list(checks), "check_name", "faults")
