"""Exact per-group quantiles, computed without collecting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, is_finite
from starwright.operators.lookup import lookup
from starwright.operators.numbering import with_running_totals
from starwright.sources.tables import materialize


def describe_groups(
    df: DataFrame, group_column: str, value_column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``min``, ``max``, ``mean`` and the named quantiles for each group.

    Null is treated as a group, and only finite values are included. Quantile p is at position
    ``p * (count - 1)`` of the sorted values, with linear interpolation. Spark's ``percentile`` would
    hold all of a group's distinct values in one task, so this counts each distinct value instead and
    uses a running total to find the positions it covers.
    """
    histogram = materialize(
        df.filter(is_finite(column(value_column)))
        .groupBy(
            column(group_column).alias("group"), column(value_column).alias("value")
        )
        .agg(F.count("*").alias("weight"))
    )
    value_ranges = with_running_totals(
        histogram, ["group", "value"], {"end": F.col("weight")}
    )
    value_ranges = value_ranges.withColumn("start", F.col("end") - F.col("weight"))
    group_counts = materialize(
        histogram.df.groupBy("group").agg(F.sum("weight").alias("count"))
    )
    group_offsets = with_running_totals(
        group_counts, ["group"], {"group_end": F.col("count")}
    ).select(
        "group", "count", (F.col("group_end") - F.col("count")).alias("group_start")
    )
    return (
        lookup(
            value_ranges, group_counts.derive(group_offsets), "group", match_nulls=True
        )
        .groupBy(F.col("group").alias(group_column), "count")
        .agg(
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            (F.sum(F.col("value") * F.col("weight")) / F.col("count")).alias("mean"),
            *(
                _quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def _quantile(probability: float) -> Column:
    position = (F.col("count") - 1) * probability
    lower = _value_at_position(F.floor(position))
    upper = _value_at_position(F.ceil(position))
    return lower + (position - F.floor(position)) * (upper - lower)


def _value_at_position(position: Column) -> Column:
    return F.max(
        F.when(F.col("start") - F.col("group_start") <= position, F.col("value"))
    )
