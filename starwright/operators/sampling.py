"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns
from starwright.operators.lookup import lookup
from starwright.operators.numbering import with_dense_key, with_running_totals
from starwright.sources.tables import materialize

_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, stratum_column: str, id_column: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` rows from each stratum, rounded up, and add ``stratum_rows``.

    Selects the rows whose unique ids have the lowest hashes, so the sample does not depend on
    partitioning. A histogram of the hashes gives each stratum's cutoff bucket. Only rows up to that
    cutoff are sorted, and the sort of a large stratum is distributed across tasks.
    """
    hashed = df.withColumn(
        "_hash", F.xxhash64(column(id_column), F.lit(seed))
    ).withColumn("_bucket", F.shiftright("_hash", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(column(stratum_column))
    histogram = (
        hashed.groupBy(column(stratum_column), "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(stratum_window))
        .withColumn("_reached", F.sum("_rows").over(stratum_window.orderBy("_bucket")))
        .withColumn("_quota", F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
    )
    cutoffs = materialize(
        histogram.filter(F.col("_reached") >= F.col("_quota"))
        .groupBy(column(stratum_column), "stratum_rows", "_quota")
        .agg(
            F.min("_bucket").alias("_last_bucket"),
            F.min("_reached").alias("_candidates"),
        )
    )
    offsets = cutoffs.derive(
        with_running_totals(cutoffs, [stratum_column], {"_end": F.col("_candidates")})
    )
    candidates = lookup(hashed, offsets, stratum_column, match_nulls=True).filter(
        "_bucket <= _last_bucket"
    )
    return (
        with_dense_key(
            materialize(candidates), "_place", [stratum_column, "_hash", id_column]
        )
        .filter("_place - (_end - _candidates) < _quota")
        .select(*columns(df.columns), "stratum_rows")
    )
