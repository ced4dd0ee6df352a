"""Correlations between numeric columns and associations between categorical ones."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns
from starwright.operators.lookup import lookup
from starwright.operators.numbering import with_running_totals
from starwright.session import run_concurrently
from starwright.sources.tables import materialize


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: the Pearson correlation of two non-null columns, or null if either is constant.

    Constant columns are detected by comparing min and max, as a computed variance may not be exactly zero.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        both_vary,
        F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation),
    )


def correlation_matrix(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns, over rows where both are present.

    Returns ``column_a``, ``column_b``, ``observations`` and ``pearson``. Runs in a single pass, in which
    each task keeps a few running moments per column pair.
    """
    x, y = F.col("x"), F.col("y")
    values = F.array(*(col.cast("double") for col in columns(column_names)))
    pairs_df = _explode_pairs(
        df.select(values.alias("values")), len(column_names)
    ).dropna(subset=["x", "y"])
    stats_df = pairs_df.groupBy("pair").agg(
        F.count("*").alias("observations"), pearson(x, y).alias("pearson")
    )
    return _fill_missing_pairs(stats_df, column_names).fillna(0, ["observations"])


def rank_correlations(
    df: DataFrame, column_names: Sequence[str], target: str
) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each numeric column with ``target``.

    Returns ``column_name``, ``observations``, ``pearson`` and ``spearman``; ties get their
    average rank. The distinct values of all columns are ranked in one distributed pass, so each
    column's ranks continue from the previous column's. This offset does not affect the correlations.
    """
    unpivoted = materialize(
        df.unpivot(
            [column(target).alias("y")], columns(column_names), "column_name", "x"
        ).dropna()
    )
    rank_keys = ["column_name", "side", "value"]
    value_counts = materialize(
        unpivoted.df.unpivot("column_name", ["x", "y"], "side", "value")
        .groupBy(rank_keys)
        .count()
    )
    ranks_df = with_running_totals(
        value_counts, rank_keys, {"last_rank": F.col("count")}
    )
    average_rank = F.col("last_rank") - (F.col("count") - 1) / 2

    ranked_df = unpivoted.df
    for side in "xy":
        side_ranks_df = ranks_df.filter(F.col("side") == side).select(
            "column_name",
            F.col("value").alias(side),
            average_rank.alias(f"{side}_rank"),
        )
        ranked_df = lookup(
            ranked_df, value_counts.derive(side_ranks_df), ["column_name", side]
        )
    stats_df = ranked_df.groupBy("column_name").agg(
        F.count("x").alias("observations"),
        pearson("x", "y").alias("pearson"),
        pearson("x_rank", "y_rank").alias("spearman"),
    )
    all_columns_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(column_names))).alias("column_name")
    )
    return all_columns_df.join(F.broadcast(stats_df), "column_name", "left").fillna(
        0, ["observations"]
    )


def associations(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each pair of string columns, over rows with both present.

    Returns ``column_a``, ``column_b``, ``observations``, ``values_a``, ``values_b``,
    ``chi_square`` and ``cramers_v``. The contingency table stores only observed combinations. Unobserved
    ones contribute their expected count, which is the total minus the expected count of the observed ones.
    """
    contingency_df = materialize(
        _explode_pairs(
            df.select(F.array(*columns(column_names)).alias("values")),
            len(column_names),
        )
        .dropna(subset=["x", "y"])
        .groupBy("pair", "x", "y")
        .agg(F.count("*").alias("seen"))
    ).df

    def compute_marginals(side: str):
        return materialize(
            contingency_df.groupBy("pair", side).agg(
                F.sum("seen").alias(f"{side}_total")
            )
        )

    x_marginals, y_marginals = run_concurrently(
        df.sparkSession, lambda: compute_marginals("x"), lambda: compute_marginals("y")
    )
    pair_sizes_df = (
        x_marginals.df.groupBy("pair")
        .agg(F.sum("x_total").alias("observations"), F.count("*").alias("values_a"))
        .join(
            y_marginals.df.groupBy("pair").agg(F.count("*").alias("values_b")), "pair"
        )
    )
    with_marginals_df = lookup(
        lookup(contingency_df, x_marginals, ["pair", "x"]),
        y_marginals,
        ["pair", "y"],
        keys_from=contingency_df,
    )

    # Decimal products of counts are exact, so independent columns score exactly zero.
    n = _as_decimal("observations")
    marginal_product = _as_decimal("x_total") * _as_decimal("y_total")
    scaled_residual = (_as_decimal("seen") * n - marginal_product).cast("double")
    observed_term = F.sum(
        scaled_residual * scaled_residual / marginal_product.cast("double")
    )
    unobserved_term = (n * n - F.sum(marginal_product)).cast("double")
    min_cardinality = F.least("values_a", "values_b")
    stats_df = (
        with_marginals_df.join(F.broadcast(pair_sizes_df), "pair")
        .groupBy("pair", "observations", "values_a", "values_b")
        .agg(
            F.when(
                min_cardinality > 1,
                (observed_term + unobserved_term) / F.col("observations"),
            ).alias("chi_square")
        )
        .withColumn(
            "cramers_v",
            F.sqrt(
                F.try_divide(
                    F.col("chi_square") / F.col("observations"), min_cardinality - 1
                )
            ),
        )
    )
    return _fill_missing_pairs(stats_df, column_names).fillna(
        0, ["observations", "values_a", "values_b"]
    )


def _column_pairs(num_columns: int) -> Column:
    """Return a literal array of all index pairs for ``num_columns`` columns."""
    structs_sql = ", ".join(
        f"named_struct('a', {a}, 'b', {b})"
        for a, b in combinations(range(num_columns), 2)
    )
    return F.expr(f"array({structs_sql})")


def _explode_pairs(df: DataFrame, num_columns: int) -> DataFrame:
    """Explode the ``values`` array into one row per column pair, with index ``pair`` and values ``x`` and ``y``."""
    values = F.col("values")
    return df.select(
        "values", F.posexplode(_column_pairs(num_columns)).alias("pair", "places")
    ).select(
        "pair",
        values[F.col("places.a")].alias("x"),
        values[F.col("places.b")].alias("y"),
    )


def _fill_missing_pairs(
    pair_stats_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Replace pair indices with column names, and add a row of nulls for each pair with no observations."""
    all_pairs_df = _explode_pairs(
        pair_stats_df.sparkSession.range(1, numPartitions=1).select(
            F.lit(list(column_names)).alias("values")
        ),
        len(column_names),
    ).toDF("pair", "column_a", "column_b")
    return all_pairs_df.join(F.broadcast(pair_stats_df), "pair", "left").drop("pair")


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(18, 0)")
