"""Exact column profiling. Each profile scans its input once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starwright.functions.cells import (
    normalize_floats,
    column,
    is_finite,
    is_missing,
    sum_or_zero,
    get_string_columns,
)
from starwright.functions.numbers import is_unsigned_decimal, percent_half_up
from starwright.operators.numbering import with_running_totals
from starwright.sources.tables import materialize

SAMPLE_SIZE = 10


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, name and data type, along with the table's row and column counts."""
    column_structs = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.count("*").alias("row_count")).select(
        F.inline(F.array(*column_structs)),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with ``missing_count``, ``present_count`` and the table's ``row_count``."""
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_missing(df, name)).alias("missing_count"),
        )
        for name in df.columns
    ]
    return (
        df.agg(F.array(*count_structs).alias("counts"), F.count("*").alias("row_count"))
        .select(F.inline("counts"), "row_count")
        .select(
            "column_name",
            "missing_count",
            (F.col("row_count") - F.col("missing_count")).alias("present_count"),
            "row_count",
        )
    )


def missing_shares(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    return (
        missing_counts(df)
        .filter(F.col("missing_count") > 0)
        .select(
            "column_name",
            "missing_count",
            _percent("missing_count", "row_count", "missing_pct"),
        )
    )


def unpivot_cells(
    df: DataFrame, column_names: Sequence[str], id_columns: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and a string ``cell_value``, which is null if missing."""
    value_columns = [column(name).cast("string").alias(name) for name in column_names]
    return normalize_floats(df).unpivot(
        list(id_columns), value_columns, "column_name", "cell_value"
    )


def value_counts(
    df: DataFrame, column_names: Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Return the ``row_count`` of each distinct value in each column, including missing values.

    If ``id_column`` is given, ``first_id`` is the minimum id among the rows with that value.
    """
    id_columns = [column(id_column).alias("first_id")] if id_column else []
    first_id_aggs = [F.min("first_id").alias("first_id")] if id_column else []
    return (
        unpivot_cells(df, column_names, id_columns)
        .groupBy("column_name", "cell_value")
        .agg(F.count("*").alias("row_count"), *first_id_aggs)
    )


def value_shares(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each non-missing value's ``row_count`` and ``share_pct``, and its column's ``present_rows``."""
    counts_df = materialize(
        value_counts(df, column_names).filter(F.col("cell_value").isNotNull())
    ).df
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("present_rows")
    )
    return counts_df.join(F.broadcast(column_totals_df), "column_name").withColumn(
        "share_pct", percent_half_up(F.col("row_count"), F.col("present_rows"))
    )


def ranked_frequencies(df: DataFrame, name: str) -> DataFrame:
    """Rank a column's non-missing values by descending frequency, with percentage and cumulative percentage."""
    non_missing_df = df.filter(~is_missing(df, name))
    counts = materialize(
        non_missing_df.groupBy(column(name)).agg(F.count("*").alias("row_count")),
        total=F.sum("row_count"),
    )
    ranked_df = with_running_totals(
        counts,
        [-F.col("row_count"), name],
        {"frequency_rank": F.lit(1), "rows_so_far": F.col("row_count")},
    ).withColumn("total", F.lit(counts.metrics["total"] or 0))
    return ranked_df.select(
        column(name),
        "row_count",
        "frequency_rank",
        _percent("row_count", "total", "share_pct"),
        _percent("rows_so_far", "total", "cumulative_pct"),
    )


def column_summary(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return distinct, missing and non-numeric counts per column. Missing counts as one distinct value.

    ``failing_cells`` and ``failing_values`` count the rows and distinct values, respectively, that are
    neither missing nor an unsigned decimal.
    """
    return _summarise_value_counts(value_counts(df, column_names), df, column_names)


def distinct_samples(
    df: DataFrame,
    column_names: Sequence[str],
    id_column: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the first ``size`` distinct values of each column that has more than ``size``.

    Values are ordered by their minimum id if ``id_column`` is given, and as strings otherwise.
    """
    counts_df = materialize(value_counts(df, column_names, id_column)).df
    distinct_counts_df = counts_df.groupBy("column_name").agg(
        F.count("*").alias("distinct_count")
    )
    return (
        _limit_values_per_column(counts_df, size)
        .join(F.broadcast(distinct_counts_df), "column_name")
        .filter(F.col("distinct_count") > size)
    )


def profile(
    df: DataFrame,
    column_names: Sequence[str] | None = None,
    id_column: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each column's distinct and missing counts, sample values and ``non_numeric`` flag.

    Only string columns are sampled, using the same rules as :func:`distinct_samples`.
    """
    column_names = df.columns if column_names is None else column_names
    counts_df = materialize(value_counts(df, column_names, id_column)).df
    string_counts_df = counts_df.filter(
        F.col("column_name").isin(get_string_columns(df))
    )
    sorted_samples = F.sort_array(F.collect_list(F.struct("sample_no", "sample_value")))
    samples_df = (
        _limit_values_per_column(string_counts_df, sample_size)
        .groupBy("column_name")
        .agg(sorted_samples["sample_value"].alias("sample"))
    )
    return (
        _summarise_value_counts(counts_df, df, column_names)
        .join(F.broadcast(samples_df), "column_name", "left")
        .select(
            "column_name",
            "distinct_count",
            "missing_count",
            _percent("missing_count", "row_count", "missing_pct"),
            F.when(F.col("distinct_count") > sample_size, F.col("sample")).alias(
                "sample_values"
            ),
            "non_numeric",
        )
    )


def compute_drift(
    df: DataFrame,
    column_names: Sequence[str],
    period_column: str,
    periods: Sequence[str],
) -> DataFrame:
    """Measure the change in each column's value distribution between consecutive ``periods``.

    Returns ``new_values``, ``gone_values`` and ``drift``, the total variation distance between the
    two distributions. A period is reported only if both it and the previous period have rows.
    """
    unpivoted_df = unpivot_cells(
        df.filter(column(period_column).isin(*periods)),
        column_names,
        [column(period_column)],
    )
    count_columns = {period: f"rows_{index}" for index, period in enumerate(periods)}
    counts = materialize(
        unpivoted_df.groupBy("column_name", "cell_value").agg(
            *(
                F.count_if(column(period_column) == period).alias(name)
                for period, name in count_columns.items()
            )
        ),
        **{name: sum_or_zero(name) for name in count_columns.values()},
    )
    row_counts = {
        period: counts.metrics[name] // len(column_names)
        for period, name in count_columns.items()
    }

    def compare_periods(previous: str, current: str) -> Column:
        before = F.col(count_columns[previous])
        after = F.col(count_columns[current])
        share_diff = F.try_divide(after, F.lit(row_counts[current])) - F.try_divide(
            before, F.lit(row_counts[previous])
        )
        return F.struct(
            F.lit(current).alias(period_column),
            F.count_if((before == 0) & (after > 0)).alias("new_values"),
            F.count_if((before > 0) & (after == 0)).alias("gone_values"),
            (F.sum(F.abs(share_diff)) / 2).alias("drift"),
        )

    comparisons = F.array(
        *(compare_periods(previous, current) for previous, current in pairwise(periods))
    )
    return (
        counts.df.groupBy("column_name")
        .agg(comparisons.alias("steps"))
        .select("column_name", F.inline("steps"))
        .filter(F.col("drift").isNotNull())
    )


def _summarise_value_counts(
    counts_df: DataFrame, df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`value_counts` by column. The numeric check runs once per distinct value."""
    value = F.col("cell_value")
    row_count = F.col("row_count")
    numeric_value = value.try_cast("double")
    numeric_columns = [
        n for n in column_names if isinstance(df.schema[n].dataType, NumericType)
    ]
    fails_numeric_check = ~F.when(
        F.col("column_name").isin(numeric_columns),
        is_finite(numeric_value) & (numeric_value >= 0),
    ).otherwise(is_unsigned_decimal(value))
    all_columns_df = _column_names_df(df.sparkSession, column_names)
    return (
        counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .withColumn("fails", fails_numeric_check)
        .groupBy("column_name")
        .agg(
            F.count(row_count).alias("distinct_count"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("missing_count"),
            sum_or_zero(F.when(F.col("fails"), row_count)).alias("failing_cells"),
            F.count_if("fails").alias("failing_values"),
        )
        .withColumn("non_numeric", F.col("failing_values") > 0)
    )


def _limit_values_per_column(counts_df: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` values of each column.

    Spark applies the limit in each task before the shuffle, so the window stays small.
    """
    id_order = ["first_id"] if "first_id" in counts_df.columns else []
    window = Window.partitionBy("column_name").orderBy(
        *id_order, F.asc_nulls_last("cell_value")
    )
    return counts_df.select(
        "column_name",
        F.row_number().over(window).alias("sample_no"),
        F.col("cell_value").alias("sample_value"),
    ).filter(F.col("sample_no") <= size)


def _column_names_df(spark: SparkSession, column_names: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(column_names))).alias("column_name")
    )


def _percent(numerator: str, denominator: str, name: str) -> Column:
    return F.try_divide(F.col(numerator) * 100, F.col(denominator)).alias(name)
