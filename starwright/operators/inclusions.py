"""Discovery of inclusion dependencies between columns, within and across tables.

Testing every column pair would need one join per pair. Instead, a single pass builds an inverted index
from each distinct value to the columns that contain it. Values with the same column set are aggregated
together, and only those sets are expanded into pairs. All counts are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from starwright.functions.cells import column

# Supported join key types. Columns are only compared within the same type family.
_KEY_TYPES = (StringType, IntegralType, DateType)


class _CandidateColumn(NamedTuple):
    table: str
    name: str
    kind: int


def discover_inclusions(
    tables: Mapping[str, DataFrame], max_unmatched_pct: int = 0
) -> DataFrame:
    """Find column pairs where at most ``max_unmatched_pct`` percent of one's rows have no match in the other.

    Each result has ``dependent_table``, ``dependent_column``, ``referenced_table`` and ``referenced_column``;
    the dependent column's ``distinct_values``, ``unmatched_values`` and ``unmatched_rows`` counts;
    the ``referenced_values`` count; and ``referenced_is_unique``. A column that covers most values of a
    unique column is a likely foreign key.

    String, integer and date columns are each compared within their own type family. Strings must match
    exactly. Nulls are excluded from matching and from all counts, so an all-null column is in no pair.
    """
    if not tables or not 0 <= max_unmatched_pct < 100:
        raise ValueError("give at least one table, and a percentage from 0 to 99")
    candidates = [
        _CandidateColumn(table_name, field.name, type_index)
        for table_name, df in tables.items()
        for field in df.schema
        for type_index, key_type in enumerate(_KEY_TYPES)
        if isinstance(field.dataType, key_type)
    ]
    unpivoted_df = reduce(
        DataFrame.union,
        (
            _unpivot_candidates(table_name, df, candidates)
            for table_name, df in tables.items()
        ),
    )
    is_self_pair = F.col("dependent") == F.col("referenced")

    def get_column_total(side: str, metric: str) -> Column:
        return F.max(F.when(is_self_pair, F.col(metric))).over(Window.partitionBy(side))

    sides = ("dependent", "referenced")
    metrics = ("values", "rows")
    pairs_df = _count_overlaps(unpivoted_df).withColumns(
        {f"{s}_{m}": get_column_total(s, m) for s in sides for m in metrics}
    )
    unmatched_rows = F.col("dependent_rows") - F.col("rows")
    return pairs_df.filter(
        ~is_self_pair
        & (100 * unmatched_rows <= max_unmatched_pct * F.col("dependent_rows"))
    ).select(
        *(
            name_col
            for side in sides
            for name_col in _candidate_name_columns(side, candidates)
        ),
        F.col("dependent_values").alias("distinct_values"),
        (F.col("dependent_values") - F.col("values")).alias("unmatched_values"),
        unmatched_rows.alias("unmatched_rows"),
        "referenced_values",
        (F.col("referenced_values") == F.col("referenced_rows")).alias(
            "referenced_is_unique"
        ),
    )


def _unpivot_candidates(
    table_name: str, df: DataFrame, candidates: Sequence[_CandidateColumn]
) -> DataFrame:
    value_structs = [
        F.struct(
            F.lit(index),
            F.lit(candidate.kind),
            column(candidate.name).cast("string").alias("value"),
        )
        for index, candidate in enumerate(candidates)
        if candidate.table == table_name
    ]
    value_array = F.array(*value_structs).cast(
        "array<struct<dependent: int, kind: int, value: string>>"
    )
    return df.select(F.inline(value_array)).filter(F.isnotnull("value"))


def _count_overlaps(unpivoted_df: DataFrame) -> DataFrame:
    """Count the shared distinct ``values`` and matching dependent ``rows`` per column pair, including self-pairs."""
    value_counts_df = unpivoted_df.groupBy("dependent", "kind", "value").count()
    # The list stays small: a value has at most one entry per column, however many rows contain it.
    column_counts = F.sort_array(F.collect_list(F.struct("dependent", "count")))
    inverted_index_df = value_counts_df.groupBy("kind", "value").agg(
        column_counts.alias("holders")
    )
    column_sets_df = (
        inverted_index_df.select(
            F.col("holders.dependent").alias("columns"), F.inline("holders")
        )
        .groupBy("columns", "dependent")
        .agg(F.count("*").alias("values"), F.sum("count").alias("rows"))
    )
    by_pair = column_sets_df.withColumn("referenced", F.explode("columns")).groupBy(
        "dependent", "referenced"
    )
    return by_pair.agg(F.sum("values").alias("values"), F.sum("rows").alias("rows"))


def _candidate_name_columns(
    side: str, candidates: Sequence[_CandidateColumn]
) -> list[Column]:
    names_by_suffix = {
        "table": [c.table for c in candidates],
        "column": [c.name for c in candidates],
    }
    return [
        F.get(F.lit(names).cast("array<string>"), side).alias(f"{side}_{suffix}")
        for suffix, names in names_by_suffix.items()
    ]
