"""Detect and repair values that violate an approximate functional dependency.

Rows are grouped by the determinant, and a group's expected value for a dependent column is its
*mode*. Ties resolve to the lowest value, with missing values last. Null and NaN are treated as equal,
as in :func:`starwright.operators.dependencies.discover_dependencies`, so a column's number of
exceptions equals the number of violating rows reported by that function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns, count_true, nan_to_null
from starwright.operators.lookup import materialize_unless_scan, lookup
from starwright.sources.tables import SizedTable, materialize


@dataclass(frozen=True)
class Consensus:
    """A table, together with the modes of the groups that have conflicting values in any dependent column."""

    rows: DataFrame
    determinant: Sequence[str]
    dependents: Sequence[str]
    disputed: SizedTable

    @classmethod
    def of(
        cls, df: DataFrame, determinant: Sequence[str], dependents: Sequence[str]
    ) -> Consensus:
        """Compute the modes of all dependents in one pass. Counts are aggregated map-side before any shuffle."""
        if not determinant or not dependents or set(determinant) & set(dependents):
            raise ValueError("give a determinant and dependents that share no column")
        normalized_df = nan_to_null(materialize_unless_scan(df))
        indices = range(len(dependents))

        def when_dependent(index: int, value: Column) -> Column:
            return F.when(F.col("_place") == index, value)

        exploded_df = normalized_df.withColumn(
            "_place", F.explode(F.lit(list(indices)))
        )
        value_cols = [
            when_dependent(index, column(name)).alias(name)
            for index, name in enumerate(dependents)
        ]
        counts_df = exploded_df.groupBy(
            *columns(determinant), "_place", *value_cols
        ).agg(F.count("*").alias("_votes"))
        mode_aggs = []
        for index, col in enumerate(columns(dependents)):
            sort_key = F.struct(-F.col("_votes"), col.isNull(), col.alias("value"))
            mode_aggs += [
                F.min(when_dependent(index, sort_key))["value"].alias(
                    _mode_column_name(index)
                ),
                F.max(when_dependent(index, F.col("_votes"))).alias(
                    _support_column_name(index)
                ),
            ]
        group_size = F.sum(when_dependent(0, F.col("_votes"))).alias("_group_rows")
        modes_df = counts_df.groupBy(*columns(determinant)).agg(group_size, *mode_aggs)
        conflict_count = count_true(
            F.col(_support_column_name(index)) < F.col("_group_rows")
            for index in indices
        )
        return cls(
            normalized_df,
            determinant,
            dependents,
            materialize(modes_df.filter(conflict_count > 0)),
        )

    def exceptions(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per value that differs from its group's mode.

        The output has the ``keep`` and determinant columns, ``column_name``, ``cell_value`` and
        ``usual_value`` (the mode) as strings, ``usual_rows`` (the mode's frequency) and ``group_rows``.
        """
        violation_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                column(name).cast("string").alias("cell_value"),
                F.col(_mode_column_name(index)).cast("string").alias("usual_value"),
                F.col(_support_column_name(index)).alias("usual_rows"),
                F.col("_group_rows").alias("group_rows"),
                self._differs(index).alias("_differs"),
            )
            for index, name in enumerate(self.dependents)
        ]
        joined_df = lookup(self.rows, self.disputed, self.determinant, match_nulls=True)
        id_cols = columns(dict.fromkeys([*keep, *self.determinant]))
        return (
            joined_df.select(*id_cols, F.inline(F.array(*violation_structs)))
            .filter("_differs")
            .drop("_differs")
        )

    def mended(self, over_pct: int = 50, changes: str | None = None) -> DataFrame:
        """Return all rows, replacing exceptions with the mode where over ``over_pct`` percent of the group has it.

        Missing values are replaced like any other, but a value is never replaced with null. Rows with a
        missing determinant value may describe different entities, so they are not repaired. NaN becomes
        null. ``changes`` names an optional output column with the number of values replaced in each row.
        """
        has_complete_key = (
            count_true(col.isNull() for col in columns(self.determinant)) == 0
        )
        updates, repair_flags = {}, []
        for index, name in enumerate(self.dependents):
            exceeds_threshold = 100 * F.col(
                _support_column_name(index)
            ) > over_pct * F.col("_group_rows")
            repair_flags.append(
                has_complete_key
                & exceeds_threshold
                & F.isnotnull(_mode_column_name(index))
                & self._differs(index)
            )
            updates[name] = F.when(
                repair_flags[-1], F.col(_mode_column_name(index))
            ).otherwise(column(name))
        if changes:
            updates[changes] = count_true(repair_flags)
        joined_df = lookup(
            self.rows, self.disputed, self.determinant, "left", match_nulls=True
        )
        return joined_df.withColumns(updates).select(
            *columns(dict.fromkeys([*self.rows.columns, *updates]))
        )

    def _differs(self, index: int) -> Column:
        return ~column(self.dependents[index]).eqNullSafe(
            F.col(_mode_column_name(index))
        )


def _mode_column_name(index: int) -> str:
    return f"_usual_{index}"


def _support_column_name(index: int) -> str:
    return f"_support_{index}"
