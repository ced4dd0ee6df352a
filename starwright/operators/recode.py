"""Translate column names and cell values using lookup dictionaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, count_true, get_string_columns
from starwright.operators.lookup import materialize_unless_scan, fits_broadcast, lookup
from starwright.sources.tables import SizedTable, materialize, measure


def as_dictionary(
    df: DataFrame, term_column: str = "term", label_column: str = "term_label"
) -> SizedTable:
    """Convert a table to a lookup dictionary with the columns ``term`` and ``term_label``.

    Terms are deduplicated, keeping the minimum label, so the translation join never fans out.
    """
    pairs = df.select(
        column(term_column).alias("term"), column(label_column).alias("term_label")
    )
    deduplicated = (
        pairs.dropna().groupBy("term").agg(F.min("term_label").alias("term_label"))
    )
    return measure(pairs).derive(deduplicated)


def merge_dictionaries(dictionaries: Mapping[str, DataFrame]) -> SizedTable:
    """Merge named dictionaries. The first to define a term takes precedence and is recorded in ``source``."""
    ranked_dfs = [
        entries.select(
            "term", F.struct(F.lit(rank), "term_label", F.lit(name).alias("source"))
        )
        for rank, (name, entries) in enumerate(dictionaries.items())
    ]
    unioned = ranked_dfs[0]
    for ranked_df in ranked_dfs[1:]:
        unioned = unioned.union(ranked_df)
    deduplicated = (
        unioned.toDF("term", "entry").groupBy("term").agg(F.min("entry").alias("entry"))
    )
    return materialize(deduplicated.select("term", "entry.term_label", "entry.source"))


def translate_values(
    df: DataFrame,
    dictionary: SizedTable,
    column_names: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Replace values that exactly match a term with its label, leaving other values unchanged.

    Replacements are not chained. Applies to ``column_names``, or to all string columns by default.
    ``count_as`` adds a column with the number of values replaced in each row. Each column costs one
    hash lookup, and all lookups reuse the same broadcast.
    """
    column_names = get_string_columns(df) if column_names is None else column_names
    label_columns = {name: f"_label_{index}" for index, name in enumerate(column_names)}
    joined = source = df if fits_broadcast(dictionary) else materialize_unless_scan(df)
    for name, label in label_columns.items():
        entries = dictionary.derive(
            dictionary.df.selectExpr("term", f"term_label AS {label}")
        )
        joined = lookup(joined, entries, {name: "term"}, "left", keys_from=source)
    updates = {
        name: F.coalesce(label, column(name)) for name, label in label_columns.items()
    }
    if count_as:
        updates[count_as] = count_true(
            F.isnotnull(label) for label in label_columns.values()
        )
    return joined.withColumns(updates).drop(*label_columns.values())


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact match. Renames are not chained, and unmatched entries are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def translate_table(
    df: DataFrame, headers: Mapping[str, str], dictionary: SizedTable
) -> DataFrame:
    """Translate all string values and the column names. The result may have duplicate column names."""
    return rename_columns(translate_values(df, dictionary), headers)
