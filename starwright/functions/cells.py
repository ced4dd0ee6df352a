"""Helpers for referencing columns and checking for missing, blank and valid values."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

_FLOAT_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`column` to each name."""
    return [column(name) for name in names]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true for null, or for NaN in a floating-point column. Empty strings are not missing."""
    col = column(name)
    if isinstance(df.schema[name].dataType, _FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def any_present(df: DataFrame, names: Iterable[str]) -> Column:
    """Return true if at least one of the given columns has a non-missing value."""
    return reduce(operator.or_, (~is_missing(df, name) for name in names), F.lit(False))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values group together and are excluded from sums."""
    return df.withColumns(
        {n: F.when(~F.isnan(column(n)), column(n)) for n in _get_float_columns(df)}
    )


def normalize_floats(df: DataFrame) -> DataFrame:
    """Replace NaN with null and -0.0 with 0.0, for steps that compare values as bytes or strings."""
    zero = F.lit(0).cast("float")
    return nan_to_null(df).withColumns(
        {name: column(name) + zero for name in _get_float_columns(df)}
    )


def is_finite(number: Column) -> Column:
    """Return true if the number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def is_positive(number: Column) -> Column:
    """Return true if the number is finite and greater than zero, or null for null input."""
    return is_finite(number) & (number > 0)


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def fold_name(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def isin_integers(name: str, values: Iterable[int]) -> Column:
    """Build ``isin`` for a long integer list, sent to Spark as one SQL string rather than value by value."""
    values_sql = ", ".join(map(str, values))
    return F.expr(f"{quoted(name)} IN ({values_sql})") if values_sql else F.lit(False)


def fingerprint(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns. Spark's hashes skip nulls, so null flags are hashed too."""
    cols = columns(names)
    return F.xxhash64(*cols, *(col.isNull() for col in cols))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return reduce(
        operator.add,
        (F.when(condition, 1).otherwise(0) for condition in conditions),
        F.lit(0),
    )


def sum_or_zero(number: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or zero if there are none."""
    return F.coalesce(F.sum(number), F.lit(0))


def _get_float_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, _FLOAT_TYPES)
    ]
