"""Parse numbers from string columns.

Spark's casts are too permissive (they accept '1d', 'Infinity' and tabs), so each parser validates
against a regex first. The patterns use possessive quantifiers and run in linear time on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_LOCALE_DECIMAL_PATTERN = r"\A *+-?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++) *+\z"
_UNSIGNED_DECIMAL_PATTERN = r"\A(?:\p{Nd}++\.?\p{Nd}*+|\.\p{Nd}++)\z"


def is_number(text: Column) -> Column:
    """Return true for ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def is_unsigned_decimal(text: Column) -> Column:
    """Return true if the string consists only of Unicode digits and at most one decimal point."""
    return text.rlike(_UNSIGNED_DECIMAL_PATTERN)


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a floating-point number, returning null if the string is invalid."""
    return F.when(is_number(text), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, returning null if the string is invalid or overflows ``data_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_figure(text: Column) -> Column:
    """Parse a number whose only comma or point is its decimal separator ('-2,19'); null if invalid."""
    return F.when(
        text.rlike(_LOCALE_DECIMAL_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )


def infer_column_type(text: Column) -> Column:
    """Aggregate function: infer the type name for a string column whose missing values are null.

    Returns ``bigint`` for integers with no nulls, ``double`` for other numeric or all-null
    columns, and ``string`` otherwise.
    """
    return (
        F.when(F.bool_and(parse_integer(text).isNotNull()), "bigint")
        .when(F.bool_and(text.isNull() | is_number(text)), "double")
        .otherwise("string")
    )


def percent_half_up(part: Column, total: Column) -> Column:
    """Round ``100 * part / total`` half up to two decimals, using integer arithmetic so ties are exact."""
    return F.call_function("div", part * 20_000 + total, total * 2) / 100
