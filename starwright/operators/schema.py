"""Apply a declared schema to a DataFrame and append literal rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from starwright.functions.cells import column, count_true
from starwright.functions.numbers import parse_integer, parse_number


def apply_schema(
    df: DataFrame,
    schema: StructType,
    *,
    by_position: bool = False,
    bad_cells: str | None = None,
) -> DataFrame:
    """Cast the columns declared in ``schema``; values that cannot be cast become null.

    When matching by name, missing columns are filled with nulls and undeclared columns pass through.
    When matching by position, the column counts must be equal. ``bad_cells`` adds a column with the
    number of failed casts in each row.
    """
    if by_position:
        if len(df.columns) != len(schema):
            raise ValueError(
                f"the table has {len(df.columns)} columns, the schema {len(schema)}"
            )
        df = df.toDF(*schema.names)
    typed_columns = {field.name: _cast_column(df, field) for field in schema}
    if bad_cells:
        typed_columns[bad_cells] = count_true(
            column(name).isNotNull() & typed_columns[name].isNull()
            for name in schema.names
            if name in df.columns and df.schema[name].dataType != schema[name].dataType
        )
    return df.withColumns(typed_columns)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with the given schema from JSON-serializable rows; omitted fields are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = F.from_json(
        F.lit(json.dumps(list(rows))), ArrayType(schema), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def append_rows(df: DataFrame, rows: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Append literal rows, such as placeholder dimension members, without changing the column types."""
    return df.union(create_literal_df(df.sparkSession, rows, df.schema))


def _cast_column(df: DataFrame, field: StructField) -> Column:
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType)
    value = column(field.name)
    target_type = field.dataType.simpleString()
    if isinstance(df.schema[field.name].dataType, StringType):
        if isinstance(field.dataType, IntegralType):
            return parse_integer(value, target_type)
        if isinstance(field.dataType, FractionalType):
            return parse_number(value, target_type)
    return value.try_cast(target_type)
