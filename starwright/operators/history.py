"""Type 2 slowly changing dimensions (SCD2) and as-of joins against them.

History is tracked at daily grain, so a key's window partition holds at most one or two rows per
calendar day, regardless of how many input rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns, nan_to_null
from starwright.operators.cleaning import first_per_key

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def build_daily_versions(
    changes_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    time_column: str,
    tiebreak_column: str,
) -> DataFrame:
    """Return one row per non-null key and date range over which its attributes were unchanged.

    Each day uses its latest change, ordered by ``time_column`` and then ``tiebreak_column``. A version
    is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version)
    and keeps the ``tiebreak_column`` value of the change that started it.
    """
    dated_df = (
        nan_to_null(
            changes_df.select(
                *columns([key, time_column, tiebreak_column, *attributes])
            )
        )
        .filter(column(key).isNotNull())
        .withColumn(VALID_FROM, column(time_column).cast("date"))
    )
    key_window = Window.partitionBy(column(key)).orderBy(VALID_FROM)
    state = F.struct(*columns(attributes))
    return (
        first_per_key(
            dated_df, [key, VALID_FROM], [time_column, tiebreak_column], last=True
        )
        .withColumn("_unchanged", state.eqNullSafe(F.lag(state).over(key_window)))
        .filter(~F.col("_unchanged"))
        .withColumn(VALID_TO, F.lead(VALID_FROM).over(key_window))
        .select(*columns([key, VALID_FROM, VALID_TO, tiebreak_column, *attributes]))
    )


def join_version_as_of(
    daily_df: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Add the columns of the version valid on each row's date, or nulls before the key's first version.

    ``daily_df`` must have one row per key and day, so aggregate facts to that grain first. The tables
    are unioned and forward-filled in date order, which avoids comparing each day with every version of its key.
    """
    version_columns = [name for name in versions.columns if name != key]
    version_starts_df = versions.select(
        column(key),
        F.col(VALID_FROM).alias(date_column),
        F.struct(*columns(version_columns)).alias("_version"),
    )
    as_of_window = Window.partitionBy(column(key)).orderBy(column(date_column))
    return (
        daily_df.unionByName(version_starts_df, allowMissingColumns=True)
        .withColumn("_held", F.last("_version", ignorenulls=True).over(as_of_window))
        .filter(F.col("_version").isNull())
        .select(
            *columns(daily_df.columns),
            *(F.col("_held")[name].alias(name) for name in version_columns),
        )
    )
