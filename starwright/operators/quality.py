"""Table-level and row-level data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class QualityCheckError(RuntimeError):
    """Raised when a data quality check fails, such as when a required table is empty."""


def check_has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with ``table_name``, ``record_count`` and ``passed`` (true if non-empty)."""
    count_dfs = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("record_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs).withColumn(
        "passed", F.col("record_count") > 0
    )


def report_row_checks(
    tables: Mapping[str, DataFrame], *, strict: bool = False
) -> dict[str, int]:
    """Run :func:`check_has_rows`, log each result and return the row counts by table name.

    An empty table is logged as an error, and raises :class:`QualityCheckError` if ``strict``.
    """
    row_counts = {
        check.table_name: check.record_count
        for check in check_has_rows(tables).collect()
    }
    for name, count in row_counts.items():
        if count:
            log.info("%s has %d rows", name, count)
        else:
            log.error("%s has no rows", name)
    empty_tables = [name for name, count in row_counts.items() if not count]
    if strict and empty_tables:
        raise QualityCheckError(f"no rows in: {', '.join(empty_tables)}")
    return row_counts


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of the rules that a row fails. A null result counts as a failure."""
    # Unlike array_compact, array_remove supports whole-stage codegen.
    return F.array_remove(
        F.array(
            *(
                F.when(condition, "").otherwise(name)
                for name, condition in rules.items()
            )
        ),
        "",
    )
