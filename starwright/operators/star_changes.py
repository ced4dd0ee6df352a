"""Diffs between two builds of a star schema, and checks that block publishing a bad build.

A full build reassigns all surrogate keys, so they cannot be used to match rows. Two stars are compared
by row content instead, as multisets: a fact is identified by its dimensions' natural keys and its own values.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import columns, nan_to_null, sum_or_zero
from starwright.operators.integrity import check_integrity
from starwright.operators.star import Star

# A check takes the current star (if any) and its successor, and returns a list of failure messages.
PublishCheck = Callable[[Star | None, Star], list[str]]

CHANGE_TYPES = ("kept", "removed", "added")

_MAX_REPORTED_GROUPS = 5


def diff_rows(
    old: DataFrame, new: DataFrame, ignore: Collection[str] = ()
) -> DataFrame:
    """Return each distinct row of either table with its ``kept``, ``removed`` and ``added`` counts.

    Rows are compared on the columns common to both tables, excluding those in ``ignore``. Null and NaN are
    treated as equal. Counts are partially aggregated in each task, so heavily duplicated rows cause no skew.
    """
    common_columns = [
        name for name in new.columns if name in old.columns and name not in ignore
    ]
    if conflicting_columns := [
        name for name in common_columns if name.lower() in CHANGE_TYPES
    ]:
        raise ValueError(
            f"rename or ignore the columns {', '.join(conflicting_columns)}"
        )
    old_tagged_df, new_tagged_df = (
        nan_to_null(df).select(*columns(common_columns), F.lit(is_new).alias("_is_new"))
        for df, is_new in ((old, False), (new, True))
    )
    old_count = F.count_if(~F.col("_is_new"))
    new_count = F.count_if("_is_new")
    kept_count = F.least(old_count, new_count)
    counts = (
        count.alias(name)
        for count, name in zip(
            (kept_count, old_count - kept_count, new_count - kept_count), CHANGE_TYPES
        )
    )
    return (
        old_tagged_df.union(new_tagged_df)
        .groupBy(*columns(common_columns))
        .agg(*counts)
    )


def diff_facts(old: Star, new: Star, ignore: Collection[str] = ()) -> DataFrame:
    """Apply :func:`diff_rows` to the denormalized facts, with natural keys in place of surrogate keys.

    As in a report, a fact with an unresolved foreign key is excluded, and one that matches a duplicated
    dimension key is counted once per match.
    """
    return diff_rows(_denormalize_facts(old), _denormalize_facts(new), ignore)


def compare_stars(old: Star, new: Star, ignore: Collection[str] = ()) -> DataFrame:
    """Return one row per table with ``table_name`` and its ``kept``, ``removed`` and ``added`` row counts.

    A dimension member whose attributes changed counts as removed and added, but its facts count as kept.
    """
    diffs = {new.model.fact_table: diff_facts(old, new, ignore)}
    for dimension in new.model.dimensions:
        old_df, new_df = (star.dimensions[dimension.table].df for star in (old, new))
        diffs[dimension.table] = diff_rows(old_df, new_df, {dimension.key, *ignore})
    totals = (
        sum_changes(diff_df).withColumn("table_name", F.lit(name))
        for name, diff_df in diffs.items()
    )
    return reduce(DataFrame.union, totals).select("table_name", *CHANGE_TYPES)


def sum_changes(diff_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts from :func:`diff_rows`, overall or by the ``group_by`` columns."""
    return diff_df.groupBy(*columns(group_by)).agg(
        *(sum_or_zero(name).alias(name) for name in CHANGE_TYPES)
    )


@dataclass(frozen=True)
class MaxFactLossCheck:
    """Publish check that fails if any ``per`` group loses more than ``percent`` of its current facts.

    Unlike a row count comparison, this detects a missing delivery that is offset by a new one. A fact
    with a corrected value also counts as lost. Only the groups with the largest losses are reported.
    """

    percent: float
    per: Sequence[str] = ()
    ignore: Collection[str] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("the percentage must lie between 0 and 100")

    def __call__(self, current: Star | None, successor: Star) -> list[str]:
        if current is None:
            return []
        totals_df = sum_changes(diff_facts(current, successor, self.ignore), self.per)
        violations_df = totals_df.filter(
            100 * F.col("removed") > self.percent * (F.col("kept") + F.col("removed"))
        )
        top_violations = (
            violations_df.orderBy(F.desc("removed"), *columns(self.per))
            .limit(_MAX_REPORTED_GROUPS)
            .collect()
        )
        return [
            f"{group.removed} of {group.kept + group.removed} facts would be lost"
            + "".join(f" for {name} {group[name]!r}" for name in self.per)
            for group in top_violations
        ]


def has_sound_keys(current: Star | None, successor: Star) -> list[str]:
    """Publish check that reports every :func:`check_integrity` failure in the successor."""
    failed_checks = check_integrity(successor).filter(~F.col("passed")).collect()
    return sorted(
        f"{check.table_name} has {check.faults} {check.check_name}"
        for check in failed_checks
    )


def _denormalize_facts(star: Star) -> DataFrame:
    natural_keys = {
        dimension.key: dimension.natural_key for dimension in star.model.dimensions
    }
    output_columns = (
        natural_keys.get(name, name)
        for name in star.facts.columns
        if name != star.model.fact_key
    )
    return star.joined().select(*columns(output_columns))
