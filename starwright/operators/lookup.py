"""Lookup joins that choose a strategy based on table size and key skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starwright.functions.cells import column, columns, sum_or_zero
from starwright.session import get_shuffle_partitions
from starwright.sources.tables import SizedTable, materialize

BROADCAST_LIMIT_SETTING = "spark.starwright.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SAMPLE_ROWS_PER_PARTITION = 100
_FREQUENCY_SAMPLE_ROWS = 200_000
# Sample count at which a key is frequent, and the minimum share of rows such keys must cover together.
_MIN_SAMPLE_OCCURRENCES = 4
_MIN_FREQUENT_SHARE = 0.25
# Narrow transformations, which need no shuffle. Any other plan node is treated as expensive.
_NARROW_PLAN_NODES = {"Project", "Filter", "Union", "Generate"}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: SizedTable) -> bool:
    """Return whether the table's measured size is within the broadcast limit."""
    return table.byte_count <= broadcast_limit(table.df.sparkSession)


def lookup(
    df: DataFrame,
    table: SizedTable,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Equi-join ``df`` to ``table``, adding the table's non-key columns.

    ``on`` names the join keys, or maps key columns of ``df`` to those of ``table``. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``match_nulls`` makes the join
    null-safe.

    A table within the broadcast limit is broadcast. A larger one is shuffled, with hot keys salted.
    Hot keys are detected by sampling ``keys_from``, an upstream DataFrame of ``df`` with the same key
    columns, or ``df`` itself by default. In that case, if ``df`` needs a join or a shuffle to compute,
    it is materialized before sampling so that chained lookups do not recompute earlier steps.

    ``unique`` declares that the table's keys are unique, so it partitions evenly. If each partition is
    within the broadcast limit, a shuffled hash join is then used, which avoids sorting the rows.
    An inner join to such a table also broadcasts the entries for frequent keys, if they cover enough of
    the rows, and shuffles only the remaining rows. This applies only when ``df`` is cheap to read twice.
    """
    if isinstance(on, str):
        on = [on]
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    table_keys = [f"_key_{index}" for index in range(len(key_map))]
    lookup_df = table.df.select(
        *(column(name).alias(key) for name, key in zip(key_map.values(), table_keys)),
        *columns(name for name in table.df.columns if name not in key_map.values()),
    )
    conditions = [
        (
            column(name).eqNullSafe(F.col(key))
            if match_nulls
            else column(name) == F.col(key)
        )
        for name, key in zip(key_map, table_keys)
    ]
    if fits_broadcast(table):
        if len(key_map) == 1:
            (name,), (key,) = key_map, table_keys
            if _is_default_string_column(df, name) and _is_default_string_column(
                lookup_df, key
            ):
                conditions = _hashed_string_join_conditions(
                    column(name), F.col(key), match_nulls
                )
        return df.join(F.broadcast(lookup_df), conditions, how).drop(*table_keys)

    # Cast the table's keys to the key types of df so that equal keys hash identically on both sides.
    row_hash = F.xxhash64(*columns(key_map))
    table_hash = F.xxhash64(
        *(
            F.col(key).try_cast(df.schema[name].dataType)
            for name, key in zip(key_map, table_keys)
        )
    )
    if keys_from is None:
        df = keys_from = materialize_unless_scan(df)
    hash_join_limit = broadcast_limit(df.sparkSession) * get_shuffle_partitions(
        df.sparkSession
    )
    join_hint = (
        "shuffle_hash" if unique and table.byte_count <= hash_join_limit else "merge"
    )
    if join_hint == "shuffle_hash" and how == "inner" and _is_shuffle_free(df):
        if (
            frequent_hashes := _sample_frequent_hashes(keys_from, row_hash)
        ) is not None:
            hot_hashes = F.broadcast(frequent_hashes)
            hot_entries = materialize(
                lookup_df.join(
                    hot_hashes, table_hash == F.col("_hot_hash"), "left_semi"
                )
            )
            if fits_broadcast(hot_entries):
                cold_df = df.join(
                    hot_hashes, row_hash == F.col("_hot_hash"), "left_anti"
                )
                hot_df = df.join(
                    hot_hashes, row_hash == F.col("_hot_hash"), "left_semi"
                )
                hot_joined_df = hot_df.join(F.broadcast(hot_entries.df), conditions)
                return hot_joined_df.union(
                    cold_df.join(lookup_df.hint(join_hint), conditions)
                ).drop(*table_keys)
    salt_counts = _compute_salt_counts(keys_from, row_hash)
    if salt_counts:
        df, lookup_df = _add_salts(df, row_hash, lookup_df, table_hash, salt_counts)
        conditions.append(F.col("_salt") == F.col("_table_salt"))
    return df.join(lookup_df.hint(join_hint), conditions, how).drop(
        *table_keys, "_salt", "_table_salt"
    )


def flag_matches(
    df: DataFrame, value: Column, table: SizedTable, table_value: Column, name: str
) -> DataFrame:
    """Add a boolean column that is true where ``value`` equals ``table_value`` in any row of ``table``."""
    distinct_values_df = table.df.select(
        table_value.alias("_value"), F.lit(True).alias(name)
    ).distinct()
    flagged_df = lookup(
        df.withColumn("_value", value),
        table.derive(distinct_values_df),
        "_value",
        "left",
    )
    return flagged_df.withColumn(name, column(name).isNotNull()).drop("_value")


def materialize_unless_scan(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if its plan is scan-only, and a materialized copy otherwise."""
    return (
        df
        if _is_scan_only(df._jdf.queryExecution().optimizedPlan())
        else materialize(df).df
    )


def scanned_bytes(df: DataFrame) -> int:
    """Return the input size in bytes of a deterministic, single-source file scan, or 0 for any other plan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    if (
        leaves.size() == 1
        and plan.deterministic()
        and _is_scan_only(plan)
        and df.inputFiles()
    ):
        return int(str(leaves.head().stats().sizeInBytes()))
    return 0


def with_random_number(df: DataFrame, name: str) -> DataFrame:
    """Add a pseudorandom 64-bit number per row, so that even duplicate rows can be spread across partitions.

    A scan returns rows in a fixed order, so a retried task generates the same numbers.
    """
    return materialize_unless_scan(df).withColumn(
        name, F.xxhash64(F.monotonically_increasing_id())
    )


def _is_default_string_column(df: DataFrame, name: str) -> bool:
    return any(
        field.name == name and field.dataType == StringType() for field in df.schema
    )


def _hashed_string_join_conditions(
    left_key: Column, right_key: Column, match_nulls: bool
) -> list[Column]:
    """Build join conditions that match string keys by hash and then compare the strings themselves.

    Tasks sharing a broadcast look up numeric keys several times faster than strings. The strings are
    compared with ``between``, because an equality predicate would make them part of the join key again.
    """
    keys_equal = left_key.between(right_key, right_key)
    if match_nulls:
        keys_equal |= left_key.isNull() & right_key.isNull()
    return [F.xxhash64(left_key) == F.xxhash64(right_key), keys_equal]


def _is_scan_only(plan) -> bool:
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return not children or (
        plan.nodeName() in _NARROW_PLAN_NODES and all(map(_is_scan_only, children))
    )


def _is_shuffle_free(df: DataFrame) -> bool:
    """Return whether the plan contains only scans, narrow transformations and broadcast joins."""

    def is_narrow(plan) -> bool:
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        if plan.nodeName() == "Join":
            return "broadcast" in plan.hint().rightHint().toString() and is_narrow(
                children[0]
            )
        return not children or (
            plan.nodeName() in _NARROW_PLAN_NODES and all(map(is_narrow, children))
        )

    return is_narrow(df._jdf.queryExecution().optimizedPlan())


def _sample_frequent_hashes(df: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the ``_hot_hash`` of each frequent key in a bounded sample.

    Returns None if those keys cover too few rows or their hashes are too large to broadcast.
    """
    row_count = df.count()
    sample_size = min(row_count, _FREQUENCY_SAMPLE_ROWS)
    if not sample_size:
        return None
    sample_df = df.sample(sample_size / row_count, seed=0).select(
        key_hash.alias("_hot_hash")
    )
    counts_df = (
        sample_df.groupBy("_hot_hash")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLE_OCCURRENCES)
    )
    frequent_keys = materialize(counts_df, sightings=sum_or_zero("count"))
    if (
        fits_broadcast(frequent_keys)
        and frequent_keys.metrics["sightings"] >= _MIN_FREQUENT_SHARE * sample_size
    ):
        return frequent_keys.df.select("_hot_hash")
    return None


def _compute_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to its number of salts.

    A key is hot if it exceeds half of one partition's share of a sample. There can be at most about
    two such keys per partition, which bounds the data collected to the driver.
    """
    num_slices = 2 * get_shuffle_partitions(df.sparkSession)
    row_count = df.count()
    sample_size = min(row_count, _SAMPLE_ROWS_PER_PARTITION * num_slices)
    if not sample_size:
        return {}
    rows_per_slice = max(sample_size / num_slices, 1)
    sample_df = df.select(key_hash.alias("key_hash")).sample(
        sample_size / row_count, seed=0
    )
    hot_keys = (
        sample_df.groupBy("key_hash")
        .count()
        .filter(F.col("count") > rows_per_slice)
        .collect()
    )
    return {
        row["key_hash"]: math.ceil(row["count"] / rows_per_slice) for row in hot_keys
    }


def _add_salts(
    df: DataFrame,
    row_hash: Column,
    lookup_df: DataFrame,
    table_hash: Column,
    salt_counts: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row of ``df`` and replicate the matching lookup rows for every salt."""
    hot_keys_df = F.broadcast(_build_hot_key_table(df.sparkSession, salt_counts))
    salt_count = F.coalesce("_salt_count", F.lit(1))
    # Hashing the partition id spreads even identical rows. Unlike a random number or a row position,
    # it is stable across task retries, so no row is duplicated or dropped by the join.
    salt_hash = F.xxhash64(*columns(df.columns), F.spark_partition_id())
    salted_df = df.join(hot_keys_df, row_hash == F.col("_hot_hash"), "left").select(
        *columns(df.columns), F.pmod(salt_hash, salt_count).cast("int").alias("_salt")
    )
    salted_lookup_df = lookup_df.join(
        hot_keys_df, table_hash == F.col("_hot_hash"), "left"
    ).select(
        *columns(lookup_df.columns),
        F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_table_salt"),
    )
    return salted_df, salted_lookup_df


def _build_hot_key_table(spark: SparkSession, salt_counts: dict[int, int]) -> DataFrame:
    values = ", ".join(
        f"({key_hash}L, {count})" for key_hash, count in salt_counts.items()
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS hot_keys(_hot_hash, _salt_count)"
    )
