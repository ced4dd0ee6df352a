"""Repair broken keys in a star schema using only its own tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from starwright.functions.cells import column, columns, count_true, nan_to_null
from starwright.operators.cleaning import SOURCE_ROWS_COLUMN, first_per_key
from starwright.operators.lookup import lookup
from starwright.operators.numbering import with_dense_key
from starwright.operators.star import Dimension, Star, replacing_star
from starwright.session import run_concurrently
from starwright.sources.files import join_path
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import SizedTable, materialize, write_table

QUARANTINE_FOLDER = "set_aside"


def old_key_name(key: str) -> str:
    """Return the name of the column that holds a repaired table's original key."""
    return f"old_{key}"


def repair_star(star: Star, root: str) -> Star:
    """Write a copy of the star under ``root`` with dense keys and referential integrity restored.

    Exact duplicate rows are removed, treating missing values as equal. A dimension row is valid if
    its key is non-null and unique; valid rows that share a natural key are merged into the one with
    the lowest key. A fact is kept if all its foreign keys reference valid rows. Members and facts are
    renumbered from 0 in original key order, and facts retain their original key as ``old_<key>``.
    Invalid dimension rows and facts are quarantined unchanged in tables of the same names under
    ``root/set_aside``.
    """
    model, spark = star.model, star.facts.sparkSession
    with replacing_star(spark, model, root), scratch_scope():
        facts, *repaired = run_concurrently(
            spark,
            lambda: materialize(nan_to_null(star.facts).distinct()),
            *(
                partial(_repair_dimension, star, dimension, root)
                for dimension in model.dimensions
            ),
        )
        joined_df = facts.df
        for dimension, (_, new_keys) in zip(model.dimensions, repaired):
            joined_df = lookup(
                joined_df, new_keys, dimension.key, "left", keys_from=facts.df
            )
        resolved = materialize(joined_df)
        new_keys = {
            dimension.key: column(_new_key_name(dimension))
            for dimension in model.dimensions
        }
        is_valid = count_true(key.isNull() for key in new_keys.values()) == 0
        invalid_df = resolved.df.filter(~is_valid).select(*columns(facts.df.columns))
        write_table(invalid_df, join_path(root, QUARANTINE_FOLDER), model.fact_table)

        valid_df = (
            resolved.df.filter(is_valid)
            .withColumns(new_keys)
            .select(*columns(facts.df.columns))
        )
        valid_df = valid_df.withColumnRenamed(
            model.fact_key, old_key_name(model.fact_key)
        )
        # The row hash breaks ties between facts that share a key, spreading them across tasks to avoid skew.
        order_by = [
            old_key_name(model.fact_key),
            F.xxhash64(*columns(valid_df.columns)),
        ]
        keyed_df = with_dense_key(resolved.derive(valid_df), model.fact_key, order_by)
        written = write_table(keyed_df, root, model.fact_table)
    return Star(
        model,
        written.df,
        {d.table: members for d, (members, _) in zip(model.dimensions, repaired)},
    )


def _new_key_name(dimension: Dimension) -> str:
    return f"_new_{dimension.key}"


def _repair_dimension(
    star: Star, dimension: Dimension, root: str
) -> tuple[SizedTable, SizedTable]:
    """Write the deduplicated members and return them with a mapping from valid old keys to new keys."""
    key = dimension.key
    natural_key = dimension.natural_key
    new_key = _new_key_name(dimension)
    rows = materialize(nan_to_null(star.dimensions[dimension.table].df).distinct())
    key_counts = rows.df.groupBy(column(key)).count()
    bad_keys = materialize(
        key_counts.filter((F.col("count") > 1) | column(key).isNull()).select(
            column(key)
        )
    )
    invalid_df = lookup(rows.df, bad_keys, key, "left_semi", match_nulls=True)
    valid_df = lookup(rows.df, bad_keys, key, "left_anti", match_nulls=True)
    write_table(invalid_df, join_path(root, QUARANTINE_FOLDER), dimension.table)

    deduplicated = materialize(
        first_per_key(valid_df, [natural_key], [key]).drop(SOURCE_ROWS_COLUMN)
    )
    keyed_df = (
        with_dense_key(deduplicated, new_key, [key])
        .withColumn(key, column(new_key))
        .drop(new_key)
    )
    members = write_table(keyed_df, root, dimension.table)
    key_lookup = members.derive(
        members.df.select(column(natural_key), column(key).alias(new_key))
    )
    new_keys = lookup(
        valid_df.select(*columns([key, natural_key])),
        key_lookup,
        natural_key,
        match_nulls=True,
    )
    return members, materialize(new_keys.drop(natural_key))
