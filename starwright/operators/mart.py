"""A data mart: a copy of a star schema, bucketed so the fact table joins one large dimension without a shuffle.

Both tables are hash-bucketed by the join key and a salt. Most keys have salt 0. A key with enough fact
rows to skew a bucket is a *hot key*: its fact rows are spread over salts starting at 1, and its
dimension rows are replicated for each of those salts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.functions.cells import column, columns
from starwright.operators.lookup import lookup, with_random_number
from starwright.operators.star import Dimension, IncompleteStarError, Star
from starwright.session import run_concurrently
from starwright.sources.buckets import BucketSpec
from starwright.sources.files import join_path
from starwright.sources.manifests import commit, generate_unique_name, read_manifest
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import (
    SizedTable,
    materialize,
    read_table,
    table_path,
    write_table,
)

SALT_COLUMN = "_mart_salt"

# Each salt covers at most 1/N of an average bucket, so a few colliding in one bucket cause little skew.
_SALTS_PER_BUCKET = 8
_CELL_BYTES = 16


@dataclass(frozen=True)
class MartSection:
    """The fact and dimension rows for either the regular keys or the hot keys.

    Joining or grouping by ``on``, with or without additional columns, needs no shuffle. Grouping by
    ``per_key`` gives one group per key; for regular keys, this needs no shuffle either.
    """

    facts: DataFrame
    members: DataFrame
    on: list[str]
    per_key: list[str]


@dataclass(frozen=True)
class Mart:
    """A fact table and a dimension co-bucketed on ``key``, plus the star schema's other dimensions."""

    key: str
    salted_facts: DataFrame
    salted_members: DataFrame
    dimensions: Mapping[str, SizedTable]

    @property
    def facts(self) -> DataFrame:
        """The original fact rows, without the salt column."""
        return self.salted_facts.drop(SALT_COLUMN)

    @property
    def members(self) -> DataFrame:
        """The original rows of the bucketed dimension, without replicas or the salt column."""
        return self.salted_members.filter(F.col(SALT_COLUMN) <= 1).drop(SALT_COLUMN)

    def paired(self) -> DataFrame:
        """Inner-join the fact table to the bucketed dimension."""
        return self.salted_facts.join(
            self.salted_members.hint("merge"), [SALT_COLUMN, self.key]
        ).drop(SALT_COLUMN)

    def by_member(self, report_fn: Callable[[MartSection], DataFrame]) -> DataFrame:
        """Apply ``report_fn`` to the regular-key and hot-key sections and union the results.

        Regular keys are fully aggregated in the task that reads their bucket. Only the partial
        aggregates of hot keys are shuffled.
        """
        on = [SALT_COLUMN, self.key]
        is_regular = F.col(SALT_COLUMN) == 0
        regular_section, hot_section = (
            MartSection(
                self.salted_facts.filter(condition),
                self.salted_members.filter(condition),
                on,
                per_key,
            )
            for condition, per_key in ((is_regular, on), (~is_regular, [self.key]))
        )
        return report_fn(regular_section).unionByName(report_fn(hot_section))


def write_mart(star: Star, dimension: Dimension, root: str) -> Mart:
    """Write a copy of the star schema bucketed by the dimension's key. The source is not modified.

    All rows are kept regardless of their keys, and null can be a hot key. The copy atomically replaces
    any existing mart under ``root``, so readers never see a partial write.
    """
    spark = star.facts.sparkSession
    key = dimension.key
    base = read_manifest(spark, root)
    folder_name = generate_unique_name("mart")
    if base.number and "buckets" not in base.contents:
        raise FileExistsError(f"{root} holds something other than a reporting copy")
    folder = join_path(root, folder_name)
    other_tables = [d.table for d in star.model.dimensions if d != dimension]
    with scratch_scope():
        facts = with_random_number(star.facts, "_draw")
        members = star.dimensions[dimension.table].df
        row_count = facts.count()
        buckets = BucketSpec.for_size(
            spark, (SALT_COLUMN, key), row_count * len(facts.columns) * _CELL_BYTES
        )
        hot_keys = _find_hot_keys(
            facts, key, max(row_count / (buckets.count * _SALTS_PER_BUCKET), 1)
        )
        random_salt = F.pmod(F.col("_draw"), F.col("_salts")) + 1
        all_salts = F.explode_outer(F.sequence(F.lit(1), F.col("_salts")))
        typed_members = members.withColumn(
            key, column(key).cast(facts.schema[key].dataType)
        )
        salted_dfs = {
            "facts": _with_salt(facts, hot_keys, key, random_salt).drop("_draw"),
            "members": _with_salt(typed_members, hot_keys, key, all_salts),
        }
        write_results = run_concurrently(
            spark,
            *(
                partial(write_table, star.dimensions[table].df, folder, table)
                for table in other_tables
            ),
            *(
                partial(
                    buckets.write, buckets.deal(salted_dfs[t]), table_path(folder, t)
                )
                for t in salted_dfs
            ),
        )
    contents = {
        "folder": folder_name,
        "key": key,
        "buckets": buckets.count,
        "schemas": {table: df.schema.jsonValue() for table, df in salted_dfs.items()},
        "sizes": {
            table: [result.row_count, result.byte_count]
            for table, result in zip(other_tables, write_results)
        },
    }
    commit(spark, base, contents)
    return open_mart(spark, root)


def open_mart(spark: SparkSession, root: str) -> Mart:
    """Open the latest mart that :func:`write_mart` committed under ``root``, from any session."""
    contents = read_manifest(spark, root).contents
    if "buckets" not in contents:
        raise IncompleteStarError(f"no finished reporting copy under {root}")
    folder = join_path(root, contents["folder"])
    buckets = BucketSpec((SALT_COLUMN, contents["key"]), contents["buckets"])
    facts, members = (
        buckets.read(
            spark,
            table_path(folder, table),
            StructType.fromJson(contents["schemas"][table]),
        )
        for table in ("facts", "members")
    )
    other_dimensions = {
        name: SizedTable(read_table(spark, folder, name), *size)
        for name, size in contents["sizes"].items()
    }
    return Mart(contents["key"], facts, members, other_dimensions)


def _find_hot_keys(facts: DataFrame, key: str, rows_per_salt: float) -> SizedTable:
    """Return the keys with more than ``rows_per_salt`` fact rows. There are at most eight per bucket."""
    salt_counts_df = facts.groupBy(column(key)).agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_salts")
    )
    return materialize(salt_counts_df.filter("_salts > 1"))


def _with_salt(
    rows: DataFrame, hot_keys: SizedTable, key: str, salt: Column
) -> DataFrame:
    """Add the salt column, set to ``salt`` for hot keys and 0 for all others."""
    joined_df = lookup(rows, hot_keys, key, "left", match_nulls=True)
    salted_df = joined_df.select(*columns(rows.columns), salt.alias(SALT_COLUMN))
    return salted_df.withColumn(
        SALT_COLUMN, F.coalesce(SALT_COLUMN, F.lit(0)).cast("int")
    )
