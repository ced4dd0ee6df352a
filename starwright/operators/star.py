"""Build, write and open a star schema from a declarative model."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starwright.functions.cells import column, columns, fingerprint
from starwright.operators.lookup import fits_broadcast, lookup
from starwright.operators.numbering import with_dense_key
from starwright.session import run_concurrently
from starwright.sources.files import join_path, read_text, write_text
from starwright.sources.manifests import read_manifest
from starwright.sources.parts import MultipartTable, parse_multipart_tables
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import (
    SizedTable,
    materialize,
    measure,
    read_table,
    write_table,
)
from starwright.sources.versions import list_committed_versions

_STATUS_FILE = "_STAR_STATUS"
_BUILDING, _COMPLETE = "building", "complete"


class IncompleteStarError(RuntimeError):
    """The star's last build did not finish, so its facts and dimensions may be inconsistent."""


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the staging column that references it.

    A *listed* dimension takes its members from a separate source table, and staged rows with no
    matching member are excluded from the fact table. A *derived* dimension takes its members from
    the distinct values of ``source_column``, including null, so every staged row has a match.
    """

    table: str
    key: str
    natural_key: str
    source_column: str
    attributes: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    derived: bool = False


@dataclass(frozen=True)
class StarModel:
    """The definition of a fact table and its dimensions.

    Fact keys are assigned in ``fact_order``, which names staging columns and keys of listed dimensions.
    """

    fact_table: str
    fact_key: str
    fact_order: tuple[str, ...]
    fact_columns: tuple[str, ...]
    dimensions: tuple[Dimension, ...]


@dataclass(frozen=True)
class Star:
    """The persisted fact and dimension tables of a model."""

    model: StarModel
    facts: DataFrame
    dimensions: Mapping[str, SizedTable]

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        dimensions = {name: table.df for name, table in self.dimensions.items()}
        return {**dimensions, self.model.fact_table: self.facts}

    def joined(self, *dimensions: Dimension) -> DataFrame:
        """Join the fact table to the given dimensions, or to all dimensions by default."""
        joined_df = self.facts
        for dimension in dimensions or self.model.dimensions:
            members = self.dimensions[dimension.table]
            joined_df = lookup(
                joined_df, members, dimension.key, keys_from=self.facts, unique=True
            )
        return joined_df

    def create_views(self) -> None:
        """Register each table under its name as a session-scoped temporary view for ``spark.sql``."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)


def derive_members(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct values of a derived dimension's source column, aliased to its natural key."""
    return staged.select(
        column(dimension.source_column).alias(dimension.natural_key)
    ).distinct()


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, start: int = 0
) -> DataFrame:
    """Assign sequential surrogate keys in the dimension's sort order and select its columns."""
    order_by = dimension.order_by or (dimension.natural_key,)
    output_columns = (dimension.natural_key, *dimension.attributes)
    projected_df = members.select(*columns(dict.fromkeys([*output_columns, *order_by])))
    keyed_df = with_dense_key(materialize(projected_df), dimension.key, order_by, start)
    return keyed_df.select(*columns([dimension.key, *output_columns]))


def write_dimension(members: DataFrame, dimension: Dimension, root: str) -> SizedTable:
    """Assign surrogate keys starting at 0 and overwrite the dimension table."""
    with scratch_scope():
        return write_table(
            assign_surrogate_keys(members, dimension), root, dimension.table
        )


def join_listed_dimensions(
    model: StarModel, staged: SizedTable, members: Mapping[str, SizedTable]
) -> SizedTable:
    """Add the surrogate keys of the listed dimensions to the staged rows, dropping unmatched rows."""
    listed = [dimension for dimension in model.dimensions if not dimension.derived]
    return staged.derive(_attach_keys(staged.df, listed, members))


def key_facts(
    model: StarModel,
    matched: SizedTable,
    members: Mapping[str, SizedTable],
    start: int = 0,
) -> DataFrame:
    """Build fact rows with surrogate keys from the result of :func:`join_listed_dimensions`.

    Derived dimensions grow with the data but never change the row count, so they are left out of the
    passes that prepare key assignment and are joined only once.
    """
    derived = [dimension for dimension in model.dimensions if dimension.derived]
    joined_df = _attach_keys(matched.df, derived, members)
    keyed_df = with_dense_key(
        matched, model.fact_key, model.fact_order, start, joined_df
    )
    return keyed_df.select(*columns([model.fact_key, *model.fact_columns]))


def write_dimensions(
    model: StarModel, staged: SizedTable, listed: Mapping[str, DataFrame], root: str
) -> dict[str, SizedTable]:
    """Mark the star as incomplete and overwrite all its dimensions (first phase of a build)."""
    spark = staged.df.sparkSession
    _mark_incomplete(spark, model, root)
    writes = {
        dimension.table: partial(
            write_dimension,
            (
                derive_members(staged.df, dimension)
                if dimension.derived
                else listed[dimension.table]
            ),
            dimension,
            root,
        )
        for dimension in model.dimensions
    }
    return dict(zip(writes, run_concurrently(spark, *writes.values())))


def write_facts(
    model: StarModel,
    staged: SizedTable,
    dimensions: Mapping[str, SizedTable],
    root: str,
) -> Star:
    """Overwrite the fact table using keys from the written dimensions (second phase of a build)."""
    facts = key_facts(
        model, join_listed_dimensions(model, staged, dimensions), dimensions
    )
    written_df = write_table(facts, root, model.fact_table).df
    write_text(written_df.sparkSession, join_path(root, _STATUS_FILE), _COMPLETE)
    return Star(model, written_df, dimensions)


def build_star(
    model: StarModel, staged: SizedTable, listed: Mapping[str, DataFrame], root: str
) -> Star:
    """Write the whole star in place, one folder per table under ``root``, overwriting existing data.

    ``listed`` maps each listed dimension's table name to its members. ``staged`` is read several
    times and should be a persisted table. Nothing is reused from earlier builds, so an interrupted
    build can simply be rerun; until then :func:`open_star` rejects the folder. A star with concurrent
    readers should be published instead; see :mod:`starwright.operators.publishing`.
    """
    return write_facts(
        model, staged, write_dimensions(model, staged, listed, root), root
    )


@contextmanager
def replacing_star(spark: SparkSession, model: StarModel, root: str) -> Iterator[None]:
    """Mark the star under ``root`` as incomplete, so it cannot be opened until the block succeeds."""
    _mark_incomplete(spark, model, root)
    yield
    write_text(spark, join_path(root, _STATUS_FILE), _COMPLETE)


def is_complete(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` holds a star written by this library whose last write completed."""
    return read_text(spark, join_path(root, _STATUS_FILE)) == _COMPLETE


def open_star(
    spark: SparkSession,
    model: StarModel,
    root: str,
    folder_pattern: str = "{}",
    edition: int | None = None,
) -> Star:
    """Open a persisted star for reading.

    A published star is opened at the given ``edition``, or the current one by default, regardless of
    writes in progress. A star written in place raises :class:`IncompleteStarError` while a write is
    unfinished. ``folder_pattern`` maps a table name to its folder name, for externally written stars.
    """
    manifest = read_manifest(spark, root, edition).contents
    if tables := parse_multipart_tables(manifest):
        return open_star_from_folders(spark, model, root, tables)
    if manifest:
        root = join_path(root, manifest["folder"])
    elif read_text(spark, join_path(root, _STATUS_FILE)) not in (None, _COMPLETE):
        raise IncompleteStarError(
            f"no finished build under {root}; run the build again"
        )

    def read_df(name: str) -> DataFrame:
        return read_table(spark, root, folder_pattern.format(name))

    def read_dimension(name: str) -> SizedTable:
        return (
            SizedTable(read_df(name), *manifest["sizes"][name])
            if manifest
            else measure(read_df(name))
        )

    return Star(
        model,
        read_df(model.fact_table),
        {d.table: read_dimension(d.table) for d in model.dimensions},
    )


def open_star_from_folders(
    spark: SparkSession,
    model: StarModel,
    root: str,
    tables: Mapping[str, MultipartTable],
) -> Star:
    """Open a star whose tables consist of the given folders under ``root``."""
    opened = {name: table.open(spark, root) for name, table in tables.items()}
    return Star(model, opened.pop(model.fact_table).df, opened)


def _mark_incomplete(spark: SparkSession, model: StarModel, root: str) -> None:
    """Mark the star as incomplete. Incremental stars are rejected, as their loads would never be replayed."""
    if list_committed_versions(spark, root, model.fact_table):
        raise FileExistsError(
            f"{root} holds a star that grows load by load; write to another folder"
        )
    if read_manifest(spark, root).number:
        raise FileExistsError(
            f"{root} holds a published star, which only a new edition can replace"
        )
    write_text(spark, join_path(root, _STATUS_FILE), _BUILDING)


def _attach_keys(
    staged: DataFrame,
    dimensions: Sequence[Dimension],
    members: Mapping[str, SizedTable],
) -> DataFrame:
    df = staged
    for dimension in dimensions:
        table = members[dimension.table]
        keys = table.derive(
            table.df.select(*columns([dimension.natural_key, dimension.key]))
        )
        on = {dimension.source_column: dimension.natural_key}
        is_derived = dimension.derived
        if hashed_keys := _keys_by_fingerprint(staged, dimension, keys):
            key_hash = fingerprint([dimension.source_column]).alias("_mark")
            df = lookup(
                df.select("*", key_hash),
                hashed_keys,
                "_mark",
                keys_from=staged.select(key_hash),
                unique=True,
            )
            df = df.drop("_mark")
        else:
            df = lookup(
                df,
                keys,
                on,
                match_nulls=is_derived,
                keys_from=staged,
                unique=is_derived,
            )
    return df


def _keys_by_fingerprint(
    staged: DataFrame, dimension: Dimension, keys: SizedTable
) -> SizedTable | None:
    """Map natural key fingerprints (``_mark``) to surrogate keys for a large derived string dimension.

    Every staged row has a matching member, so if the fingerprints are unique, joining on them is exact
    and no strings need to be broadcast or shuffled. Returns ``None`` if two fingerprints collide or
    the dimension does not qualify.
    """
    dtypes = {
        staged.schema[dimension.source_column].dataType,
        keys.df.schema[dimension.natural_key].dataType,
    }
    if not dimension.derived or dtypes != {StringType()} or fits_broadcast(keys):
        return None
    key_hash = fingerprint([dimension.natural_key]).alias("_mark")
    hashed_keys = materialize(keys.df.select(key_hash, column(dimension.key)))
    return (
        hashed_keys
        if hashed_keys.df.groupBy("_mark").count().filter(F.col("count") > 1).isEmpty()
        else None
    )
