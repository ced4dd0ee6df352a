"""Tables composed of immutable directories that can be shared across snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starwright.operators.schema import create_literal_df
from starwright.sources.files import join_path
from starwright.sources.tables import SizedTable


@dataclass(frozen=True)
class TablePart:
    """A directory of Parquet files, with statistics that save writers from scanning it.

    ``path`` is relative to a root. If the table is partitioned, ``label`` identifies this part's partition.
    """

    path: str
    row_count: int
    byte_count: int
    highest_key: int | None
    label: str | None = None


@dataclass(frozen=True)
class MultipartTable:
    """The union of all ``parts``. Columns of ``schema`` that are missing from a part are read as null."""

    schema: StructType
    parts: tuple[TablePart, ...]

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> MultipartTable:
        """Deserialize a manifest entry produced by :meth:`to_json`."""
        return cls(
            StructType.fromJson(entry["schema"]),
            tuple(TablePart(**part) for part in entry["parts"]),
        )

    def to_json(self) -> dict[str, Any]:
        """Serialize the table metadata as a manifest entry."""
        return {
            "schema": self.schema.jsonValue(),
            "parts": [asdict(part) for part in self.parts],
        }

    def with_parts(self, parts: Iterable[TablePart]) -> MultipartTable:
        """Return a table with the same schema and the given parts, excluding empty ones."""
        return MultipartTable(
            self.schema, tuple(part for part in parts if part.row_count)
        )

    def next_key(self) -> int:
        """Return the maximum key plus one, or 0 if there are no keys."""
        return (
            max(
                (
                    part.highest_key
                    for part in self.parts
                    if part.highest_key is not None
                ),
                default=-1,
            )
            + 1
        )

    def open(self, spark: SparkSession, root: str) -> SizedTable:
        """Read the table, taking its size from the stored statistics instead of counting rows."""
        paths = [join_path(root, part.path) for part in self.parts]
        if not paths:
            return SizedTable(create_literal_df(spark, [], self.schema), 0, 0)
        sizes = sum(part.row_count for part in self.parts), sum(
            part.byte_count for part in self.parts
        )
        return SizedTable(spark.read.schema(self.schema).parquet(*paths), *sizes)


def parse_multipart_tables(contents: Mapping[str, Any]) -> dict[str, MultipartTable]:
    """Return a manifest's multipart tables by name, or an empty dict if it references a single directory."""
    return {
        name: MultipartTable.from_json(entry)
        for name, entry in contents.get("tables", {}).items()
    }
