"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tasks import store
from starwright.operators.key_index import KeyIndex
from starwright.operators.lookup import lookup
from starwright.operators.schema import create_literal_df
from starwright.sources.files import join_path, glob_paths, write_text
from starwright.sources.scratch import scratch_scope
from starwright.sources.versions import (
    VERSION_COLUMN,
    read_snapshot,
    write_snapshot,
    write_version,
)

GROUP = ("source", "lang", "tokenizer")
DOCUMENT_KEY = ("doc_id", "tokenizer")

_MEASURES = ("n_documents", "n_tokens")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


@dataclass(frozen=True)
class TokenLedger:
    """Versioned ``entries`` and ``totals`` tables under ``root``; each batch adds one version to both.

    An entry is a signed delta to one document's count. A batch writes its entries, then the updated
    totals, and finally an empty marker file in ``commits`` named after the batch. The batch is
    visible only once the marker exists, so a partial write has no effect and is safe to retry.
    Concurrent commits are not supported. Entries are indexed by document, so a small batch reads
    only a few pages regardless of table size.
    """

    spark: SparkSession
    root: str

    def batches(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        paths = glob_paths(self.spark, join_path(self.root, "commits", "*"))
        name_parts = (path.rpartition("/")[2].partition("-") for path in paths)
        by_version = {
            int(version): batch_id
            for version, _, batch_id in name_parts
            if version.isdigit()
        }
        return [unquote(by_version[version]) for version in sorted(by_version)]

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return ``False`` if ``batch_id`` was already committed.

        ``counts`` has ``doc_id``, ``tokenizer``, ``source``, ``lang`` and ``n_tokens``, and is upserted
        by ``doc_id`` and ``tokenizer``. ``deleted`` has the ``doc_id`` and ``tokenizer`` keys to delete;
        keys that are unknown or also present in ``counts`` are ignored. Null is a valid id, source or
        language, a null count is treated as 0, and rows with duplicate ids are all counted. Extra
        columns are ignored, and an empty batch leaves the totals unchanged.
        """
        committed = self.batches()
        if batch_id in committed:
            return False
        version = len(committed)
        index = KeyIndex(self.spark, self.root, "entries", DOCUMENT_KEY)
        index.update(range(version))
        with scratch_scope():
            updates = store(
                self.spark, lambda: _build_document_updates(counts, deleted)
            )
            entries = updates.df
            if version:
                updated_keys = updates.derive(
                    updates.df.select(*DOCUMENT_KEY).distinct()
                )
                history = index.search(updates)[0].df.drop(VERSION_COLUMN)
                superseded = lookup(
                    history, updated_keys, DOCUMENT_KEY, "left_semi", match_nulls=True
                )
                entries = entries.unionByName(
                    superseded.withColumns({m: -F.col(m) for m in _MEASURES})
                )
            written = write_version(
                _sum_deltas(entries, ["doc_id", *GROUP]), self.root, "entries", version
            )
        totals = self.totals().unionByName(written.df.drop("doc_id"))
        write_snapshot(_sum_deltas(totals, GROUP), self.root, "totals", version)
        write_text(
            self.spark,
            join_path(self.root, "commits", f"{version}-{quote(batch_id, safe='')}"),
            "",
        )
        index.update(range(version + 1))
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group as of the latest commit."""
        snapshot = read_snapshot(
            self.spark, self.root, "totals", before=len(self.batches())
        )
        return (
            create_literal_df(self.spark, [], _TOTALS_SCHEMA)
            if snapshot is None
            else snapshot
        )


def _build_document_updates(
    counts: DataFrame | None, deleted: DataFrame | None
) -> DataFrame:
    """Return the new state of each document in a batch. Deletes become tombstones with zero counts."""
    dfs = []
    if counts is not None:
        n_tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
        dfs.append(
            counts.select(
                "doc_id",
                *GROUP,
                F.lit(1).alias("n_documents"),
                n_tokens.alias("n_tokens"),
            )
        )
    if deleted is not None:
        tombstone_columns = {
            "source": F.lit(None),
            "lang": F.lit(None),
            **dict.fromkeys(_MEASURES, F.lit(0)),
        }
        dfs.append(deleted.select(*DOCUMENT_KEY).withColumns(tombstone_columns))
    if not dfs:
        raise ValueError("a batch needs counts or deletions")
    updates = dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])
    return updates.select(
        "doc_id", *(F.col(name).cast("string") for name in GROUP), *_MEASURES
    )


def _sum_deltas(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed deltas by ``keys``, dropping groups that net to zero."""
    sums = entries.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURES)
    )
    return sums.filter("n_documents != 0 OR n_tokens != 0")
