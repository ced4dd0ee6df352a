"""Shared streaming utilities: file ingestion, deduplication and exactly-once writes.

Every job writes micro-batch N only as version N of its tables. Spark replays an uncommitted
micro-batch with the same batch ID and rows, so a restart overwrites any partial output without
losing or duplicating data. No watermarks are used, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starwright.functions.cells import normalize_floats
from starwright.plans.inputs import SCHEMAS
from starwright.session import default_settings
from starwright.sources.files import join_path, get_listing_settings
from starwright.sources.scratch import scratch_scope
from starwright.sources.versions import read_snapshot, write_snapshot

# State grows with the data, so keep it on disk in RocksDB and upload only a changelog per micro-batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """Input directory, output and checkpoint root, and trigger settings for a streaming job.

    Without ``interval`` (such as ``"5 minutes"``), the job processes all available files and stops.
    """

    inbox: str
    output_root: str
    interval: str | None = None
    max_files_per_trigger: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that never skips files because of their age."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader

    def records(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream the Parquet files in ``inbox`` using the declared schema of an input table."""
        return self.reader(spark).schema(SCHEMAS[table_name]).parquet(self.inbox)

    def start(
        self,
        stream_df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start the query from its checkpoint, passing each micro-batch and its ID to ``process_batch``."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        spark = stream_df.sparkSession
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(
            spark, {**_STATE_STORE_SETTINGS, **get_listing_settings(spark)}
        ):
            return (
                stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
                .option(
                    "checkpointLocation",
                    join_path(self.output_root, "_checkpoints", name),
                )
                .trigger(**trigger_options)
                .start()
            )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting one row when a key is first seen; NaN becomes null.

    Streaming deduplication shuffles every row, which would send all duplicates of a hot key to one
    task. To limit this skew, each Arrow batch is deduplicated locally before the shuffle.
    """
    key_names = list(keys)

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_names)).append_column(
                "_place", pa.arange(0, len(batch))
            )
            first_indices = indexed_keys.group_by(
                key_names, use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].combine_chunks())

    normalized_df = normalize_floats(stream_df)
    return normalized_df.mapInArrow(
        drop_local_duplicates, normalized_df.schema
    ).dropDuplicates(key_names)


def merge_into_snapshot(
    updates_df: DataFrame,
    root: str,
    name: str,
    version: int,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> None:
    """Union ``updates_df`` with the previous snapshot, aggregate by ``keys`` and write ``version``."""
    previous_df = read_snapshot(updates_df.sparkSession, root, name, before=version)
    combined_df = (
        updates_df
        if previous_df is None
        else updates_df.unionByName(previous_df.select(*updates_df.columns))
    )
    write_snapshot(combined_df.groupBy(*keys).agg(*agg_exprs), root, name, version)
