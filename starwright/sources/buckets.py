"""Hash-bucketed Parquet tables that can be grouped or joined on their bucket keys without a shuffle.

Spark gets bucketing metadata only from its catalog, so each read or write registers a temporary table
and then drops it. The table is external, so its files remain and any session can read them by path.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.functions.cells import columns, quoted
from starwright.session import get_shuffle_partitions
from starwright.sources.files import qualify_path

TARGET_BUCKET_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned and sorted by ``keys``."""

    keys: tuple[str, ...]
    count: int

    @classmethod
    def for_size(
        cls, spark: SparkSession, keys: tuple[str, ...], size_bytes: int
    ) -> BucketSpec:
        """Use one bucket per shuffle partition, or more to meet the target size, up to Spark's limit."""
        num_buckets = max(
            get_shuffle_partitions(spark), math.ceil(size_bytes / TARGET_BUCKET_BYTES)
        )
        return cls(
            keys,
            min(
                num_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each partition holds one bucket."""
        return df.repartition(self.count, *columns(self.keys))

    def write(self, partitioned_df: DataFrame, path: str) -> None:
        """Write to a new directory without shuffling. Each task writes one file per bucket it holds."""
        spark = partitioned_df.sparkSession
        writer = partitioned_df.write.bucketBy(self.count, *self.keys).sortBy(
            *self.keys
        )
        with _temp_catalog_table(spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed table written by :meth:`write`."""
        keys = ", ".join(map(quoted, self.keys))
        fields = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({fields}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                f"INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.starwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
