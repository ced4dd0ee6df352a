"""Path and metadata file utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Append path segments to a root path, with or without a trailing slash."""
    return "/".join([str(root).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, absolute form of ``path``, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, left_path) == qualify_path(spark, right_path)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that limit file listing to a few tasks per core instead of one per file."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
        ).decode()
    finally:
        stream.close()
