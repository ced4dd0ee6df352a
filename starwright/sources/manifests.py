"""Manifest-based atomic commits that publish several writes at once.

A writer stages its files in uniquely named directories, which readers ignore, and then commits a small
manifest that references them. Manifests are numbered consecutively and are immutable, as are the
directories they reference. Readers therefore get a consistent snapshot without locking, and a failed
write needs no cleanup before the next one starts.

A commit is a file rename. On file systems where a rename never overwrites, such as HDFS, only one of two
concurrent writers can succeed. Elsewhere, simultaneous commits could both succeed, so run one writer at
a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from starwright.sources.files import (
    resolve_hadoop_path,
    join_path,
    path_exists,
    read_text,
    write_text,
)

_MANIFEST_DIR = "_manifests"


class CommitConflictError(RuntimeError):
    """Raised when another writer has committed since the base manifest was read."""


@dataclass(frozen=True)
class Manifest:
    """A committed state of the data under ``root``. Number 0 means nothing has been committed yet."""

    root: str
    number: int = 0
    contents: Mapping[str, Any] = field(default_factory=dict)


def generate_unique_name(prefix: str) -> str:
    """Return a file or directory name that is unique to this write attempt."""
    return f"{prefix}-{uuid.uuid4().hex}"


def read_manifest(
    spark: SparkSession, root: str, number: int | None = None
) -> Manifest:
    """Read the given manifest, or the latest one, found by binary search without a directory listing."""
    if number is None:
        number = _find_latest_manifest_number(spark, root)
        if not number:
            return Manifest(root)
    text = read_text(spark, _path(root, number))
    if text is None:
        raise FileNotFoundError(f"{root} has no manifest {number}")
    return Manifest(root, number, json.loads(text))


def commit(
    spark: SparkSession, base: Manifest, contents: Mapping[str, Any]
) -> Manifest:
    """Atomically commit ``contents`` as the next manifest after ``base``."""
    temp_path = join_path(base.root, _MANIFEST_DIR, generate_unique_name("draft"))
    write_text(spark, temp_path, json.dumps(contents))
    fs, source = resolve_hadoop_path(spark, temp_path)
    _, target = resolve_hadoop_path(spark, _path(base.root, base.number + 1))
    if fs.exists(target) or not fs.rename(source, target):
        raise CommitConflictError(
            f"{base.root} has changed since this write began; run it again"
        )
    return Manifest(base.root, base.number + 1, contents)


def _find_latest_manifest_number(spark: SparkSession, root: str) -> int:
    def is_missing(number: int) -> bool:
        return not path_exists(spark, _path(root, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def _path(root: str, number: int) -> str:
    return join_path(root, _MANIFEST_DIR, f"{number:08d}.json")
