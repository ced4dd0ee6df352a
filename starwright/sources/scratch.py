"""Scratch directories on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from starwright.session import shared_folder
from starwright.sources.files import resolve_hadoop_path, join_path

_owned_scratch_dirs: dict[str, tuple] = {}
_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing scope, or else the application, exits."""
    path = join_path(shared_folder(spark), f"starwright-{uuid.uuid4().hex}")
    fs, hadoop_path = _owned_scratch_dirs[path] = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is not None:
        scoped_dirs.append(path)
    return path


def remove_scratch_dir(path: str | None) -> None:
    """Delete a directory created by :func:`create_scratch_dir` in this process. Other paths are ignored."""
    if path in _owned_scratch_dirs:
        fs, hadoop_path = _owned_scratch_dirs.pop(path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that :func:`create_scratch_dir` created inside the block.

    Intended for steps that write their results elsewhere. DataFrames that read scratch tables must
    not be used outside the block.
    """
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scoped_dirs:
            remove_scratch_dir(path)
