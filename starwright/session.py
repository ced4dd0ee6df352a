"""Spark sessions and session settings."""

from __future__ import annotations

import contextvars
import re
import sys
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def get_cluster_session(app_name: str = "starwright") -> SparkSession:
    """Return a session that takes its master and resource settings from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Return a local session sized for inputs from megabytes to a few gigabytes.

    Failed tasks are retried, as they are on a cluster.
    """
    return (
        SparkSession.builder.master(f"local[{cores},2]")
        .appName("starwright")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.files.openCostInBytes", "1m")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, which ``spark.checkpoint.dir`` names.

    A session that runs in a single process may leave it unset, and then gets a temporary folder.
    Any other master must name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF} to a folder that all executors can reach"
        )
    return _get_temp_dir().name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply each of ``settings`` that is not already set on the session.

    Settings are reference counted across threads and unset when the last block using them exits.
    """
    with _settings_lock:
        for key in (
            unset_keys := [key for key in settings if spark.conf.get(key, None) is None]
        ):
            spark.conf.set(key, settings[key])
        applied_keys = [
            key
            for key in settings
            if key in unset_keys or _setting_ref_counts[spark, key]
        ]
        _setting_ref_counts.update((spark, key) for key in applied_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Return a new session with the current settings of ``spark``, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This lets jobs on a small table use the capacity that jobs on a large table leave idle.
    The steps inherit the caller's job group and scratch scope.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the scratch directory shared by this process's local sessions. It is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="starwright-", ignore_cleanup_errors=True)
