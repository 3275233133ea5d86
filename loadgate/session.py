"""Spark session configuration and helpers for running independent actions in parallel."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8

# Performance defaults. Values set by the user take precedence.
PREFERRED_SETTINGS = {
    # Joins rely on adaptive query execution to split skewed keys, even at the cost of a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A projection with many rules can exceed the JVM's method size limit for JIT compilation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every import runs the same few hundred stages, so cache their generated code and share one
    # class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_ANSI = "spark.sql.ansi.enabled"
_ansi_ref_counts: Counter[SparkSession] = Counter()
_ansi_lock = Lock()


def session_builder() -> SparkSession.Builder:
    """Return a builder with the startup settings. Callers can add a master and other options."""
    return SparkSession.builder.appName("loadgate").config(map=STARTUP_SETTINGS)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply performance defaults to an existing session without overriding explicit settings."""
    apply_default_settings(spark, PREFERRED_SETTINGS)
    cores = spark.sparkContext.defaultParallelism
    # By default, Spark lists the files of a micro-batch with one task per file.
    apply_default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                max(cores, 16)
            )
        },
    )
    if is_local(spark):
        apply_default_settings(spark, {"spark.sql.shuffle.partitions": str(cores)})
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply default settings for the duration of a ``with`` block.

    The settings are visible to other threads, so they must only affect performance.
    """
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def ansi_mode(spark: SparkSession) -> Iterator[None]:
    """Enable ANSI mode so invalid casts raise. Restore the setting when the last block exits."""
    with _ansi_lock:
        needs_override = (
            spark in _ansi_ref_counts or spark.conf.get(_ANSI).lower() != "true"
        )
        if needs_override:
            _ansi_ref_counts[spark] += 1
            spark.conf.set(_ANSI, "true")
    try:
        yield
    finally:
        if needs_override:
            with _ansi_lock:
                _ansi_ref_counts[spark] -= 1
                if not _ansi_ref_counts[spark]:
                    del _ansi_ref_counts[spark]
                    spark.conf.set(_ANSI, "false")


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over a few items in threads that inherit the caller's job group."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        # Wrap once per item so that each thread gets its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in parallel and return their results in input order."""
    return parallel_map(spark, lambda step: step(), steps)
