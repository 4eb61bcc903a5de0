"""Spark session setup, tuning and concurrent job submission."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from flatlake.sources import filesystem

_SETTINGS = {
    "spark.ui.enabled": "false",
    # A full job generates more classes than the default cache size of 100, and streams need them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM never JIT-compiles longer methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Spark's config key, and a key that records the auto-tuned value to distinguish it from a user override.
_PARTITIONS = "spark.sql.shuffle.partitions"
_SIZED_PARTITIONS = "spark.flatlake.sizedShufflePartitions"

# Listings grow to about four times their on-disk size in a shuffle. Beyond the partition cap, partitions spill instead.
_STORED_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 50_000

_MAX_CONCURRENT_JOBS = 8
_SIZE_PREFIXES = ("", "k", "m", "g", "t", "p")


def start_session(
    app_name: str = "flatlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for these jobs. Results do not depend on any of its settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return tune_shuffle_partitions(
        (builder.master(master) if master else builder).getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, *input_paths: str) -> SparkSession:
    """Scale shuffle partitions to the largest input so far, with at least one per core, unless set by the user."""
    tuned_partitions = spark.conf.get(_SIZED_PARTITIONS, None)
    if spark.conf.get(_PARTITIONS, None) == tuned_partitions:
        input_bytes = sum(filesystem.total_size(spark, path) for path in input_paths)
        required_partitions = min(
            input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
        )
        partitions = max(
            required_partitions,
            spark.sparkContext.defaultParallelism,
            int(tuned_partitions or 0),
        )
        for name in (_PARTITIONS, _SIZED_PARTITIONS):
            spark.conf.set(name, partitions)
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count for queries started inside the block."""
    previous_partitions = spark.conf.get(_PARTITIONS, None)
    spark.conf.set(_PARTITIONS, partitions)
    try:
        yield
    finally:
        if previous_partitions is None:
            spark.conf.unset(_PARTITIONS)
        else:
            spark.conf.set(_PARTITIONS, previous_partitions)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size config value, such as ``10MB``, in bytes."""
    number, prefix = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(prefix)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in submission order. If any action fails, the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
