"""Intermediate tables in the folder that the whole cluster shares, named by ``spark.checkpoint.dir``.

They go into a subfolder of this process's own, which is removed when the process ends.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from flatlake.sources import filesystem

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_private_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. The checkpoint directory must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_folder().name}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this process's scratch folder."""
    return f"{_get_current_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Results must be written before then."""
    with filesystem.temporary_folder(spark, _get_current_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss. Downstream steps benefit from column pruning, and
    Spark gets accurate size statistics, so it uses a broadcast join only if the table is actually small.
    """
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but clean up shuffle files when the job ends instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def temporary_table(
    rows: DataFrame, purpose: str, **options: str | int
) -> Iterator[DataFrame]:
    """Yield a scratch table written with the given Parquet options, and delete only that table on exit."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(spark, _get_current_folder(spark)) as folder:
        rows.write.options(**options).parquet(f"{folder}/{purpose}")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/{purpose}")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flatlake-")


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_private_folder(spark, get_shared_folder(spark))


def _get_private_folder(spark: SparkSession, shared_folder: str) -> str:
    if shared_folder not in _private_folders:
        exit_stack = ExitStack()
        # The JVM may already have shut down at exit, leaving the shared folder unreachable.
        exit_stack.enter_context(suppress(Py4JError, ConnectionError))
        _private_folders[shared_folder] = exit_stack.enter_context(
            filesystem.temporary_folder(spark, shared_folder)
        )
        atexit.register(exit_stack.close)
    return _private_folders[shared_folder]
