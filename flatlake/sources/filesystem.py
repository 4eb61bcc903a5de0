"""File system helpers built on the Hadoop FileSystem API, so they work with any storage that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def is_input_within_size(table: DataFrame, max_bytes: int) -> bool:
    """Return whether the table has input files totalling at most ``max_bytes``. Stops early once over the limit."""
    files = table.inputFiles()
    sizes = (total_size(table.sparkSession, unquote(uri)) for uri in files)
    return bool(files) and all(total <= max_bytes for total in accumulate(sizes))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in any process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class FolderManager:
    """Creates folders and deletes only those that it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made = {}

    def make(self, path: str) -> str:
        """Create a folder and return its path. Raises ``FileExistsError`` if it already exists."""
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        self._made[path] = fs, hadoop_path
        return path

    def remove(self, path: str) -> None:
        """Recursively delete a folder if this instance created it."""
        if path in self._made:
            fs, hadoop_path = self._made.pop(path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    manager = FolderManager(spark)
    path = manager.make(f"{parent}/flatlake-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        manager.remove(path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, or an empty list if it doesn't exist."""
    escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
