"""Folders of numbered parts, each committed atomically.

A part is committed once it contains a ``_SUCCESS`` marker. This needs no rename, so it also works on object storage.
Read all committed parts for an append-only table, or only the latest for the current version of a fully refreshed
output. Data from earlier runs is never modified or deleted. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatlake.session import tune_shuffle_partitions
from flatlake.sources import filesystem
from flatlake.sources.tables import empty_table

_MARKER = "_SUCCESS"
_PART_NAME = re.compile(r"/(\d{8,})(?:-([^/]+))?$")

# A key segment below this size is always compacted into the next one.
_SMALL_SEGMENT_BYTES = 8 * 2**20


class Part(NamedTuple):
    """A subfolder named after its ``number`` and optional ``label``."""

    number: int
    label: str
    path: str


class Parts:
    """Manages the parts in a folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own = filesystem.FolderManager(spark)
        self._marked: set[Part] = set()

    def complete(self) -> list[Part]:
        """Return the committed parts, oldest first. Lists the folder once and doesn't recheck known commits."""
        all_parts = self._started()
        unconfirmed = (part for part in all_parts if part not in self._marked)
        self._marked |= {
            part
            for part in unconfirmed
            if filesystem.exists(self.spark, f"{part.path}/{_MARKER}")
        }
        return [part for part in all_parts if part in self._marked]

    def newest(self) -> str | None:
        """Return the path of the latest committed part, or None if there is none."""
        return next((part.path for part in reversed(self.complete())), None)

    @contextmanager
    def adding(self, label: str = "") -> Iterator[str]:
        """Yield an empty folder for a new part. Commit it on success and delete it if the block raises."""
        # Don't reuse the numbers of abandoned parts, so their orphaned files can't end up in the new part.
        number = max((part.number for part in self._started()), default=0) + 1
        path = self._own.make(self._part(number, label).path)
        try:
            yield path
        except Exception:
            self._own.remove(path)
            raise
        if not filesystem.exists(self.spark, f"{path}/{_MARKER}"):
            filesystem.write_text(self.spark, f"{path}/{_MARKER}", "")

    def write(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Write the rows to a new Parquet part and return a DataFrame that reads from it."""
        with self.adding(label) as path:
            rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read the given parts, which must have been created by ``write``."""
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*(part.path for part in parts))

    def discard(self, superseded: Sequence[Part]) -> None:
        """Delete the given parts, skipping any that this instance didn't create."""
        for part in superseded:
            self._own.remove(part.path)

    def _started(self) -> list[Part]:
        matches = map(_PART_NAME.search, filesystem.find(self.spark, self.path, "*"))
        return sorted(
            self._part(int(match[1]), match[2] or "") for match in matches if match
        )

    def _part(self, number: int, label: str) -> Part:
        return Part(number, label, f"{self.path}/{number:08d}{label and '-'}{label}")


class KeyTable:
    """A key index for a table of appended parts, stored alongside it in a few narrow segments.

    Each segment is labelled with the range of parts it covers, and each part's keys are computed once. A new segment
    is compacted with preceding segments that aren't much larger, so the segment count grows logarithmically with the
    table size. Segments can always be rebuilt from the parts, so a crash between two writes loses no data.
    """

    def __init__(
        self, table: Parts, extract_keys: Callable[[Sequence[Part]], DataFrame]
    ):
        self._segments = Parts(table.spark, f"{table.path}/_keys")
        self._keys_of = extract_keys

    def read(self, parts: Sequence[Part]) -> DataFrame:
        """Return the keys of every row in the table's current parts. The result is valid until the next call."""
        segments, unindexed_parts = self._chain(parts)
        new_keys_df = self._keys_of(unindexed_parts)
        if unindexed_parts:
            to_compact = self._small_tail(segments)
            first_part_no = (
                _get_part_range(to_compact[0])[0]
                if to_compact
                else unindexed_parts[0].number
            )
            merged_df = self._segments.read(to_compact, new_keys_df.schema).unionByName(
                new_keys_df
            )
            self._segments.write(
                merged_df.hint("rebalance"),
                f"{first_part_no}-{unindexed_parts[-1].number}",
            )
            self._segments.discard(to_compact)
            segments, _ = self._chain(parts)
        tune_shuffle_partitions(
            self._segments.spark, *(segment.path for segment in segments)
        )
        return self._segments.read(segments, new_keys_df.schema)

    def _chain(self, parts: Sequence[Part]) -> tuple[list[Part], list[Part]]:
        """Return the fewest segments that cover the leading parts, and the remaining unindexed parts."""
        widest_by_start = {
            _get_part_range(segment)[0]: segment
            for segment in self._segments.complete()
        }
        segments, remaining_parts = [], list(parts)
        while remaining_parts and remaining_parts[0].number in widest_by_start:
            segments.append(widest_by_start[remaining_parts[0].number])
            remaining_parts = [
                part
                for part in remaining_parts
                if part.number > _get_part_range(segments[-1])[1]
            ]
        return segments, remaining_parts

    def _small_tail(self, segments: list[Part]) -> list[Part]:
        candidates, total_bytes = [], 0
        for segment in reversed(segments):
            segment_bytes = filesystem.total_size(self._segments.spark, segment.path)
            if (
                segment_bytes > max(2 * total_bytes, _SMALL_SEGMENT_BYTES)
                and candidates
            ):
                break
            candidates = [segment, *candidates]
            total_bytes = total_bytes + segment_bytes
        return (
            candidates
            if len(candidates) > 1 or total_bytes <= _SMALL_SEGMENT_BYTES
            else []
        )


class AppendOnlyTable:
    """An append-only table for streaming micro-batches, with a compacted index of its ``key`` column."""

    def __init__(self, spark: SparkSession, path: str, key: StructType):
        self._parts = Parts(spark, path)
        self._keys = KeyTable(self._parts, lambda parts: self._parts.read(parts, key))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows atomically and return them as written."""
        return self._parts.write(rows)

    def read(self) -> DataFrame:
        """Read all rows. Requires at least one committed append."""
        return self._parts.spark.read.parquet(
            *(part.path for part in self._parts.complete())
        )

    def keys(self) -> DataFrame:
        """Return the key of every row."""
        return self._keys.read(self._parts.complete())


def _get_part_range(segment: Part) -> tuple[int, int]:
    first, last = segment.label.split("-")
    return int(first), int(last)
