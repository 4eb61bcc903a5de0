"""The raw store: all scraped listing rows in insertion order.

The store is a folder with one part per write (see ``parts``), so writes are atomic and stored files are
immutable. All store metadata is kept in that folder.
"""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from flatlake.functions.urls import token_id
from flatlake.operators.dedup import first_unseen, keep_first
from flatlake.schema import (
    BIGINT,
    LISTING_KEY,
    RAW_LISTING,
    TEXT,
    conform_to_schema,
    require_columns,
    struct_of,
)
from flatlake.session import tune_shuffle_partitions
from flatlake.sources import filesystem
from flatlake.sources.parts import KeyTable, Part, Parts
from flatlake.sources.scratch import scratch_path

# Stored rows also record their batch name and their position within the batch.
STORED_LISTING = StructType([*RAW_LISTING, *struct_of(batch=TEXT, batch_seq=BIGINT)])

# Batch name for a store's initial rows.
BASE_BATCH = "stored"

_BATCH_NAME = r"[\w.-]+"

# Full and link parts supersede all earlier parts. A link part holds a reference to an external table instead of rows.
_FULL, _LINK, _APPEND = "full", "link", "append"
_LINK_FILE = "_table.json"

# Whether a part is known to be deduplicated by listing key.
_UNIQUE, _ANY = "unique", "any"


class _Label(NamedTuple):
    kind: str
    keys: str
    batch: str

    @classmethod
    def of(cls, part: Part) -> "_Label":
        return cls(*part.label.split("-", 2))

    def __str__(self) -> str:
        return "-".join(self)


class ListingStore:
    """A raw listing store backed by a folder. A missing folder is treated as an empty store.

    Each batch needs a unique ``seq`` column that defines its row order. Batches are conformed to the canonical schema.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._parts = Parts(spark, path)
        self._keys = KeyTable(
            self._parts, lambda parts: select_listing_keys(self._read(parts), "batch")
        )
        self._linked: dict[Part, DataFrame] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the stored rows that is unaffected by later writes."""
        return self._read(self._current_parts())

    def keys(self) -> DataFrame:
        """Read the ``select_listing_keys`` columns and ``batch`` of every stored row from the compacted key index."""
        return self._keys.read(self._current_parts())

    def has_batch(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        _check_batch_name(name)
        return any(_Label.of(part).batch == name for part in self._parts.complete())

    def link(
        self, table: str, name: str = BASE_BATCH, source: str | None = None
    ) -> None:
        """Replace the store's contents with a reference to a Parquet table, optionally filtered by ``source``.

        The table is read in place rather than copied, so it must not be moved or modified.
        """
        _check_batch_name(name)
        require_columns(self.spark.read.parquet(table), ["seq"], "the table")
        table_ref = {
            "table": filesystem.qualify_path(self.spark, table),
            "source": source,
        }
        with self._parts.adding(str(_Label(_LINK, _ANY, name))) as path:
            filesystem.write_text(
                self.spark, f"{path}/{_LINK_FILE}", json.dumps(table_ref)
            )

    def replace(self, listings_df: DataFrame, name: str = "import") -> DataFrame:
        """Replace the store's contents with these rows, preserving ``seq``, and return them as stored."""
        return self._parts.write(
            _with_batch_metadata(listings_df, name), str(_Label(_FULL, _ANY, name))
        )

    def append(self, batch: DataFrame, name: str = "batch") -> DataFrame:
        """Append all rows of the batch and return them as stored. An empty batch writes nothing."""
        return self._append(
            _with_batch_metadata(batch, name), _Label(_APPEND, _ANY, name)
        )

    def append_unseen(self, batch: DataFrame, name: str = "batch") -> DataFrame:
        """Append the first row for each listing key not already in the store. This operation is idempotent."""
        unseen_df = first_unseen(
            _with_batch_metadata(batch, name), self.keys(), LISTING_KEY
        )
        return self._append(unseen_df, _Label(_APPEND, _UNIQUE, name))

    def merge(self, batch: DataFrame, name: str = "batch") -> DataFrame:
        """Add the batch after the stored rows and deduplicate by listing key, keeping the earliest row.

        The store is rewritten only if it may already contain duplicates; subsequent merges only append.
        Returns the rows inserted from the batch.
        """
        if all(_Label.of(part).keys == _UNIQUE for part in self._current_parts()):
            return self.append_unseen(batch, name)
        last_seq = self._last_seq()
        combined_df = self.read()
        if (
            offset_df := _offset_seq(_with_batch_metadata(batch, name), last_seq)
        ) is not None:
            combined_df = combined_df.unionByName(offset_df)
        stored_df = self._parts.write(
            keep_first(combined_df, LISTING_KEY), str(_Label(_FULL, _UNIQUE, name))
        )
        return stored_df.filter(col("seq") > last_seq)

    def _append(self, batch: DataFrame, label: _Label) -> DataFrame:
        offset_df = _offset_seq(batch, self._last_seq())
        return (
            self._read([])
            if offset_df is None
            else self._parts.write(offset_df, str(label))
        )

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        if parts and _Label.of(parts[0]).kind == _LINK:
            return self._follow(parts[0]).unionByName(self._read(parts[1:]))
        return self._parts.read(parts, STORED_LISTING)

    def _follow(self, link: Part) -> DataFrame:
        if link not in self._linked:
            table_ref = json.loads(
                filesystem.read_text(self.spark, f"{link.path}/{_LINK_FILE}")
            )
            linked_df = tune_shuffle_partitions(
                self.spark, table_ref["table"]
            ).read.parquet(table_ref["table"])
            if table_ref["source"] is not None:
                linked_df = linked_df.filter(col("source") == table_ref["source"])
            self._linked[link] = _with_batch_metadata(linked_df, _Label.of(link).batch)
        return self._linked[link]

    def _last_seq(self) -> int:
        return (
            self._read(self._current_parts()[-1:])
            .agg(zeroifnull(F.max("seq")))
            .first()[0]
        )

    def _current_parts(self) -> list[Part]:
        parts = self._parts.complete()
        snapshot_indexes = (
            index for index, part in enumerate(parts) if _Label.of(part).kind != _APPEND
        )
        return parts[max(snapshot_indexes, default=0) :]


def select_listing_keys(listings_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``listing_id``, ``source``, the ID parsed from the URL as ``url_token``, and any extra columns."""
    return listings_df.select(
        *LISTING_KEY, token_id(col("url")).alias("url_token"), *extra_columns
    )


def create_scratch_store(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> ListingStore:
    """Create a scratch store linked to a data folder's raw listings, for running a job without a persistent store."""
    store = ListingStore(spark, scratch_path(spark, "raw-store"))
    store.link(f"{data_dir}/raw_listings.parquet", source=source)
    return store


def _check_batch_name(name: str) -> None:
    if not re.fullmatch(_BATCH_NAME, name):
        raise ValueError(
            f"a batch name may hold only letters, digits, '_', '.' and '-', not {name!r}"
        )


def _with_batch_metadata(listings_df: DataFrame, name: str) -> DataFrame:
    _check_batch_name(name)
    require_columns(listings_df, ["seq"], "the batch")
    return conform_to_schema(listings_df, RAW_LISTING).withColumns(
        {"batch": lit(name), "batch_seq": col("seq")}
    )


def _offset_seq(batch: DataFrame, last_seq: int) -> DataFrame | None:
    """Offset ``seq`` to start after ``last_seq``, preserving order without a sort. Returns None for an empty batch."""
    first_seq = batch.agg(F.min("seq")).first()[0]
    return (
        None
        if first_seq is None
        else batch.withColumn("seq", col("seq") - first_seq + (last_seq + 1))
    )
