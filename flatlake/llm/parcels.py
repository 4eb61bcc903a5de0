"""Batched shuffle for records that are much smaller than a Spark row.

Some operators emit a record for every few bytes of the corpus. Stored as rows, these would be many times the size of
the text. Instead, documents are grouped into blocks. Each block pre-aggregates its records and sends all those for
one destination address as a single compressed row, called a parcel. Spark partitions, shuffles and cogroups the
parcels as usual.

A task needs about fifteen times the block size in memory. Larger blocks produce fewer, larger parcels, so
set ``block_bytes`` as high as executor memory allows.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from flatlake.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    ragged_range,
    slice_by_size,
)
from flatlake.llm.texts import ROW_BYTES

BLOCK_BYTES = 12 * 2**20

# Maximum number of parcels that a block's records are split into.
FAN_OUT = 5_000

PARCELS = "address int, kind int, labels binary, payload binary"
_PARCELS = pa.schema(
    {
        "address": pa.int32(),
        "kind": pa.int32(),
        "labels": pa.binary(),
        "payload": pa.binary(),
    }
)

# A parcel stores its records in contiguous runs, each labeled with a single sender and address.
_LABEL = np.dtype([("address", "<i4"), ("sender", "<i4"), ("records", "<i4")])

# Above this many addresses, a task processes several addresses sequentially.
_MAX_TASKS = 100_000

# Merges the records in a table of parcels, returning the merged records and their addresses.
Combiner = Callable[[pa.Table], tuple[pa.Table, np.ndarray]]


class ShuffleExchange:
    """Shuffles records with any of the given ``schemas`` from integer sender ids to integer destination addresses.

    If every block wrote to every address, parcels would shrink as the corpus grows. Above ``FAN_OUT`` addresses, a
    parcel therefore covers a range of addresses, and an extra shuffle stage routes its records. A range has as many
    relays as addresses, so a relay receives about as much data as an address. One extra stage handles 300 TB of text.
    """

    def __init__(self, num_addresses: int, *schemas: pa.Schema):
        self.addresses = num_addresses
        self._kinds = schemas
        num_stages = next(n for n in count(1) if FAN_OUT**n >= num_addresses)
        self._ranges = [
            math.ceil(num_addresses ** (1 / num_stages)) ** level
            for level in reversed(range(num_stages))
        ]

    def pack(self, records: pa.Table, addresses: np.ndarray, sender: int) -> pa.Table:
        """Pack records into parcels by destination address, preserving their order within each address."""
        return self._parcels(
            records, *_sort_and_label_runs(addresses, sender), self._ranges[0]
        )

    def deliver(
        self,
        parcels: DataFrame,
        combine: Combiner | None = None,
        tasks: int = _MAX_TASKS,
    ) -> GroupedData:
        """Group parcels by destination address. If sender ids aren't needed, relays can merge records with ``combine``.

        With more addresses than ``tasks``, a task processes several addresses sequentially.
        """
        for width, next_width in pairwise(self._ranges):
            relays = group_by_address(
                parcels, math.ceil(self.addresses / width) * width
            )
            parcels = relays.applyInArrow(self._relay(next_width, combine), PARCELS)
        return group_by_address(parcels, min(self.addresses, tasks))

    def unpack(self, parcels: pa.Table, kind: pa.Schema) -> tuple[pa.Table, np.ndarray]:
        """Return the records with schema ``kind``, sorted by sender, and the sender of each record."""
        records, order, labels = self._opened(parcels, kind, "sender")
        return records.take(order), np.repeat(labels["sender"], labels["records"])

    def batches(self, parcels: pa.Table, size: int) -> Iterator[pa.Table]:
        """Yield delivered parcels in batches of about ``size`` bytes, keeping each sender's records in one batch."""
        senders = np.array(
            [
                np.frombuffer(labels, _LABEL)["sender"][0]
                for labels in parcels["labels"].to_pylist()
            ]
        )
        # A relay mixes records from all its senders into the same parcels.
        origins = senders % self._ranges[-2] if len(self._ranges) > 1 else senders
        origin_indices = np.unique(origins, return_inverse=True)[1]
        sizes = np.bincount(
            origin_indices, pc.binary_length(parcels["payload"]).to_numpy()
        )
        for batch_slice in slice_by_size(lengths_to_offsets(sizes), size):
            yield parcels.filter(
                (origin_indices >= batch_slice.start)
                & (origin_indices < batch_slice.stop)
            )

    def _relay(
        self, width: int, combine: Combiner | None
    ) -> Callable[[pa.Table], pa.Table]:
        def forward(parcels: pa.Table) -> pa.Table:
            return pa.concat_tables(
                self._parcels(*self._opened(parcels, kind, "address"), width)
                for kind in self._kinds
            )

        def merge(parcels: pa.Table) -> pa.Table:
            records, addresses = combine(parcels)
            return self._parcels(
                records,
                *_sort_and_label_runs(addresses, get_group_address(parcels)),
                width,
            )

        return merge if combine else forward

    def _parcels(
        self, records: pa.Table, order: np.ndarray, labels: np.ndarray, width: int
    ) -> pa.Table:
        """Build one parcel per range of ``width`` addresses. The sender id selects the relay within the range."""
        next_hops = labels["address"] // width * width + labels["sender"] % width
        run_starts = np.flatnonzero(is_run_start(next_hops))
        offsets = lengths_to_offsets(labels["records"])
        contiguous = records.combine_chunks()
        bounds = list(pairwise([*run_starts, len(labels)]))
        columns = [
            next_hops[run_starts],
            [self._kinds.index(records.schema)] * len(bounds),
            [labels[start:end].tobytes() for start, end in bounds],
            [
                compress(contiguous.take(order[offsets[start] : offsets[end]]))
                for start, end in bounds
            ],
        ]
        return pa.table(columns, schema=_PARCELS)

    def _opened(
        self, parcels: pa.Table, kind: pa.Schema, sort_key: str
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the decompressed ``kind`` records, their sort indices by sender or address, and the sorted labels."""
        matching = np.flatnonzero(parcels["kind"].to_numpy() == self._kinds.index(kind))
        records = pa.Table.from_batches(
            [decompress(parcels["payload"][index], kind) for index in matching], kind
        )
        labels = np.frombuffer(
            b"".join(parcels["labels"].take(matching).to_pylist()), _LABEL
        )
        runs = np.argsort(labels[sort_key], kind="stable")
        return (
            records,
            ragged_range(
                lengths_to_offsets(labels["records"])[runs], labels["records"][runs]
            ),
            labels[runs],
        )


def compress(records: pa.Table) -> bytes:
    """Serialize and compress a non-empty table into a single binary payload."""
    return zstandard.compress(
        records.combine_chunks().to_batches()[0].serialize(), level=1
    )


def decompress(payload: pa.BinaryScalar, schema: pa.Schema) -> pa.RecordBatch:
    """Restore the records from a payload produced by ``compress``."""
    return pa.ipc.read_record_batch(
        pa.py_buffer(zstandard.decompress(payload.as_buffer())), schema
    )


def get_group_address(group: pa.Table) -> int:
    """Return the address shared by all rows in a group."""
    return group["address"][0].as_py()


def group_by_address(rows: DataFrame, num_addresses: int) -> GroupedData:
    """Group rows by ``address`` (0 to ``num_addresses - 1``), distributing addresses evenly across tasks."""
    return rows.repartitionById(min(num_addresses, _MAX_TASKS), "address").groupBy(
        "address"
    )


class Blocks:
    """A corpus hash-partitioned on id and text into evenly sized blocks, avoiding skew from duplicates and sources.

    Every pass sees the same rows in the same order, even on task retries, so a block can recompute its earlier
    requests instead of storing them. All passes reuse the same shuffle of the corpus.
    """

    def __init__(self, docs: DataFrame, result_schema: str, block_bytes: int):
        """``result_schema`` is the DDL for the columns added by the final pass."""
        self._results = StructType.fromDDL(result_schema)
        docs = docs.drop(*self._results.names).withColumn(
            "text", col("text").cast("string")
        )
        total_bytes = (
            docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0]
            or 0
        )
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        self._names = docs.columns
        rows = docs.toDF(
            *(
                name if name in ("doc_id", "text") else f"_{n}"
                for n, name in enumerate(self._names)
            )
        )
        self._fields = rows.schema.fields
        self._rows = rows.withColumn(
            "address", pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        )

    def send(self, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply ``func`` to each block and return the parcels it produces."""
        return group_by_address(self._rows, self.count).applyInArrow(
            lambda block: func(_sort_block(block)), PARCELS
        )

    def receive(
        self,
        delivered: GroupedData,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup each block with its delivered parcels and apply ``func`` to the pair."""
        cogrouped = group_by_address(self._rows, self.count).cogroup(delivered)
        return cogrouped.applyInArrow(
            lambda block, parcels: func(_sort_block(block), parcels), schema
        )

    def finish(
        self, delivered: GroupedData, func: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        """Return the corpus with the result columns that ``func`` computes for each row of a block."""

        def append_results(block: pa.Table, parcels: pa.Table) -> pa.Table:
            rows = block.drop_columns("address")
            results = func(block, parcels)
            return pa.table(
                [*rows.columns, *results.columns],
                [*rows.column_names, *results.column_names],
            )

        schema = StructType([*self._fields, *self._results])
        return self.receive(delivered, append_results, schema).toDF(
            *self._names, *self._results.names
        )


def _sort_and_label_runs(
    addresses: np.ndarray, sender: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort one sender's records by address, and a label for each resulting run."""
    order = np.argsort(addresses, kind="stable")
    run_starts = np.flatnonzero(is_run_start(addresses[order]))
    labels = np.empty(len(run_starts), _LABEL)
    labels["address"], labels["sender"] = addresses[order[run_starts]], sender
    labels["records"] = np.diff(run_starts, append=len(order))
    return order, labels


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
