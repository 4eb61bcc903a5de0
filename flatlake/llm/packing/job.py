"""Best-fit packing in bounded-size partitions, repacking those that exceed their lower bound.

1. Every piece starts in its own sequence. Full sequences are final.
2. The remaining sequences are hash-partitioned. Each partition repacks its pieces with best-fit decreasing, unless
   that would increase its sequence count.
3. A partition that meets its lower bound is certified optimal and is final. The other partitions release their
   underfilled sequences, which are reshuffled together and go through step 2 again.

Packing uses only ids and lengths. The pieces' other columns are joined to the placements once, at the end.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from flatlake.llm.arrays import lengths_to_offsets
from flatlake.llm.bpe.codec import ID_BYTES, BytePairCodec
from flatlake.llm.packing.bins import best_fit_decreasing, lower_bound
from flatlake.llm.parcels import group_by_address
from flatlake.sources.scratch import materialize

_PLACEMENTS_SCHEMA = "item long, length long, sequence_id long, offset long, address int, lower_bound long, loose boolean"


class Packing(NamedTuple):
    """The placed ``pieces``, and ``certificates`` with ``sequences`` and ``lower_bound`` per exchange and partition."""

    pieces: DataFrame
    certificates: DataFrame


def cut_pieces(
    docs: DataFrame, codec: BytePairCodec, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into ``capacity``-token pieces. Only the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` and ``length`` in tokens, and the binary ``ids``.

    A null or empty text yields only the end id, and long texts are never truncated. Rows with null or duplicate
    ids each produce their own pieces. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    ids = concat(codec.encode_binary("text"), lit(end_id.to_bytes(ID_BYTES, "little")))
    encoded = docs.select("doc_id", ids.alias("ids")).withColumn(
        "tokens", floor(length("ids") / ID_BYTES)
    )
    last_piece = floor((col("tokens") - 1) / capacity)
    end = col("tokens") - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    return encoded.withColumn(
        "piece", explode(sequence(lit(0), last_piece.cast("int")))
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((end - start) * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> Packing:
    """Bin-pack rows into sequences by their token ``length``, adding ``sequence_id`` and ``offset`` columns.

    Each task packs about ``partition_pieces`` pieces. Exchanges stop when all partitions are certified optimal, when
    an exchange saves no sequences or has a single partition, or after ``max_exchanges``. Every piece has a valid
    placement at each step.

    Ties in length are broken by row order, and duplicate rows are placed independently. Rows whose length is null
    or outside 1 to ``capacity`` get nulls. Empty input returns no rows, and existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    if capacity < 1 or partition_pieces < 1 or max_exchanges < 0:
        raise ValueError(
            "capacity and partition_pieces must be at least 1, and max_exchanges at least 0"
        )
    indexed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        col("length").cast("long"),
        monotonically_increasing_id().alias("item"),
    )
    items = materialize(indexed, "pieces")
    initial = items.select(
        "item",
        "length",
        col("item").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    final = [initial.filter(col("length") == capacity)]
    pending = initial.filter(col("length").between(1, capacity - 1))
    certificates = []
    sequence_count = count_if(col("offset") == 0)

    for exchange in range(max_exchanges + 1):
        num_items, sequences_before = pending.agg(count("*"), sequence_count).first()
        if exchange and not num_items:
            break
        num_partitions = max(math.ceil(num_items / partition_pieces), 1)
        address = pmod(
            xxhash64("sequence_id", lit(exchange)), lit(num_partitions)
        ).cast("int")
        grouped = group_by_address(
            pending.withColumn("address", address), num_partitions
        )
        placements = materialize(
            grouped.applyInArrow(
                lambda group: _repack_partition(capacity, group), _PLACEMENTS_SCHEMA
            ),
            "places",
        )
        final.append(placements.filter(~col("loose")).select(initial.columns))
        pending = placements.filter("loose").select(initial.columns)
        group_keys = (
            lit(exchange).alias("exchange"),
            col("address").alias("partition"),
            "lower_bound",
        )
        certificates.append(
            placements.groupBy(*group_keys).agg(sequence_count.alias("sequences"))
        )
        if num_partitions == 1 or (
            exchange and placements.agg(sequence_count).first()[0] == sequences_before
        ):
            break

    packed = items.join(reduce(DataFrame.union, [*final, pending]), "item", "left")
    return Packing(
        packed.select("row.*", "sequence_id", "offset"),
        reduce(DataFrame.union, certificates),
    )


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with binary ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _repack_partition(capacity: int, partition: pa.Table) -> pa.Table:
    """Repack one partition, reusing its input sequence ids so that ids stay unique without a global counter."""
    items = partition.sort_by("item")
    lengths = items["length"].to_numpy()
    sequence_ids, current_bins = np.unique(
        items["sequence_id"].to_numpy(), return_inverse=True
    )
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)

    loads = np.bincount(bins, lengths).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty(len(items), np.int64)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1] - lengths_to_offsets(loads)[bins[order]]
    )
    bound = lower_bound(lengths, capacity)
    return pa.table(
        {
            "item": items["item"],
            "length": lengths,
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "address": items["address"],
            "lower_bound": np.full(len(items), bound),
            "loose": (loads[bins] < capacity) & (len(loads) > bound),
        }
    )
