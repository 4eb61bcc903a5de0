"""Link similar fingerprints with a meet-in-the-middle search over their Hamming balls.

Two fingerprints within Hamming distance ``2k`` share a variant that is within ``k`` bits of both. Each fingerprint
emits those variants, which are shuffled by hash, and matching variants produce edges.

For an odd distance ``2k + 1``, one side must cover the extra bit by also emitting an *outer shell* of variants with
``k + 1`` flipped bits. Only a quarter of these are needed. Exactly one of the two fingerprints has even parity, so
only even-parity fingerprints emit a shell. At least ``k + 1`` of the differing bits lie in the same 32-bit half, so
each shell mask flips bits in one half only. At distance 3 this averages 561 variants instead of 2,081, with no false
negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flatlake.llm.arrays import mix64, ragged_range
from flatlake.llm.near_copies.components import EDGES_SCHEMA, reduce_to_star_edges
from flatlake.llm.parcels import PARCELS, ShuffleExchange

# Variants per task, at about 60 bytes of memory each. Larger tasks produce fewer, larger shuffle messages.
TASK_VARIANTS = 2**21

# Variants are shuffled as (source fingerprint, mask index). This encodes both the variant and its source, and the
# repeated fingerprints compress well.
_VARIANTS_SCHEMA = pa.schema({"origin": pa.uint64(), "mask": pa.uint16()})


class HammingBall:
    """XOR ``masks`` that generate a fingerprint's variants: ``inner`` masks for the inner ball, then the outer shell."""

    def __init__(self, distance: int):
        if not 0 <= distance <= 6:
            raise ValueError("the bit distance must be from 0 to 6")
        radius, is_odd = divmod(distance, 2)
        inner_bits = [
            bits
            for num_flips in range(radius + 1)
            for bits in combinations(range(64), num_flips)
        ]
        shell_bits = [
            bits
            for offset in (0, 32)
            if is_odd
            for bits in combinations(range(offset, offset + 32), radius + 1)
        ]
        self.distance = distance
        self.inner = len(inner_bits)
        self.masks = np.array(
            [sum(1 << bit for bit in bits) for bits in inner_bits + shell_bits],
            np.uint64,
        )

    @property
    def mean_variants(self) -> float:
        """Average number of variants emitted per fingerprint."""
        return (self.inner + len(self.masks)) / 2

    def around(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source fingerprint and mask index of every variant."""
        counts = np.where(
            np.bitwise_count(fingerprints) % 2, self.inner, len(self.masks)
        )
        return np.repeat(fingerprints, counts), ragged_range(0, counts).astype(
            np.uint16
        )


def link_fingerprints(
    distinct_df: DataFrame, ball: HammingBall, task_variants: int = TASK_VARIANTS
) -> DataFrame:
    """Return edges that yield the same connected components as linking all pairs within the Hamming distance.

    ``distinct_df`` should be materialized and hold distinct ``fingerprint`` values. Partitions stay balanced however
    densely the fingerprints cluster, since a variant has at most one source fingerprint per mask.
    """
    num_cores = distinct_df.sparkSession.sparkContext.defaultParallelism
    exchange = ShuffleExchange(
        max(
            math.ceil(distinct_df.count() * ball.mean_variants / task_variants),
            num_cores,
        ),
        _VARIANTS_SCHEMA,
    )
    fingerprints_df = distinct_df.select("fingerprint").repartition(
        exchange.addresses, "fingerprint"
    )
    variants_df = fingerprints_df.mapInArrow(
        partial(_emit_variants, ball, exchange), PARCELS
    )
    return exchange.deliver(variants_df).applyInArrow(
        lambda messages: _link_matching_variants(
            ball, exchange.unpack(messages, _VARIANTS_SCHEMA)[0]
        ),
        EDGES_SCHEMA,
    )


def _emit_variants(
    ball: HammingBall, post: ShuffleExchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprints = pa.chunked_array(
        [batch["fingerprint"] for batch in batches], pa.int64()
    ).to_numpy()
    origins, mask_indices = ball.around(fingerprints.view(np.uint64))
    shard_ids = (
        mix64(origins ^ ball.masks[mask_indices]) % np.uint64(post.addresses)
    ).astype(np.min_scalar_type(post.addresses))
    variants = pa.table([origins, mask_indices], schema=_VARIANTS_SCHEMA)
    yield from post.pack(
        variants, shard_ids, TaskContext.get().partitionId()
    ).to_batches()


def _link_matching_variants(ball: HammingBall, records: pa.Table) -> pa.Table:
    """Link all fingerprints that share a variant to a single hub fingerprint.

    The hub has the variant in its inner ball, so it is within the maximum distance of all the others.
    """
    origins = records["origin"].to_numpy()
    mask_indices = records["mask"].to_numpy()
    variants = origins ^ ball.masks[mask_indices]
    is_inner = mask_indices < ball.inner
    hub_indices = (
        pc.index_in(variants, pa.array(variants[is_inner])).fill_null(-1).to_numpy()
    )
    src = origins[hub_indices >= 0]
    dst = origins[is_inner][hub_indices[hub_indices >= 0]]
    pairs = pa.table({"one": src, "other": dst}).filter(src != dst)
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    src = pairs["one"].to_numpy()
    dst = pairs["other"].to_numpy()
    within_distance = np.bitwise_count(src ^ dst) <= ball.distance
    return reduce_to_star_edges(
        src[within_distance].view(np.int64), dst[within_distance].view(np.int64)
    )
