"""Build a sharded permutation index and search it with blocks of queries.

Rows are partitioned by hash rather than by pivot. This keeps shards balanced however the vectors cluster, lets each
footrule distance be computed within one task, and avoids shuffling individual postings. Each search task holds one
shard and one query block, and emits only the top-k rows per query.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from flatlake.llm.neighbours.shards import (
    SHARD_SCHEMA,
    Pivots,
    Shard,
    to_scaled_vectors,
    invert,
)
from flatlake.llm.parcels import group_by_address
from flatlake.sources.scratch import materialize

# Target size of an index shard or a query block.
PART_BYTES = 32 * 2**20

_MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "draw": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class PermutationIndex:
    """An index over ``shard_count`` shards, holding the ``pivots`` and one materialized row per non-empty shard."""

    pivots: Pivots
    shards: DataFrame
    shard_count: int


def build_index(
    df: DataFrame,
    pivots: int = 1_024,
    depth: int = 128,
    sample: int = 8_192,
    part_bytes: int = PART_BYTES,
) -> PermutationIndex:
    """Index each row's ``vec_id`` and ``embedding`` by its ``depth`` nearest pivots, out of at most ``pivots``.

    Pivots are selected from a hash-based sample of at most ``sample`` rows. A query reads ``depth * depth / pivots``
    postings per indexed row. The defaults suit unclustered vectors; clustered data needs a much smaller depth.

    A row is skipped if its id is null, or if its vector is null, is zero, contains a null or non-finite value, or does
    not have the most common dimension. Duplicate rows are all indexed, other columns are ignored, and the input may be
    empty.
    """
    if min(pivots, sample) < 1 or not 1 <= depth < 2**15:
        raise ValueError(
            "pivots and sample must be at least 1, and depth from 1 to 32,767"
        )
    valid_df = _filter_valid_embeddings(df)
    dimension_counts_df = valid_df.groupBy(
        size("embedding").alias("dimensions")
    ).count()
    dimensions, num_rows = dimension_counts_df.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = valid_df.filter(size("embedding") == dimensions)

    oversampled_df = valid_df.filter(
        col("draw") / 2.0**64 + 0.5 <= (2 * sample + 64) / max(num_rows, 1)
    )
    sampled_embeddings = (
        oversampled_df.orderBy("draw").limit(sample).toArrow()["embedding"]
    )
    selected_pivots = Pivots.spread_over(
        to_scaled_vectors(sampled_embeddings, dimensions), pivots, depth
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        return invert(selected_pivots, shard).append_column(
            "shard", shard["address"][:1]
        )

    num_shards = max(
        _parts(num_rows, selected_pivots, part_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    grouped = group_by_address(
        valid_df.withColumn("address", _part(num_shards)), num_shards
    )
    shards_df = materialize(
        grouped.applyInArrow(build_shard_index, f"{SHARD_SCHEMA}, shard int"), "index"
    )
    return PermutationIndex(selected_pivots, shards_df, num_shards)


def search(
    index: PermutationIndex,
    queries_df: DataFrame,
    count: int,
    rerank_share: float = 0.01,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the top ``count`` neighbours found per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Each shard ranks its rows by footrule distance, then reranks at least ``rerank_share`` of them by exact cosine
    similarity in double precision, continuing while the results improve. A share of 1 makes the search exact.

    Queries need ``vec_id`` and ``embedding`` columns. Queries that would be skipped during indexing return no rows.
    Rows with the query's own id are excluded, ties go to the smaller id, and queries are deduplicated.
    """
    if count < 1 or not 0 <= rerank_share <= 1:
        raise ValueError("count must be at least 1 and rerank_share from 0 to 1")
    valid_df = materialize(
        _filter_valid_embeddings(queries_df)
        .filter(size("embedding") == index.pivots.dimensions)
        .distinct(),
        "queries",
    )
    num_shards = index.shard_count
    num_blocks = _parts(valid_df.count(), index.pivots, part_bytes)
    base_address = _part(num_blocks) * num_shards
    num_partitions = num_shards * num_blocks
    replicated_df = valid_df.withColumn(
        "address", explode(sequence(base_address, base_address + num_shards - 1))
    )
    shard_addresses = explode(
        sequence("shard", lit(num_partitions - 1), lit(num_shards))
    )

    cogrouped = group_by_address(replicated_df, num_partitions).cogroup(
        group_by_address(
            index.shards.withColumn("address", shard_addresses), num_partitions
        )
    )
    search_fn = partial(_search_shard, index.pivots, count, rerank_share)
    matches_df = cogrouped.applyInArrow(
        search_fn, "query_id long, draw long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "draw").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, nonzero embedding without nulls, and add a row hash as ``draw``.

    Spark orders NaN above infinity, so the upper bound also excludes NaN.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return (
        df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
        .filter(
            col("vec_id").isNotNull()
            & (max_abs > 0)
            & (max_abs < math.inf)
            & has_no_nulls
        )
        .withColumn("draw", xxhash64("vec_id", "embedding"))
    )


def _parts(num_rows: int, pivots: Pivots, part_bytes: int) -> int:
    return max(
        math.ceil(num_rows * (8 * pivots.dimensions + 6 * pivots.depth) / part_bytes), 1
    )


def _part(num_partitions: int) -> Column:
    return pmod("draw", lit(num_partitions)).cast("int")


def _search_shard(
    pivots: Pivots, count: int, rerank_share: float, block: pa.Table, stored: pa.Table
) -> pa.Table:
    if not len(block) or not len(stored):
        return _MATCHES_SCHEMA.empty_table()
    shard = Shard(stored)
    vectors = to_scaled_vectors(block["embedding"], pivots.dimensions)
    min_candidates = max(math.ceil(rerank_share * len(shard.ids)), 4 * count)
    matches = []
    for query_id, vector, permutation in zip(
        block["vec_id"].to_numpy(), vectors, pivots.permutations(vectors)
    ):
        candidates = np.argsort(shard.footrule_distances(permutation), kind="stable")
        matches.append(
            shard.rerank(
                vector,
                candidates[shard.ids[candidates] != query_id],
                count,
                min_candidates,
            )
        )
    query_indices = np.repeat(np.arange(len(block)), [len(rows) for rows, _ in matches])
    rows, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        [
            block["vec_id"].take(query_indices),
            block["draw"].take(query_indices),
            shard.ids[rows],
            scores,
        ],
        schema=_MATCHES_SCHEMA,
    )
