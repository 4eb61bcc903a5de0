"""Train a probabilistic suffix tree, following Ron, Singer and Tishby (1996).

Every context in the corpus is a candidate, however rare. Contexts are evaluated from shortest to longest and retained
if their smoothed distribution diverges enough from their parent's. Frequency only affects how the work is partitioned:

1. Contexts that precede at least ``trunk_share`` of all tokens are too frequent to process in one task each. There are
   few of them, and they form the trunk of the tree, which is sent to every task.
2. Next-symbol counts for every trunk context are stored in a table sharded by symbol. Counts are pre-aggregated per
   block and combined again during the shuffle, so frequent words do not cause skew. A shard holds the counts of all
   waves, so it is aggregated and stored in symbol ranges, each covering about one block's worth of tokens.
3. All other contexts are counted, evaluated and stored in a table sharded by context (``branches``), one wave at a
   time.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from flatlake.llm.arrays import mix64, lengths_to_offsets, slice_by_size
from flatlake.llm.language_model.branches import fit_branches
from flatlake.llm.language_model.grouping import distinct
from flatlake.llm.language_model.lexicon import Lexicon
from flatlake.llm.language_model.model import BRANCHES_SCHEMA, SuffixTreeModel
from flatlake.llm.language_model.tree import (
    COUNTS_SCHEMA,
    ROOT,
    ROOT_HASH,
    SMOOTHING_WEIGHTS,
    ContextTree,
    CountShard,
    Tokens,
    assign_shards,
)
from flatlake.llm.language_model.waves import (
    BlockNumbers,
    estimate_block_count,
    plan_balanced_waves,
    stored_blocks,
    read_stored_tokens,
    choose_task_count,
)
from flatlake.llm.parcels import (
    BLOCK_BYTES,
    PARCELS,
    ShuffleExchange,
    get_group_address,
    compress,
    decompress,
)
from flatlake.sources.scratch import materialize, materialize_and_release

_MESSAGE_BATCH_BYTES = 2**23

# One row per symbol range of a shard: its compressed counts and the number of training tokens its symbols account for.
_SHARDS_SCHEMA = "shard int, tokens long, counts binary"


def fit_suffix_tree(
    docs_df: DataFrame,
    max_depth: int = 4,
    trunk_share: float = 1e-4,
    min_divergence: float = 0.01,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTreeModel:
    """Fit a suffix tree model on the full ``text`` of every row, with contexts of up to ``max_depth`` tokens.

    Text is split on ASCII whitespace, with A to Z lowercased and one end-of-text token appended. Tokens are identified
    by a 64-bit hash. A context is retained if it diverges from its parent by at least ``min_divergence`` nats. The
    Kullback-Leibler divergence is a leave-one-out estimate, since raw counts make every rare context look informative.

    ``trunk_share`` and ``block_bytes`` control partitioning and do not affect scores. The trunk has at most
    ``2 / trunk_share`` contexts of each length. Each branch is fitted by a single task and covers less than
    ``trunk_share`` of the tokens.

    Null or empty text yields only the end-of-text token. Rows are not deduplicated, and other columns are ignored. An
    empty DataFrame produces a model that maps every token to the same unknown symbol, with probability 1.
    """
    if max_depth < 0 or not 0 < trunk_share <= 1 or min_divergence <= 0:
        raise ValueError(
            "max_depth must not be negative, trunk_share must be in (0, 1] and min_divergence above 0"
        )
    spark = docs_df.sparkSession
    with stored_blocks(
        docs_df.select(col("text").cast("string")), block_bytes
    ) as blocks_df:
        tree = _build_trunk(blocks_df, max_depth, trunk_share)
        num_tokens = int(tree.totals[ROOT])
        lexicon = Lexicon.of(blocks_df, num_tokens)
        waves = plan_balanced_waves(
            lexicon.hashes,
            lexicon.shares,
            estimate_block_count(num_tokens, block_bytes),
        )
        max_wave_blocks = estimate_block_count(
            num_tokens * max(wave.share for wave in waves), block_bytes
        )
        num_shards = max(max_wave_blocks, spark.sparkContext.defaultParallelism)
        ranges_per_shard = math.ceil(
            estimate_block_count(num_tokens, block_bytes) / num_shards
        )
        block_numbers, blocks_df = BlockNumbers.of(blocks_df), blocks_df.coalesce(
            choose_task_count(spark, max_wave_blocks)
        )

        counts_df = materialize_and_release(
            _build_count_shards(blocks_df, tree, num_shards, ranges_per_shard),
            "next-symbol-counts",
        )
        tree = _prune_contexts(_with_totals(tree, counts_df), counts_df, min_divergence)
        trunk_model = SuffixTreeModel(
            tree,
            counts_df,
            spark.createDataFrame([], BRANCHES_SCHEMA),
            num_shards,
            lexicon,
            waves,
        )
        branch_dfs = []
        for wave in waves:
            branches_df = fit_branches(
                blocks_df, block_numbers, trunk_model, wave, min_divergence
            )
            branch_dfs.append(
                wave.label(materialize_and_release(branches_df, "branches"))
            )
    return replace(trunk_model, branches=reduce(DataFrame.unionByName, branch_dfs))


def _build_trunk(
    blocks_df: DataFrame, max_depth: int, trunk_share: float
) -> ContextTree:
    """Build a tree containing every frequent context in a single scan.

    Each block reports contexts with a local frequency of at least ``trunk_share / 2``. A context's unreported
    occurrences total less than that fraction of the corpus, so a frequent context's reported counts still meet the
    same threshold globally. At most ``2 / trunk_share`` contexts per depth can meet it.
    """
    min_support = trunk_share / 2
    block_counts_df = blocks_df.mapInArrow(
        lambda batches: _find_frequent_contexts(
            read_stored_tokens(batches), max_depth, min_support
        ),
        "depth long, context long, parent long, reported long",
    )
    totals_df = materialize(
        block_counts_df.groupBy("depth", "context", "parent").agg(
            F.sum("reported").alias("total")
        ),
        "contexts",
    )
    num_tokens = totals_df.filter(col("depth") == 0).agg(F.sum("total")).scalar()
    nodes = sorted(
        totals_df.filter(col("total") >= num_tokens * min_support).collect()
    ) or [(0, ROOT_HASH, ROOT_HASH, 0)]
    depths, hashes, parent_hashes, totals = np.array(nodes, np.int64).T.copy()
    hash_order = np.argsort(hashes)
    parent_nodes = hash_order[np.searchsorted(hashes, parent_hashes, sorter=hash_order)]
    return ContextTree(
        hashes.view(np.uint64),
        parent_nodes,
        depths,
        totals,
        np.zeros(len(nodes)),
        max_depth,
    )


def _find_frequent_contexts(
    blocks: Iterator[Tokens], max_depth: int, min_support: float
) -> Iterator[pa.RecordBatch]:
    column_names = ["depth", "context", "parent", "reported"]
    for tokens in blocks:
        yield pa.record_batch(
            [[0], [ROOT_HASH], [ROOT_HASH], [len(tokens.ids)]], column_names
        )
        positions = np.arange(len(tokens.ids))
        contexts, context_ids = mix64(tokens.symbols + ROOT_HASH), np.roll(
            tokens.ids, 1
        ).astype(np.int64)
        parent_hashes = np.full(len(contexts), ROOT_HASH, np.uint64)
        for depth in range(1, max_depth + 1):
            counts = np.bincount(context_ids)
            is_frequent = counts >= min_support * len(tokens.ids)
            frequent_columns = [
                column[is_frequent].view(np.int64)
                for column in (contexts, parent_hashes, counts)
            ]
            yield pa.record_batch(
                [np.full(is_frequent.sum(), depth), *frequent_columns], column_names
            )
            frequent_indices = np.flatnonzero(is_frequent[context_ids])
            positions = positions[frequent_indices]
            hashes = contexts[context_ids[frequent_indices]]
            extendable, extended_hashes = tokens.longer_contexts(
                positions, hashes, depth + 1
            )
            positions, (contexts, context_ids) = positions[extendable], distinct(
                extended_hashes
            )
            parent_hashes = np.empty(len(contexts), np.uint64)
            parent_hashes[context_ids] = hashes[extendable]


def _build_count_shards(
    blocks_df: DataFrame, tree: ContextTree, num_shards: int, ranges_per_shard: int
) -> DataFrame:
    post = ShuffleExchange(num_shards * ranges_per_shard, COUNTS_SCHEMA)
    partial_counts_df = blocks_df.mapInArrow(
        lambda batches: _count_successors(tree, post, read_stored_tokens(batches)),
        PARCELS,
    )
    grouped_counts = post.deliver(
        partial_counts_df,
        partial(_aggregate_counts, post),
        choose_task_count(blocks_df.sparkSession, num_shards),
    )
    return grouped_counts.applyInArrow(
        lambda messages: _build_count_range(post, ranges_per_shard, messages),
        _SHARDS_SCHEMA,
    )


def _count_successors(
    tree: ContextTree, post: ShuffleExchange, blocks: Iterator[Tokens]
) -> Iterator[pa.RecordBatch]:
    for tokens in blocks:
        symbol_ids = tokens.ids
        nodes = tree.deepest(tokens, np.arange(len(tokens.ids)))
        pair_arrays = []
        while len(symbol_ids):
            pair_arrays.append(tree.pair(symbol_ids, nodes))
            non_root_indices = np.flatnonzero(nodes != ROOT)
            symbol_ids = symbol_ids[non_root_indices]
            nodes = tree.parents[nodes[non_root_indices]]
        pairs, counts = np.unique(np.concatenate(pair_arrays), return_counts=True)
        symbol_ids, nodes = np.divmod(pairs, len(tree))
        records = pa.table(
            [tokens.symbols[symbol_ids], nodes, counts], schema=COUNTS_SCHEMA
        )
        shard_ids = assign_shards(tokens.symbols, post.addresses)[symbol_ids]
        yield from post.pack(
            records, shard_ids, TaskContext.get().partitionId()
        ).to_batches()


def _aggregate_counts(
    post: ShuffleExchange, parcels: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Sum the counts in shuffle messages by symbol and node, unpacking the messages in batches to limit memory use.

    Return the totals, sorted by symbol and node, and the destination shard of each row.
    """
    totals = COUNTS_SCHEMA.empty_table()
    for batch_slice in slice_by_size(
        lengths_to_offsets(pc.binary_length(parcels["payload"]).to_numpy()),
        _MESSAGE_BATCH_BYTES,
    ):
        records = pa.concat_tables(
            [totals, post.unpack(parcels[batch_slice], COUNTS_SCHEMA)[0]]
        )
        (symbols, symbol_ids), nodes = (
            distinct(records["symbol"].to_numpy()),
            records["node"].to_numpy(),
        )
        stride = int(nodes.max()) + 1
        pairs, pair_ids = distinct(symbol_ids * stride + nodes)
        counts = np.bincount(pair_ids, records["count"].to_numpy()).astype(np.int64)
        totals = pa.table(
            [symbols[pairs // stride], pairs % stride, counts], schema=COUNTS_SCHEMA
        )
    return totals, assign_shards(totals["symbol"].to_numpy(), post.addresses)


def _build_count_range(
    post: ShuffleExchange, ranges_per_shard: int, parcels: pa.Table
) -> pa.Table:
    counts = _aggregate_counts(post, parcels)[0]
    num_tokens = counts["count"].to_numpy()[counts["node"].to_numpy() == ROOT].sum()
    shard_id = pa.array([get_group_address(parcels) // ranges_per_shard], pa.int32())
    return pa.table(
        {"shard": shard_id, "tokens": [num_tokens], "counts": [compress(counts)]}
    )


def _read_stored_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for compressed_counts in batch["counts"]:
            yield pa.table(decompress(compressed_counts, COUNTS_SCHEMA))


def _with_totals(tree: ContextTree, counts_df: DataFrame) -> ContextTree:
    """Return a copy of the tree with the exact occurrence count of each context and the vocabulary size."""

    def aggregate_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _read_stored_shards(batches):
            partial_totals = shard.group_by("node", use_threads=False).aggregate(
                [("count", "sum"), ("count", "count")]
            )
            yield from partial_totals.rename_columns(
                ["node", "total", "symbols"]
            ).to_batches()

    totals_df = (
        counts_df.mapInArrow(aggregate_by_node, "node int, total long, symbols long")
        .groupBy("node")
        .sum("total", "symbols")
    )
    totals, distinct_counts = np.zeros((2, len(tree)), np.int64)
    for node, total, distinct_count in totals_df.collect():
        totals[node], distinct_counts[node] = total, distinct_count
    return replace(tree, totals=totals, vocabulary=int(distinct_counts[ROOT]))


def _prune_contexts(
    tree: ContextTree, counts_df: DataFrame, min_divergence: float
) -> ContextTree:
    """Assign the best smoothing weight to each trunk context whose divergence from its parent meets the threshold."""
    for depth in range(1, tree.depths.max() + 1):
        weights = tree.weights.copy()
        for node, (gain, weight) in _select_smoothing_weights(
            tree, counts_df, tree.depths == depth
        ).collect():
            if gain / tree.totals[node] >= min_divergence:
                weights[node] = weight
        tree = replace(tree, weights=weights)
    return tree


def _select_smoothing_weights(
    tree: ContextTree, counts_df: DataFrame, is_candidate: np.ndarray
) -> DataFrame:
    """Return each candidate node's best leave-one-out log-likelihood gain over its parent, with the matching weight."""

    def compute_partial_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gains = np.zeros((len(SMOOTHING_WEIGHTS), len(tree)))
        for records in _read_stored_shards(batches):
            shard, candidate_records = CountShard(tree, records), records.filter(
                is_candidate[records["node"].to_numpy()]
            )
            symbols, nodes, counts = (
                column.to_numpy() for column in candidate_records.columns
            )
            scaled_counts = (counts - 1) / shard.probabilities(
                shard.ids(symbols), tree.parents[nodes], left_out=1
            )
            occurrences = np.bincount(nodes, counts, len(tree))
            is_repeated = counts > 1
            nodes = nodes[is_repeated]
            counts = counts[is_repeated]
            scaled_counts = scaled_counts[is_repeated]
            for node_gains, weight in zip(gains, SMOOTHING_WEIGHTS):
                node_gains += np.bincount(
                    nodes, counts * np.log1p(scaled_counts * weight), len(tree)
                )
                node_gains -= occurrences * np.log1p((tree.totals - 1) * weight)
        weight_indices, nodes = np.nonzero(gains)
        yield pa.record_batch(
            {
                "node": nodes,
                "weight": SMOOTHING_WEIGHTS[weight_indices],
                "gain": gains[weight_indices, nodes],
            }
        )

    return (
        counts_df.mapInArrow(
            compute_partial_gains, "node long, weight double, gain double"
        )
        .groupBy("node", "weight")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("node")
        .agg(F.max(struct("gain", "weight")))
    )
