"""The fitted suffix tree model and request routing for its shards."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit, sequence, split

from flatlake.llm.arrays import lengths_to_offsets
from flatlake.llm.language_model.grouping import distinct
from flatlake.llm.language_model.lexicon import Lexicon
from flatlake.llm.language_model.tree import (
    COUNTS_SCHEMA,
    ROOT,
    ContextTree,
    CountShard,
    assign_shards,
)
from flatlake.llm.language_model.waves import Wave
from flatlake.llm.parcels import decompress

# A stored branch shard: the number of retained contexts, then the compressed contexts and their next-symbol counts.
BRANCHES_SCHEMA = (
    "shard int, retained long, contexts binary, followers binary, rare binary"
)

# A lookup request for a symbol following a trunk context.
REQUESTS_SCHEMA = pa.schema({"symbol": pa.uint64(), "node": pa.int32()})

# Each shard replica serves at most this many blocks' worth of tokens.
_BLOCKS_PER_REPLICA = 2


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: the trunk ``tree``, its next-symbol ``counts``, and all other retained contexts in ``branches``.

    Both tables are split into ``shards`` shards. For each non-empty shard, ``counts`` has one row per symbol range and
    ``branches`` has one row per wave in ``waves``. Their symbols are encoded with the ``lexicon``.
    """

    tree: ContextTree
    counts: DataFrame
    branches: DataFrame
    shards: int
    lexicon: Lexicon
    waves: list[Wave]

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return int(self.tree.totals[ROOT])


class ShardCopies(NamedTuple):
    """Shard replica addresses. Shard ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    offsets: np.ndarray

    @classmethod
    def serving(cls, num_blocks: int, model: SuffixTreeModel) -> "ShardCopies":
        """Allocate replicas by each shard's fraction of the training tokens, adding at most one per two blocks."""
        shard_ids, token_counts = (
            column.to_numpy()
            for column in model.counts.select("shard", "tokens").toArrow().columns
        )
        fractions = np.bincount(shard_ids, token_counts, model.shards) / max(
            model.train_tokens, 1
        )
        return cls(
            lengths_to_offsets(
                np.ceil(
                    np.maximum(fractions, 1 / model.shards)
                    * num_blocks
                    / _BLOCKS_PER_REPLICA
                )
            )
        )

    def addresses(self, symbols: np.ndarray, block_id: int) -> np.ndarray:
        """Return the address of the replica that serves each symbol for the given block."""
        shard_ids = assign_shards(symbols, len(self.offsets) - 1)
        return self.offsets[shard_ids] + block_id % (
            self.offsets[shard_ids + 1] - self.offsets[shard_ids]
        )

    def of(self, shards_df: DataFrame) -> DataFrame:
        """Explode each stored shard row into one row per replica ``address``."""
        # Use a single literal regardless of the number of shards.
        offsets = split(lit(",".join(map(str, self.offsets.tolist()))), ",").cast(
            "array<int>"
        )
        start = offsets[col("shard")]
        end = offsets[col("shard") + 1]
        return shards_df.withColumn("address", explode_outer(sequence(start, end - 1)))


def query_trunk(
    tree: ContextTree,
    stored_counts: pa.ChunkedArray,
    requests: pa.Table,
    left_out: int = 0,
) -> list[np.ndarray]:
    """For each ``REQUESTS_SCHEMA`` row, return the symbol's total count and its probability at the requested node.

    The shard's ``stored_counts`` are decompressed one symbol range at a time.
    """
    symbols, nodes, inverse = _deduplicate_requests(tree, requests)
    counts = np.zeros(len(nodes), np.int64)
    probabilities = np.empty(len(nodes))
    for records in (
        pa.table(decompress(blob, COUNTS_SCHEMA))
        for blob in stored_counts
        if blob.is_valid
    ):
        first, last = records["symbol"].to_numpy()[[0, -1]]
        shard = CountShard(tree, records)
        rows = slice(symbols.searchsorted(first), symbols.searchsorted(last, "right"))
        ids = shard.ids(symbols[rows])
        known = rows.start + np.flatnonzero(ids)
        ids = ids.compress(ids > 0)
        counts[known], probabilities[known] = shard.counts(
            ids, ROOT
        ), shard.probabilities(ids, nodes[known], left_out)
    shard = CountShard(tree, COUNTS_SCHEMA.empty_table())
    unknown = np.flatnonzero(counts == 0)
    probabilities[unknown] = shard.probabilities(
        shard.ids(symbols[unknown]), nodes[unknown], left_out
    )
    return [counts[inverse], probabilities[inverse]]


def _deduplicate_requests(
    tree: ContextTree, requests: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs, sorted by ``symbol`` then ``node``, and each input row's index into them."""
    symbols, ids = distinct(requests["symbol"].to_numpy())
    pairs, inverse = distinct(tree.pair(ids, requests["node"].to_numpy()))
    ids, nodes = np.divmod(pairs, len(tree))
    return symbols[ids], nodes, inverse


def read_stored_records(blobs: pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Decompress a binary column of stored shards into a table, skipping nulls."""
    return pa.Table.from_batches(
        [decompress(blob, schema) for blob in blobs if blob.is_valid], schema
    )
