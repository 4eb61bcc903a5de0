"""Task-local data structures for a probabilistic suffix tree: the trunk of frequent contexts and its count shards."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from flatlake.llm.arrays import is_run_start, mix64, lengths_to_offsets, owners
from flatlake.llm.language_model.grouping import distinct, find_sorted_indices
from flatlake.llm.texts import Words

ROOT = 0
ROOT_HASH = 0

# Candidate smoothing weights: the weight of one observation relative to the parent's entire distribution.
SMOOTHING_WEIGHTS = 4.0 ** -np.arange(20)

# Number of times a symbol followed a node's context.
COUNTS_SCHEMA = pa.schema(
    {"symbol": pa.uint64(), "node": pa.int32(), "count": pa.int64()}
)

# End-of-text token, also the context of a text's first word. Words are never empty, so the empty string is safe to use.
_END_SYMBOL = np.uint64(xxh3_64_intdigest(b""))


class Tokens(NamedTuple):
    """Tokenized texts as a flat array of ``ids`` that index into ``symbols``, the sorted 64-bit token hashes."""

    ids: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize each text into words followed by an end-of-text token."""
        words = Words.of(texts)
        encoded = words.values.cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        symbols, symbol_ids = distinct(np.append(hashes, _END_SYMBOL))
        ids = np.insert(
            symbol_ids.astype(np.int32)[encoded.indices.to_numpy()],
            np.cumsum(words.counts),
            symbol_ids[-1],
        )
        return cls(ids, symbols, words.counts + 1)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each token position. Positions must be in ascending order."""
        return owners(
            np.diff(np.searchsorted(positions, lengths_to_offsets(self.counts)))
        )

    def longer_contexts(
        self, positions: np.ndarray, hashes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the contexts preceding ``positions`` to ``depth`` symbols, where ``depth`` is at least 2.

        Return a mask of the contexts that can be extended and their extended hashes.
        """
        can_extend = self.ids[positions - (depth - 1)] != self.ids[-1]
        return can_extend, mix64(
            hashes[can_extend]
            + self.symbols.take(self.ids[positions[can_extend] - depth])
        )


def assign_shards(symbols: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard that holds each symbol's counts. Shards are hash ranges, so sort order is preserved."""
    return ((symbols >> np.uint64(32)).astype(np.int64) * num_shards) >> 32


@dataclass(frozen=True)
class ContextTree:
    """A tree with one node per context, root first. A node's parent is its context without the oldest symbol.

    If a context occurred ``total`` times and a symbol followed it ``count`` times, the symbol's probability is
    ``(count * weight + parent_probability) / (total * weight + 1)``. A weight of 0 marks a pruned context, which
    backs off to its parent. The root applies add-one smoothing over the ``vocabulary`` symbols plus one unknown
    symbol. Branches extend the nodes to contexts of up to ``max_depth`` symbols.
    """

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    max_depth: int
    vocabulary: int = 0

    def __len__(self) -> int:
        return len(self.hashes)

    def deepest(self, tokens: Tokens, positions: np.ndarray) -> np.ndarray:
        """Return the node matching the longest suffix of the text before each position."""
        prev_ids = tokens.ids[positions - 1]
        min_id = prev_ids.min(initial=len(tokens.symbols))
        deepest = self._nodes(
            mix64(tokens.symbols[min_id : prev_ids.max(initial=0) + 1] + ROOT_HASH)
        ).take(prev_ids - min_id)
        active_indices = np.flatnonzero(deepest != ROOT)
        for depth in range(2, self.depths.max() + 1):
            can_extend, hashes = tokens.longer_contexts(
                positions[active_indices], self.hashes[deepest[active_indices]], depth
            )
            nodes = self._nodes(hashes)
            matched_indices = np.flatnonzero(nodes != ROOT)
            active_indices = active_indices[can_extend][matched_indices]
            deepest[active_indices] = nodes[matched_indices]
        return deepest

    def states(self, nodes: np.ndarray) -> np.ndarray:
        """Map each node to the node of its longest retained suffix."""
        states = np.arange(len(self), dtype=np.int32)
        for _ in range(self.depths.max()):
            states = np.where(self.weights[states] > 0, states, self.parents[states])
        return states[nodes]

    def pair(self, ids: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Encode (symbol id, node) pairs as integer keys. Decode them with ``divmod(key, len(tree))``."""
        return ids.astype(np.int64) * len(self) + nodes

    def _nodes(self, hashes: np.ndarray) -> np.ndarray:
        """Look up nodes by context hash, defaulting to the root. A bitmap on the low 16 bits filters out most misses."""
        bitmap = np.zeros(2**16, bool)
        nodes = np.full(len(hashes), ROOT)
        bitmap[self.hashes.astype(np.uint16)] = True
        candidates = np.flatnonzero(bitmap.take(hashes.astype(np.uint16)))
        nodes[candidates] = (
            pc.index_in(hashes[candidates], pa.array(self.hashes))
            .fill_null(ROOT)
            .to_numpy()
        )
        return nodes


class CountShard:
    """Next-symbol counts for one shard of symbols across all contexts. The input must be sorted by symbol and node."""

    def __init__(self, tree: ContextTree, counts: pa.Table):
        symbols = counts["symbol"].to_numpy()
        run_starts = is_run_start(symbols)
        self._tree = tree
        self._symbols = symbols.compress(run_starts)
        self._pairs = np.append(
            tree.pair(np.cumsum(run_starts), counts["node"].to_numpy()),
            np.iinfo(np.int64).max,
        )
        self._counts = np.append(counts["count"].to_numpy(), 0)

    def ids(self, symbols: np.ndarray) -> np.ndarray:
        """Map symbols to shard-local ids. Unknown symbols map to 0, which has no counts."""
        run_starts = is_run_start(symbols)
        return (find_sorted_indices(self._symbols, symbols.compress(run_starts)) + 1)[
            np.cumsum(run_starts) - 1
        ]

    def counts(self, ids: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the number of times each symbol followed its node's context."""
        pair_keys = self._tree.pair(ids, nodes)
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._counts[indices], 0)

    def probabilities(
        self, ids: np.ndarray, nodes: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return each symbol's smoothed probability at its node, with ``left_out`` occurrences held out."""
        tree, has_parent = self._tree, nodes != ROOT
        counts = self.counts(ids, nodes) - left_out
        totals = tree.totals[nodes] - left_out
        probs = (counts + 1) / (totals + tree.vocabulary + 1)
        if has_parent.any():
            parent_probs = self.probabilities(
                ids[has_parent], tree.parents[nodes[has_parent]], left_out
            )
            weights = tree.weights[nodes[has_parent]]
            probs[has_parent] = (counts[has_parent] * weights + parent_probs) / (
                totals[has_parent] * weights + 1
            )
        return probs
