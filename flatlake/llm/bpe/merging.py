"""Apply BPE merges to words using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` represents the pair starting at symbol ``i`` and stores ``rank * num_leaves + i``. Each internal node stores
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three
leaves, and each update propagates to the root in logarithmic time. A word of ``n`` symbols therefore takes
``O(n log n)`` time instead of ``O(n^2)``.
"""

from functools import cached_property

import numpy as np

from flatlake.llm.arrays import mix64, lengths_to_offsets, owners, ragged_range

# Sentinel for a symbol that was merged into its left neighbour. Also used as padding.
_DELETED = -1

# Equal-sized trees are processed in batches that fit in the CPU cache. Below the minimum, the scalar path is faster.
_LEAF_BATCH_SIZE = 2**16
_MIN_VECTORIZED_BATCH = 16


class MergeTable:
    """BPE rules that merge ``left[rank]`` and ``right[rank]`` into ``merged[rank]``, lowest rank first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._joined, self._none = merged, len(merged)
        self._pairs = np.append(_pack_pair(left, right), 0)
        self._slots = np.full(8 << self._none.bit_length(), self._none, np.int32)
        ranks = np.arange(self._none)
        slots = self._home(self._pairs[:-1])
        while len(ranks):
            is_free = self._slots[slots] == self._none
            self._slots[slots[is_free]] = ranks[is_free]
            has_collision = self._slots[slots] != ranks
            ranks = ranks[has_collision]
            slots = slots[has_collision] - 1

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols within each word of a flat array until no rule applies. Return the tokens and new lengths."""
        merged = symbols.astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for height in np.unique(heights[heights > 0]).tolist():
            word_indices = np.flatnonzero(heights == height)
            num_batches = max(
                len(word_indices)
                // max(_LEAF_BATCH_SIZE >> height, _MIN_VECTORIZED_BATCH),
                1,
            )
            for batch in np.array_split(word_indices, num_batches):
                flat_indices = ragged_range(offsets[batch], lengths[batch])
                matrix_indices = owners(lengths[batch]), ragged_range(0, lengths[batch])
                rows = np.full((len(batch), 2**height + 1), _DELETED, np.int32)
                rows[matrix_indices] = merged[flat_indices]
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    self._merge_together(rows)
                else:
                    rows = np.array([self._merge_alone(row.tolist()) for row in rows])
                merged[flat_indices] = rows[matrix_indices]
        keep_mask = merged != _DELETED
        return merged[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])

    def _merge_alone(self, word: list[int]) -> list[int]:
        """Apply merges to a single word padded to length ``2**k + 1``."""
        num_leaves = len(word) - 1
        ranks = self._rank_of_pair
        no_merge_rank = self._none
        prev_links = list(range(-1, num_leaves))
        next_links = list(range(1, num_leaves + 2))

        def compute_leaf(pos: int) -> int:
            return (
                ranks.get(word[pos] << 32 | word[next_links[pos]], no_merge_rank)
                * num_leaves
                + pos
            )

        tree = [0] * num_leaves + [compute_leaf(pos) for pos in range(num_leaves)]
        for node in range(num_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < no_merge_rank * num_leaves:
            rank, left = divmod(tree[1], num_leaves)
            right = next_links[left]
            word[left], word[right] = int(self._joined[rank]), _DELETED
            next_links[left], prev_links[next_links[right]] = next_links[right], left
            for pos in (max(prev_links[left], 0), left, right):
                node = num_leaves + pos
                min_value = compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node // 2, min(min_value, tree[node ^ 1])
        return word

    def _merge_together(self, words: np.ndarray) -> None:
        """Apply merges in place to a matrix of padded words, one merge per unfinished word in each iteration."""
        num_words = len(words)
        num_leaves = words.shape[1] - 1
        prev_links, next_links = (
            np.tile(np.arange(num_leaves + 1) + step, (num_words, 1))
            for step in (-1, 1)
        )
        trees = np.zeros((num_words, 2 * num_leaves), np.int64)
        trees[:, num_leaves:] = self._ranks(
            words[:, :-1], words[:, 1:]
        ) * num_leaves + np.arange(num_leaves)
        level_starts = [
            num_leaves >> height for height in range(1, num_leaves.bit_length())
        ]
        for start in level_starts:
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        rows, nodes = np.arange(num_words), trees.ravel()
        while len(rows := rows[trees[rows, 1] < self._none * num_leaves]):
            rank, left = np.divmod(trees[rows, 1], num_leaves)
            prev_pos = prev_links[rows, left]
            right = next_links[rows, left]
            merged = self._joined[rank]
            next_pos = next_links[rows, right]
            words[rows, left], words[rows, right] = merged, _DELETED
            next_links[rows, left], prev_links[rows, next_pos] = next_pos, left

            positions = np.stack([np.where(prev_pos < 0, right, prev_pos), left, right])
            ranks = np.full(positions.shape, self._none)
            ranks[0], ranks[1] = self._ranks(
                words[rows, prev_pos], merged
            ), self._ranks(merged, words[rows, next_pos])
            tree_offsets = rows * 2 * num_leaves
            updated_indices = tree_offsets + num_leaves + positions
            nodes[updated_indices] = ranks * num_leaves + positions
            for _ in level_starts:
                min_values = np.minimum(
                    nodes[updated_indices], nodes[updated_indices ^ 1]
                )
                updated_indices = (updated_indices + tree_offsets) >> 1
                nodes[updated_indices] = min_values

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks in the open-addressing hash table. Pairs without a merge rule rank last."""
        pairs = _pack_pair(left, right).ravel()
        slots = self._home(pairs)
        ranks = self._slots[slots].astype(np.int64)
        collisions = np.flatnonzero(
            (ranks != self._none) & (self._pairs[ranks] != pairs)
        )
        while len(collisions):
            slots[collisions] -= 1
            ranks[collisions] = probed_ranks = self._slots[slots[collisions]]
            collisions = collisions[
                (probed_ranks != self._none)
                & (self._pairs[probed_ranks] != pairs[collisions])
            ]
        return ranks.reshape(left.shape)

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return mix64(pairs.view(np.uint64)).view(np.int64) & (len(self._slots) - 1)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), range(self._none)))


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
