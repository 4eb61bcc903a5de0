"""Fit and query the contexts outside the trunk. These are nearly all contexts, and their number grows with the corpus.

A branch is a context just outside the trunk plus all longer contexts that have it as a suffix. Branches are sharded
by hash. Frequent contexts belong to the trunk, so a single task can process all occurrences of a branch and evaluate
every context in it. Its only external input is the trunk's prediction at the node where the branch starts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.llm.arrays import is_run_start, mix64, lengths_to_offsets, owners
from flatlake.llm.language_model.grouping import HashIndex, distinct, sort_with_indices
from flatlake.llm.language_model.lexicon import (
    CODES,
    NOTHING,
    RARE,
    EncodedSymbols,
    Lexicon,
)
from flatlake.llm.language_model.model import (
    BRANCHES_SCHEMA,
    REQUESTS_SCHEMA,
    ShardCopies,
    SuffixTreeModel,
    read_stored_records,
    query_trunk,
)
from flatlake.llm.language_model.tree import (
    SMOOTHING_WEIGHTS,
    ContextTree,
    Tokens,
    assign_shards,
)
from flatlake.llm.language_model.waves import BlockNumbers, Wave
from flatlake.llm.parcels import (
    PARCELS,
    ShuffleExchange,
    get_group_address,
    group_by_address,
    compress,
)

# A token's probability is ``own + inherited * trunk_probability``.
REFINEMENTS_SCHEMA = pa.schema({"own": pa.float64(), "inherited": pa.float64()})

# Each task splits a shard's branches into this many local partitions so their arrays fit in the CPU cache.
_NUM_PARTITIONS = 32
_ROW_BATCH_SIZE = 2**14

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A shard's retained contexts, their concatenated successors (``followers`` per context), and rare successor hashes.
_CONTEXTS_SCHEMA = pa.schema(
    {
        "part": pa.uint8(),
        "context": pa.uint64(),
        "total": pa.int64(),
        "weight": pa.uint8(),
        "followers": pa.int32(),
    }
)
_SUCCESSORS_SCHEMA = pa.schema({"code": pa.uint16(), "count": pa.int64()})
_RARE_SUCCESSORS_SCHEMA = pa.schema({"symbol": pa.uint64()})
_STORED_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "retained": pa.int64(),
        **dict.fromkeys(("contexts", "followers", "rare"), pa.binary()),
    }
)

# The column index and hash of each history word that is not in the lexicon.
_RARE_WORDS_SCHEMA = pa.schema({"word": pa.uint16(), "symbol": pa.uint64()})

# The trunk's leave-one-out probability, keyed by ``pair``: the sum of a node hash and a symbol hash.
_LEAVE_ONE_OUT_SCHEMA = pa.schema({"pair": pa.uint64(), "probability": pa.float64()})


class Histories(NamedTuple):
    """Histories of the tokens whose context extends beyond the trunk, sorted by branch shard.

    Each history has its deepest trunk node and its ``words``: the token, then the older tokens beyond that node. Words
    are indices into ``symbols``, or -1 if absent. Identical histories are merged and counted. ``rows[i]`` is the
    history index of token ``i``, or -1 if its context lies within the trunk.
    """

    nodes: np.ndarray
    counts: np.ndarray
    words: list[np.ndarray]
    symbols: np.ndarray
    branches: np.ndarray
    rows: np.ndarray

    @staticmethod
    def kinds(max_depth: int) -> tuple[pa.Schema, pa.Schema]:
        """Return the schemas used to shuffle histories."""
        word_fields = {
            f"word{step}": pa.uint16() for step in range(max(max_depth, 1) + 1)
        }
        return (
            pa.schema({"node": pa.int32(), "count": pa.int32(), **word_fields}),
            _RARE_WORDS_SCHEMA,
        )

    @classmethod
    def of(
        cls, tree: ContextTree, tokens: Tokens, positions: np.ndarray, nodes: np.ndarray
    ) -> "Histories":
        """Build histories for the tokens at ascending ``positions``, given their deepest trunk ``nodes``."""
        nearest = positions - tree.depths[nodes] - 1
        oldest = np.maximum(
            positions - tree.max_depth,
            lengths_to_offsets(tokens.counts)[tokens.texts_at(positions)] - 1,
        )
        words = [tokens.ids[positions]]
        word_hashes = np.zeros(len(positions), np.uint32)
        for step in range(max(tree.max_depth, 1)):
            words.append(
                tokens.ids.take(nearest - step, mode="wrap")
                | -(nearest - step < oldest).view(np.int8)
            )
        for column in words:
            word_hashes = (word_hashes + column.view(np.uint32)) * _HASH_MULTIPLIER
        branches = mix64(tree.hashes[nodes] + tokens.symbols.take(words[1]))
        branch_rows = np.flatnonzero(words[1] >= 0)

        # The upper 32 bits of the branch hash determine the shard. 12 bits of the word hash group identical histories.
        order = branch_rows[
            sort_with_indices((branches >> 32 << 12 | word_hashes >> 20)[branch_rows])[
                1
            ]
        ]
        is_first = np.logical_or.reduce(
            [is_run_start(column[order]) for column in (nodes, *words)]
        )
        starts = np.flatnonzero(is_first)
        rows = np.full(len(positions), -1, np.int32)
        rows[order], first_rows = np.cumsum(is_first, dtype=np.int32) - 1, order[starts]
        counts = np.diff(starts, append=len(order))
        return cls(
            nodes[first_rows],
            counts,
            [column[first_rows] for column in words],
            tokens.symbols,
            branches[first_rows],
            rows,
        )

    def pack(
        self,
        exchange: ShuffleExchange,
        lexicon: Lexicon,
        addresses: np.ndarray,
        sender: int,
    ) -> pa.Table:
        """Serialize the histories into shuffle messages for ``addresses``, to be deserialized as ``Records``."""
        code_lookup = np.append(lexicon.encode(self.symbols), np.uint16(NOTHING))
        codes = [code_lookup.take(column) for column in self.words]
        encoded = pa.table(
            [self.nodes, self.counts, *codes], schema=self.kinds(len(codes) - 1)[0]
        )
        rare_rows = [np.flatnonzero(column == RARE) for column in codes]
        symbols = self.symbols.take(
            np.concatenate(
                [column[rows] for column, rows in zip(self.words, rare_rows)]
            )
        )
        rare_words = pa.table(
            [owners([len(rows) for rows in rare_rows]), symbols],
            schema=_RARE_WORDS_SCHEMA,
        )
        messages = exchange.pack(encoded, addresses, sender), exchange.pack(
            rare_words, addresses[np.concatenate(rare_rows)], sender
        )
        return pa.concat_tables(messages)


class Records(NamedTuple):
    """Histories received by a shard: how often each symbol followed a node and the ``older`` symbols (0 if absent)."""

    nodes: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    symbols: EncodedSymbols
    older: list[EncodedSymbols]

    @classmethod
    def unpack(
        cls,
        exchange: ShuffleExchange,
        lexicon: Lexicon,
        max_depth: int,
        messages: pa.Table,
        words: int | None = None,
    ) -> tuple["Records", np.ndarray]:
        """Deserialize histories and their senders. If ``words`` is set, decode only that many leading words."""
        (encoded, senders), (rare_words, _) = (
            exchange.unpack(messages, schema) for schema in Histories.kinds(max_depth)
        )
        nodes, counts, *codes = (column.to_numpy() for column in encoded.columns)
        word_indices, rare_hashes = (column.to_numpy() for column in rare_words.columns)
        symbols, *older = (
            lexicon.decode(column, rare_hashes[word_indices == i])
            for i, column in enumerate(codes[:words])
        )
        return cls(nodes, counts, codes[0], symbols, older), senders

    def parts(
        self, tree: ContextTree, shards: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the partition id, row indices and branch hashes of each non-empty partition of the shard."""
        branches = np.empty(len(self.nodes), np.uint64)
        partition_ids = np.empty(len(self.nodes), np.uint8)
        for start in range(0, len(branches), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            branches[batch] = mix64(
                tree.hashes.take(self.nodes[batch]) + self.older[0][batch]
            )
            partition_ids[batch] = (
                assign_shards(branches[batch], shards * _NUM_PARTITIONS).astype(
                    np.uint8
                )
                % _NUM_PARTITIONS
            )
        return (
            (partition_id, rows, branches[rows])
            for partition_id, rows in enumerate(_group_rows_by_partition(partition_ids))
            if len(rows)
        )


def fit_branches(
    blocks_df: DataFrame,
    block_numbers: BlockNumbers,
    trunk: SuffixTreeModel,
    wave: Wave,
    min_divergence: float,
) -> DataFrame:
    """Evaluate a wave's contexts outside the trunk and return one row per shard that retains any."""
    tree = trunk.tree
    lexicon = trunk.lexicon
    replicas = ShardCopies.serving(trunk.shards, trunk)
    history_exchange = ShuffleExchange(trunk.shards, *Histories.kinds(tree.max_depth))
    request_exchange = ShuffleExchange(int(replicas.offsets[-1]), REQUESTS_SCHEMA)
    response_exchange = ShuffleExchange(trunk.shards, _LEAVE_ONE_OUT_SCHEMA)

    def emit_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, tokens in block_numbers.with_tokens(batches):
            positions = wave.places(tokens)
            histories = Histories.of(
                tree, tokens, positions, tree.deepest(tokens, positions)
            )
            shard_ids = assign_shards(histories.branches, history_exchange.addresses)
            yield from histories.pack(
                history_exchange, lexicon, shard_ids, block_id
            ).to_batches()

    def emit_requests(messages: pa.Table) -> pa.Table:
        records = Records.unpack(
            history_exchange, lexicon, tree.max_depth, messages, words=2
        )[0]
        shard_id = get_group_address(messages)
        requests = _build_trunk_requests(tree, history_exchange.addresses, records)
        return request_exchange.pack(
            requests,
            replicas.addresses(requests["symbol"].to_numpy(), shard_id),
            shard_id,
        )

    def fit_group(messages: pa.Table, responses: pa.Table) -> pa.Table:
        records = Records.unpack(history_exchange, lexicon, tree.max_depth, messages)[0]
        fitted = _fit_shard(
            tree,
            history_exchange.addresses,
            records,
            response_exchange.unpack(responses, _LEAVE_ONE_OUT_SCHEMA)[0],
            min_divergence,
        )
        if not len(fitted[0]):
            return _STORED_SHARD_SCHEMA.empty_table()
        row = (
            get_group_address(messages),
            len(fitted[0]),
            *(compress(table) if len(table) else None for table in fitted),
        )
        return pa.table([[value] for value in row], schema=_STORED_SHARD_SCHEMA)

    grouped_histories = history_exchange.deliver(
        blocks_df.mapInArrow(emit_histories, PARCELS)
    )
    cogrouped = request_exchange.deliver(
        grouped_histories.applyInArrow(emit_requests, PARCELS)
    ).cogroup(group_by_address(replicas.of(trunk.counts), request_exchange.addresses))
    serve_requests = partial(
        _leave_one_out_probabilities, tree, request_exchange, response_exchange
    )
    grouped_responses = response_exchange.deliver(
        cogrouped.applyInArrow(
            lambda asked, stored: serve_requests(asked, stored), PARCELS
        )
    )
    return grouped_histories.cogroup(grouped_responses).applyInArrow(
        fit_group, BRANCHES_SCHEMA
    )


class BranchShard:
    """The retained contexts of a stored shard, indexed once for repeated lookups."""

    def __init__(
        self, tree: ContextTree, lexicon: Lexicon, shards: int, stored: pa.Table
    ):
        contexts = read_stored_records(stored["contexts"], _CONTEXTS_SCHEMA)
        partition_ids, hashes, totals, weight_indices, num_successors = (
            column.to_numpy() for column in contexts.columns
        )
        codes, counts = (
            column.to_numpy()
            for column in read_stored_records(
                stored["followers"], _SUCCESSORS_SCHEMA
            ).columns
        )
        symbols = lexicon.decode(
            codes,
            read_stored_records(stored["rare"], _RARE_SUCCESSORS_SCHEMA)[
                "symbol"
            ].to_numpy(),
        )
        self._tree = tree
        self._shards = shards
        self._parts = []
        for context_rows, successor_rows in zip(
            _group_rows_by_partition(partition_ids),
            _group_rows_by_partition(np.repeat(partition_ids, num_successors)),
        ):
            weights = SMOOTHING_WEIGHTS[weight_indices[context_rows]]
            context_ids = owners(num_successors[context_rows])
            context_index = HashIndex(hashes[context_rows])
            pair_index = HashIndex(
                hashes[context_rows][context_ids] + symbols[successor_rows]
            )
            self._parts.append(
                (
                    context_index,
                    pair_index,
                    totals[context_rows] * weights + 1,
                    counts[successor_rows] * weights[context_ids],
                )
            )

    def refinements(self, records: Records) -> pa.Table:
        """Return the ``own`` and ``inherited`` terms that adjust the trunk probability for each history."""
        results = np.empty((2, len(records.nodes)))
        for partition_id, rows, hashes in records.parts(self._tree, self._shards):
            context_index, pair_index, normalizers, weighted_counts = self._parts[
                partition_id
            ]
            own = np.zeros(len(rows))
            inherited = np.ones(len(rows))
            symbols = records.symbols[rows]
            for step, older in enumerate(records.older):
                hashes = mix64(hashes + older[rows]) if step else hashes
                hits, context_ids = context_index.find(hashes)
                pair_hits, pair_ids = pair_index.find(hashes[hits] + symbols[hits])
                own[hits[pair_hits]] += weighted_counts[pair_ids]
                own[hits] /= normalizers[context_ids]
                inherited[hits] /= normalizers[context_ids]
            results[0][rows], results[1][rows] = own, inherited
        return pa.table(list(results), schema=REFINEMENTS_SCHEMA)


def _group_rows_by_partition(partition_ids: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(partition_ids, kind="stable")
    return np.split(
        order,
        np.searchsorted(
            partition_ids, np.arange(1, _NUM_PARTITIONS, dtype=np.uint8), sorter=order
        ),
    )


def _build_trunk_requests(tree: ContextTree, shards: int, records: Records) -> pa.Table:
    """Build distinct trunk requests, sorted by symbol.

    Symbols that follow a branch only once are skipped because their gain does not depend on the trunk probability.
    """
    repeated_rows = []
    for _, rows, branches in records.parts(tree, shards):
        pairs, order = sort_with_indices(branches + records.symbols[rows])
        is_first, rows = is_run_start(pairs), rows[order]
        repeated_rows.append(
            rows.compress(
                is_first & (~np.roll(is_first, -1) | (records.counts[rows] > 1))
            )
        )
    rows = np.concatenate(repeated_rows)
    symbols, ids = distinct(records.symbols[rows])
    ids, nodes = np.divmod(distinct(tree.pair(ids, records.nodes[rows]))[0], len(tree))
    return pa.table([symbols[ids], nodes], schema=REQUESTS_SCHEMA)


def _fit_shard(
    tree: ContextTree,
    shards: int,
    records: Records,
    responses: pa.Table,
    min_divergence: float,
) -> list[pa.Table]:
    """Fit a shard on all its training histories and return the retained contexts, successors and rare successors."""
    pair_index = HashIndex(responses["pair"].to_numpy())
    leave_one_out_probs = responses["probability"].to_numpy()
    levels = []

    def get_trunk_probs(rows: np.ndarray) -> np.ndarray:
        hits, response_rows = pair_index.find(
            tree.hashes[records.nodes[rows]] + records.symbols[rows]
        )
        probabilities = np.ones(len(rows))
        probabilities[hits] = leave_one_out_probs[response_rows]
        return probabilities

    for partition_id, rows, branches in records.parts(tree, shards):
        for contexts, successors in _select_contexts(
            records, rows, branches, get_trunk_probs, min_divergence
        ):
            levels.append(
                (
                    np.full(len(contexts[0]), partition_id, np.uint8),
                    *contexts,
                    *successors,
                )
            )
    *contexts, codes, counts, rare_hashes = map(np.concatenate, zip(*levels))
    table_specs = (
        (contexts, _CONTEXTS_SCHEMA),
        ([codes, counts], _SUCCESSORS_SCHEMA),
        ([rare_hashes], _RARE_SUCCESSORS_SCHEMA),
    )
    return [pa.table(columns, schema=schema) for columns, schema in table_specs]


class _Level(NamedTuple):
    """The ``contexts`` that occur more than once, with the count of each (context, symbol) pair in ``seen``.

    ``members`` holds record indices grouped by pair, and ``firsts`` holds the start offset of each group. Member ``i``
    belongs to pair ``pairs[i]``.
    """

    contexts: np.ndarray
    owners: np.ndarray
    seen: np.ndarray
    members: np.ndarray
    firsts: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, symbol_ids: np.ndarray, counts: np.ndarray
    ) -> "_Level":
        """Build a level from each record's context hash, symbol id and count."""
        sorted_hashes, order = sort_with_indices(hashes)
        is_context_start = is_run_start(sorted_hashes)
        repeated = np.flatnonzero(
            ~(is_context_start & np.roll(is_context_start, -1)) | (counts[order] > 1)
        )
        is_context_start = is_context_start[repeated]
        members = order[repeated]
        symbol_bits = int(symbol_ids.max()).bit_length()
        keys, order = sort_with_indices(
            (np.cumsum(is_context_start) - 1) << symbol_bits | symbol_ids[members]
        )
        members = members[order]
        is_pair_start = is_run_start(keys)
        pair_starts = np.flatnonzero(is_pair_start)
        pair_ids = np.cumsum(is_pair_start) - 1
        pair_counts = np.bincount(pair_ids, counts[members]).astype(np.int64)
        return cls(
            sorted_hashes[repeated.compress(is_context_start)],
            keys[pair_starts] >> symbol_bits,
            pair_counts,
            members,
            pair_starts,
            pair_ids,
        )


def _select_contexts(
    records: Records,
    rows: np.ndarray,
    hashes: np.ndarray,
    get_trunk_probs: Callable,
    min_divergence: float,
) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Yield the branch contexts that diverge enough from their parents, with their successors, shortest first."""
    symbol_ids = records.codes[rows].astype(np.int64)
    inherited_probs = None
    rare_indices = np.flatnonzero(symbol_ids == RARE)
    symbol_ids[rare_indices] = CODES + distinct(records.symbols[rows[rare_indices]])[1]
    for step in range(1, len(records.older) + 1):
        level = _Level.of(hashes, symbol_ids, records.counts[rows])
        first_members = level.members[level.firsts]
        repeated = np.flatnonzero(level.seen > 1)
        parent_probs = (
            get_trunk_probs(rows[first_members[repeated]])
            if inherited_probs is None
            else inherited_probs[first_members[repeated]]
        )
        totals, context_ids = (
            np.bincount(level.owners, level.seen).astype(np.int64),
            level.owners[repeated],
        )
        has_repeats, is_retained, weight_indices = _evaluate_contexts(
            context_ids, level.seen[repeated], parent_probs, totals, min_divergence
        )
        retained_contexts, retained_pairs = np.flatnonzero(is_retained), np.flatnonzero(
            is_retained[level.owners]
        )
        successor_rows = rows[first_members[retained_pairs]]
        codes = records.codes[successor_rows]
        contexts = [
            column[retained_contexts]
            for column in (
                level.contexts,
                totals,
                weight_indices,
                np.bincount(level.owners),
            )
        ]
        yield contexts, [
            codes,
            level.seen[retained_pairs],
            records.symbols[successor_rows.compress(codes == RARE)],
        ]

        if step == len(records.older):
            return
        older = records.older[step][rows][level.members]
        member_contexts = level.owners[level.pairs]
        extendable = np.flatnonzero(has_repeats[member_contexts] & (older != 0))
        if not len(extendable):
            return
        weights = (
            SMOOTHING_WEIGHTS[weight_indices[context_ids]] * is_retained[context_ids]
        )
        smoothed_probs = np.ones(len(level.seen))
        smoothed_probs[repeated] = (
            (level.seen[repeated] - 1) * weights + parent_probs
        ) / ((totals[context_ids] - 1) * weights + 1)
        members = level.members[extendable]
        inherited_probs = smoothed_probs[level.pairs[extendable]]
        rows = rows[members]
        symbol_ids = symbol_ids[members]
        hashes = mix64(level.contexts[member_contexts[extendable]] + older[extendable])


def _evaluate_contexts(
    context_ids: np.ndarray,
    counts: np.ndarray,
    parent_probs: np.ndarray,
    totals: np.ndarray,
    min_divergence: float,
) -> tuple[np.ndarray, ...]:
    """Return whether each context has a repeated successor, whether it is retained, and the index of its best weight.

    The input contains only repeated successors. Without one, a held-out occurrence has no match, so no weight improves
    the leave-one-out likelihood of that context or any longer one. With a single successor, the largest weight is best.
    """
    has_repeats = np.zeros(len(totals), bool)
    best_gains = np.zeros(len(totals))
    weight_indices = np.zeros(len(totals), np.uint8)
    has_repeats[context_ids], ratios, is_only_successor = (
        True,
        (counts - 1) / parent_probs,
        counts == totals[context_ids],
    )
    max_weight = SMOOTHING_WEIGHTS[0]
    best_gains[context_ids] = counts * np.log1p(
        ratios * max_weight
    ) - counts * np.log1p((counts - 1) * max_weight)

    context_ids, counts, ratios = (
        column.compress(~is_only_successor) for column in (context_ids, counts, ratios)
    )
    is_first = is_run_start(context_ids)
    nodes = context_ids.compress(is_first)
    group_ids = np.cumsum(is_first) - 1
    occurrences = totals[nodes].astype(float)
    gains = np.empty((len(SMOOTHING_WEIGHTS), len(nodes)))
    for gain, weight in zip(gains, SMOOTHING_WEIGHTS):
        gain[:] = np.bincount(group_ids, counts * np.log1p(ratios * weight), len(nodes))
        gain -= occurrences * np.log1p((occurrences - 1) * weight)
    best_gains[nodes], weight_indices[nodes] = gains.max(axis=0), gains.argmax(axis=0)
    return has_repeats, best_gains / totals >= min_divergence, weight_indices


def _leave_one_out_probabilities(
    tree: ContextTree,
    out: ShuffleExchange,
    back: ShuffleExchange,
    asked: pa.Table,
    stored: pa.Table,
) -> pa.Table:
    if not len(asked):
        return asked
    requests, senders = out.unpack(asked, REQUESTS_SCHEMA)
    pairs = tree.hashes[requests["node"].to_numpy()] + requests["symbol"].to_numpy()
    responses = pa.table(
        [pairs, query_trunk(tree, stored["counts"], requests, left_out=1)[1]],
        schema=_LEAVE_ONE_OUT_SCHEMA,
    )
    return back.pack(responses, senders, get_group_address(asked))
