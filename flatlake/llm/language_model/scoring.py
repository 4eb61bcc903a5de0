"""Score texts against counts that are too large to fit in a single task.

Each block of documents finds every token's trunk state, sends the shards one request per distinct (state, token)
pair, and aggregates the responses by document. Shards with frequent words are queried by every block, so they are
replicated until each replica has about the same load as any other shard. If a token's context extends beyond the
trunk, its branch shard is also queried for the adjustment that longer contexts make to the trunk probability.

Tokens are processed one wave at a time, and each document's results are summed across waves.
"""

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    posexplode,
    raise_error,
    unhex,
    xxhash64,
)

from flatlake.llm.arrays import is_run_start
from flatlake.llm.language_model.branches import (
    REFINEMENTS_SCHEMA,
    BranchShard,
    Histories,
    Records,
)
from flatlake.llm.language_model.grouping import distinct
from flatlake.llm.language_model.lexicon import Lexicon
from flatlake.llm.language_model.model import (
    REQUESTS_SCHEMA,
    ShardCopies,
    SuffixTreeModel,
    read_stored_records,
    query_trunk,
)
from flatlake.llm.language_model.tree import ROOT, ContextTree, Tokens
from flatlake.llm.language_model.waves import (
    BlockNumbers,
    Wave,
    estimate_block_count,
    plan_balanced_waves,
    stored_blocks,
    choose_task_count,
)
from flatlake.llm.parcels import (
    BLOCK_BYTES,
    PARCELS,
    ShuffleExchange,
    get_group_address,
    group_by_address,
    compress,
)
from flatlake.sources.scratch import materialize_and_release

_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_PARTIAL_SCORES_SCHEMA = "block long, place long, n_tokens long, n_known long, base_score double, score double"
_RESPONSES_SCHEMA = pa.schema({"count": pa.int64(), "probability": pa.float64()})

# Each token's text index, trunk request index and branch request index (-1 if it has no history).
_REQUESTERS_SCHEMA = pa.schema(
    {"text": pa.int32(), "pair": pa.int32(), "history": pa.int32()}
)

# A block's requesters as one opaque value, passed back with the responses so the block itself is never shuffled.
_REQUEST_MANIFEST_SCHEMA = pa.schema({"askers": pa.binary()})

_MESSAGE_BATCH_BYTES = 2**23


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add each text's log10 probability as ``score``, predicting every token from its longest retained context.

    Also adds ``n_tokens``, ``n_known`` (the number of those tokens seen in training) and ``base_score`` (the unigram
    log10 probability).

    A null or empty text is scored as just the end-of-text token, and long texts are never truncated. Rows with null or
    duplicate ids are scored normally. Empty input returns no rows, and input columns with the same names as the
    result columns are overwritten.

    Scores are computed eagerly and joined to ``docs``. Reading the result raises an error if ``docs`` then contains
    ids or texts other than those scored.
    """
    docs = docs.drop(*_RESULT_COLUMNS).withColumn("text", col("text").cast("string"))
    join_key = unhex(md5(concat_ws(" ", xxhash64("doc_id").cast("string"), "text")))
    key_col = f"key_{uuid.uuid4().hex}"
    scores_df = _compute_scores_by_key(
        docs.select("text", join_key.alias("key")), model, block_bytes
    ).withColumnRenamed("key", key_col)
    input_changed_error = raise_error(
        lit("the documents changed after they were scored")
    )
    joined_df = (
        docs.withColumn(key_col, join_key)
        .join(scores_df, key_col, "left")
        .drop(key_col)
    )
    return joined_df.withColumns(
        {column: coalesce(column, input_changed_error) for column in _RESULT_COLUMNS}
    )


def _compute_scores_by_key(
    texts_df: DataFrame, model: SuffixTreeModel, block_bytes: int
) -> DataFrame:
    with stored_blocks(texts_df, block_bytes) as blocks_df:
        block_numbers = BlockNumbers.of(blocks_df)
        response_exchange = ShuffleExchange(
            max(block_numbers.blocks, 1),
            _RESPONSES_SCHEMA,
            REFINEMENTS_SCHEMA,
            _REQUEST_MANIFEST_SCHEMA,
        )
        partial_dfs = []
        target_waves = max(
            estimate_block_count(block_numbers.tokens, block_bytes), len(model.waves)
        )
        for wave in plan_balanced_waves(
            model.lexicon.hashes, model.lexicon.shares, target_waves
        ):
            num_blocks = estimate_block_count(
                block_numbers.tokens * wave.share, block_bytes
            )
            scores_df = _score_wave(
                blocks_df.drop("keys"),
                block_numbers,
                model,
                wave,
                num_blocks,
                response_exchange,
            )
            partial_dfs.append(materialize_and_release(scores_df, "partial-scores"))

        def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"block": block_numbers.in_batch(batch), "keys": batch["keys"]}
                )

        keys_df = blocks_df.select("task", "nth", "keys").mapInArrow(
            extract_keys, "block long, keys array<binary>"
        )
        grouped_scores = reduce(DataFrame.unionByName, partial_dfs).groupBy(
            "block", "place"
        )
        scores_df = grouped_scores.agg(
            *(F.sum(column).alias(column) for column in _RESULT_COLUMNS)
        )
        keyed_df = scores_df.join(
            keys_df.select("block", posexplode("keys").alias("place", "key")),
            ["block", "place"],
        )
        return materialize_and_release(
            keyed_df.select("key", *_RESULT_COLUMNS).dropDuplicates(["key"]), "scores"
        )


def _score_wave(
    blocks_df: DataFrame,
    block_numbers: BlockNumbers,
    model: SuffixTreeModel,
    wave: Wave,
    num_blocks: int,
    response_exchange: ShuffleExchange,
) -> DataFrame:
    """Compute partial scores per text, keyed by ``block`` and ``place``, for a wave of ``num_blocks`` token blocks."""
    tree = model.tree
    lexicon = model.lexicon
    num_shards = model.shards
    replicas = ShardCopies.serving(num_blocks, model)
    num_tasks = choose_task_count(blocks_df.sparkSession, num_blocks)
    request_exchange = ShuffleExchange(
        int(replicas.offsets[-1]),
        REQUESTS_SCHEMA,
        _REQUEST_MANIFEST_SCHEMA,
        *Histories.kinds(tree.max_depth),
    )
    shards_df = model.counts.unionByName(
        model.branches.filter(wave.overlaps), allowMissingColumns=True
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, tokens in block_numbers.with_tokens(batches):
            positions = wave.places(tokens)
            if len(positions):
                yield from _build_requests(
                    tree,
                    lexicon,
                    replicas,
                    request_exchange,
                    tokens,
                    positions,
                    block_id,
                ).to_batches()

    def serve_requests(messages: pa.Table, shard_data: pa.Table) -> pa.Table:
        return (
            _serve_shard_requests(
                tree,
                lexicon,
                num_shards,
                request_exchange,
                response_exchange,
                messages,
                shard_data,
            )
            if len(messages)
            else messages
        )

    grouped_requests = request_exchange.deliver(
        blocks_df.coalesce(num_tasks).mapInArrow(emit_requests, PARCELS)
    )
    responses_df = grouped_requests.cogroup(
        group_by_address(replicas.of(shards_df), request_exchange.addresses)
    ).applyInArrow(serve_requests, PARCELS)
    return response_exchange.deliver(responses_df, tasks=num_tasks).applyInArrow(
        lambda messages: _aggregate_scores(tree, response_exchange, messages),
        _PARTIAL_SCORES_SCHEMA,
    )


def _build_requests(
    tree: ContextTree,
    lexicon: Lexicon,
    replicas: ShardCopies,
    request_exchange: ShuffleExchange,
    tokens: Tokens,
    positions: np.ndarray,
    block_id: int,
) -> pa.Table:
    nodes = tree.deepest(tokens, positions)
    histories = Histories.of(tree, tokens, positions, nodes)
    pairs, pair_ids = distinct(tree.pair(tokens.ids[positions], tree.states(nodes)))
    ids, states = np.divmod(pairs, len(tree))
    symbols = tokens.symbols[ids]
    requesters = pa.table(
        [tokens.texts_at(positions), pair_ids, histories.rows],
        schema=_REQUESTERS_SCHEMA,
    )
    messages = [
        request_exchange.pack(
            pa.table([symbols, states], schema=REQUESTS_SCHEMA),
            replicas.addresses(symbols, block_id),
            block_id,
        ),
        histories.pack(
            request_exchange,
            lexicon,
            replicas.addresses(histories.branches, block_id),
            block_id,
        ),
        request_exchange.pack(
            pa.table([[compress(requesters)]], schema=_REQUEST_MANIFEST_SCHEMA),
            np.array([block_id % request_exchange.addresses]),
            block_id,
        ),
    ]
    return pa.concat_tables(messages)


def _serve_shard_requests(
    tree: ContextTree,
    lexicon: Lexicon,
    num_shards: int,
    request_exchange: ShuffleExchange,
    response_exchange: ShuffleExchange,
    messages: pa.Table,
    shard_data: pa.Table,
) -> pa.Table:
    """Build a shard's responses. Histories are unpacked in batches because they are much larger once deserialized."""
    address = get_group_address(messages)
    responses = [
        _serve_trunk_requests(
            tree, request_exchange, response_exchange, messages, shard_data
        )
    ]
    branch_shard = BranchShard(tree, lexicon, num_shards, shard_data)
    for batch in request_exchange.batches(messages, _MESSAGE_BATCH_BYTES):
        records, senders = Records.unpack(
            request_exchange, lexicon, tree.max_depth, batch
        )
        responses += [
            response_exchange.pack(branch_shard.refinements(records), senders, address),
            response_exchange.pack(
                *request_exchange.unpack(batch, _REQUEST_MANIFEST_SCHEMA), address
            ),
        ]
    return pa.concat_tables(responses)


def _serve_trunk_requests(
    tree: ContextTree,
    request_exchange: ShuffleExchange,
    response_exchange: ShuffleExchange,
    messages: pa.Table,
    shard_data: pa.Table,
) -> pa.Table:
    requests, senders = request_exchange.unpack(messages, REQUESTS_SCHEMA)
    responses = pa.table(
        query_trunk(tree, shard_data["counts"], requests), schema=_RESPONSES_SCHEMA
    )
    return response_exchange.pack(responses, senders, get_group_address(messages))


def _aggregate_scores(
    tree: ContextTree, response_exchange: ShuffleExchange, messages: pa.Table
) -> pa.Table:
    requesters = read_stored_records(
        response_exchange.unpack(messages, _REQUEST_MANIFEST_SCHEMA)[0]["askers"],
        _REQUESTERS_SCHEMA,
    )
    text_ids, pair_ids, history_ids = (
        column.to_numpy().astype(np.int64) for column in requesters.columns
    )
    counts, trunk_probs = (
        column.to_numpy()
        for column in response_exchange.unpack(messages, _RESPONSES_SCHEMA)[0].columns
    )
    own, inherited = (
        column.to_numpy()
        for column in response_exchange.unpack(messages, REFINEMENTS_SCHEMA)[0].columns
    )
    unigram_probs = (counts + 1) / (tree.totals[ROOT] + tree.vocabulary + 1)
    probabilities = (
        np.append(own, 0)[history_ids]
        + np.append(inherited, 1)[history_ids] * trunk_probs[pair_ids]
    )
    text_starts = np.flatnonzero(is_run_start(text_ids))
    return pa.table(
        {
            "block": np.full(len(text_starts), get_group_address(messages)),
            "place": text_ids[text_starts],
            "n_tokens": np.diff(text_starts, append=len(text_ids)),
            "n_known": np.add.reduceat(np.minimum(counts, 1)[pair_ids], text_starts),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[pair_ids], text_starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), text_starts),
        }
    )
