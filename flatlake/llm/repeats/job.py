"""Exact substring deduplication using longest previous factors over a sharded suffix array.

1. Count anchors (see ``fragments``) in each block of documents, then sum the counts in the shards. A suffix whose
   anchor occurs only once in the corpus cannot match and is never shuffled.
2. Sort the remaining candidate suffixes within each block and resolve matches locally where possible. A block emits
   roughly one copy of a passage, however many it contains. The windows of a hot anchor are spread across all shards.
3. Sort the suffixes in each shard and compute the longest previous factors from the suffix array. A suffix's
   position is its document ID, so only earlier documents count as matches.
4. Remove the spans covered by sufficiently long factors from each block.

Hashes are used only for partitioning. Matching compares bytes, so collisions affect performance but not correctness.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from flatlake.llm.arrays import (
    to_list_array,
    is_run_start,
    lengths_to_offsets,
    slice_by_size,
)
from flatlake.llm.parcels import (
    BLOCK_BYTES,
    PARCELS,
    Blocks,
    ShuffleExchange,
    get_group_address,
)
from flatlake.llm.repeats.fragments import SPANS_SCHEMA, Fragmenter, assign_shards
from flatlake.llm.texts import Bytes

MIN_LENGTH = 50

# Anchors with at least this many fragments are split so that each suffix array fits in a single task.
HOT_ANCHOR_THRESHOLD = 10_000

_RESULTS_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, length: long>>, kept binary"
_ANCHOR_COUNTS_SCHEMA = pa.schema({"key": pa.uint32(), "count": pa.int32()})
_ANCHOR_STATUS_SCHEMA = pa.schema({"shared": pa.bool_(), "crowded": pa.bool_()})

_FRAGMENT_EXTRACT_BATCH_SIZE = 2**14
_FRAGMENT_SORT_BATCH_SIZE = 2**9


def find_repeats(
    docs_df: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find all bytes covered by a ``min_length``-byte substring that also occurs in a document with a smaller ID.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (maximal removed ranges of the UTF-8 text) and ``kept`` (the remaining
    bytes). Substrings are matched against the original input and never cross document boundaries. With
    ``whole_characters``, a character is removed if any of its bytes is. ``block_bytes`` and ``crowd`` (the hot anchor
    threshold) do not affect the result.

    Null text is treated as empty, and texts are never truncated. Rows with the same ID are all retained and are not
    deduplicated against each other. Null IDs sort last. Empty input returns no rows, and result columns overwrite
    input columns of the same name.
    """
    if not 1 <= min_length <= 10_000:
        raise ValueError("min_length must be from 1 to 10,000 bytes")
    blocks = Blocks(docs_df, _RESULTS_SCHEMA, block_bytes)
    fragmenter = Fragmenter(min_length, shards=blocks.count)
    exchange = ShuffleExchange(
        blocks.count,
        _ANCHOR_COUNTS_SCHEMA,
        _ANCHOR_STATUS_SCHEMA,
        fragmenter.schema,
        SPANS_SCHEMA,
    )

    anchor_counts = exchange.deliver(
        blocks.send(partial(_count_anchors, fragmenter, exchange))
    )
    anchor_statuses = exchange.deliver(
        anchor_counts.applyInArrow(
            lambda group: _classify_anchors(crowd, exchange, group), PARCELS
        )
    )
    fragments = exchange.deliver(
        blocks.receive(
            anchor_statuses, partial(_send_fragments, fragmenter, exchange), PARCELS
        )
    )
    spans = exchange.deliver(
        fragments.applyInArrow(
            lambda group: _match_shard(fragmenter, exchange, group), PARCELS
        )
    )
    return blocks.finish(spans, partial(_remove_spans, whole_characters, exchange))


def remove_repeats(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, aligned to character boundaries, preserving the input columns.

    Documents whose text is removed entirely are dropped. Null and empty texts are left unchanged.
    """
    temp_columns = [
        f"_{i}" if name not in ("doc_id", "text") else name
        for i, name in enumerate(docs_df.columns)
    ]
    repeats_df = find_repeats(
        docs_df.toDF(*temp_columns),
        min_length,
        whole_characters=True,
        block_bytes=block_bytes,
    )
    is_unchanged = col("n_removed") == 0
    return (
        repeats_df.filter(is_unchanged | (col("n_removed") < col("n_bytes")))
        .withColumn(
            "text",
            when(is_unchanged, col("text")).otherwise(col("kept").cast("string")),
        )
        .select(*temp_columns)
        .toDF(*docs_df.columns)
    )


def _get_text_bytes(block: pa.Table) -> Bytes:
    return Bytes.of(block["text"].combine_chunks())


def _count_anchors(
    cutter: Fragmenter, post: ShuffleExchange, block: pa.Table
) -> pa.Table:
    anchors, counts = np.unique(
        cutter.runs(_get_text_bytes(block)).anchors, return_counts=True
    )
    records = pa.table(
        [anchors.astype(np.uint32), counts], schema=_ANCHOR_COUNTS_SCHEMA
    )
    return post.pack(records, assign_shards(anchors), get_group_address(block))


def _classify_anchors(
    crowd: int, post: ShuffleExchange, received: pa.Table
) -> pa.Table:
    """Flag shared and hot anchors by corpus-wide count. Each block gets its flags in the order it sent the anchors."""
    records, senders = post.unpack(received, _ANCHOR_COUNTS_SCHEMA)
    key_indices = records["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, records["count"].to_numpy())[key_indices]
    return post.pack(
        pa.table([totals > 1, totals >= crowd], schema=_ANCHOR_STATUS_SCHEMA),
        senders,
        get_group_address(received),
    )


def _send_fragments(
    cutter: Fragmenter, post: ShuffleExchange, block: pa.Table, received: pa.Table
) -> pa.Table:
    """Route unresolved fragments to their shards and locally resolved spans to this block's own address."""
    texts = _get_text_bytes(block)
    block_id = get_group_address(block)
    doc_ids = (
        block["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    )
    runs, (anchor_statuses, _) = cutter.runs(texts), post.unpack(
        received, _ANCHOR_STATUS_SCHEMA
    )
    order = np.argsort(runs.anchors)
    is_new_anchor = is_run_start(runs.anchors[order])
    hot_anchors = runs.anchors[
        order[is_new_anchor][anchor_statuses["crowded"].to_numpy()]
    ]
    shared_indices = order[
        anchor_statuses["shared"].to_numpy()[np.cumsum(is_new_anchor) - 1]
    ]

    outgoing = []
    resolved_spans = [SPANS_SCHEMA.empty_table()]
    for offset in range(0, len(shared_indices), _FRAGMENT_EXTRACT_BATCH_SIZE):
        batch = cutter.fragments(
            runs.take(shared_indices[offset : offset + _FRAGMENT_EXTRACT_BATCH_SIZE]),
            texts,
            doc_ids,
        )
        batch, spans = _resolve_local_matches(cutter, batch)
        is_hot = np.isin(batch["anchor"].to_numpy(), hot_anchors)
        window_fragments, window_spans = _resolve_local_matches(
            cutter, cutter.single_windows(batch.filter(is_hot))
        )
        batch = pa.concat_tables([batch.filter(~is_hot), window_fragments])
        outgoing.append(
            post.pack(batch, assign_shards(batch["anchor"].to_numpy()), block_id)
        )
        resolved_spans += [spans, window_spans]
    spans = pa.concat_tables(resolved_spans)
    return pa.concat_tables(
        [*outgoing, post.pack(spans, np.full(len(spans), block_id), block_id)]
    )


def _resolve_local_matches(
    cutter: Fragmenter, fragments: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return the unresolved fragments and the spans of those whose windows all have an earlier local match."""
    anchors = fragments["anchor"].to_numpy()
    order = np.argsort(anchors, kind="stable")
    is_repeated_anchor = ~is_run_start(anchors[order])
    candidate_indices = order[is_repeated_anchor | np.roll(is_repeated_anchor, -1)]
    match_mask = np.zeros((len(fragments), cutter.max_windows), bool)
    for offset in range(0, len(candidate_indices), _FRAGMENT_SORT_BATCH_SIZE):
        row_indices = candidate_indices[offset : offset + _FRAGMENT_SORT_BATCH_SIZE]
        match_mask[row_indices] = cutter.matches(fragments.take(row_indices))
    is_resolved = match_mask.sum(axis=1) == fragments["windows"].to_numpy()
    return (
        fragments.filter(~is_resolved),
        cutter.spans(fragments.filter(is_resolved), match_mask[is_resolved])[0],
    )


def _match_shard(
    cutter: Fragmenter, post: ShuffleExchange, received: pa.Table
) -> pa.Table:
    """Find a shard's duplicate spans and route them to their blocks. Each suffix array covers whole anchor groups."""
    fragments, senders = post.unpack(received, cutter.schema)
    anchors = fragments["anchor"].to_numpy()
    order = np.argsort(anchors)
    bounds = np.append(np.flatnonzero(is_run_start(anchors[order])), len(order))
    match_mask = np.zeros((len(fragments), cutter.max_windows), bool)
    for anchor_slice in slice_by_size(bounds, _FRAGMENT_SORT_BATCH_SIZE):
        row_indices = order[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        match_mask[row_indices] = cutter.matches(fragments.take(row_indices))
    (shard_spans, row_indices), (resolved_spans, resolved_senders) = cutter.spans(
        fragments, match_mask
    ), post.unpack(received, SPANS_SCHEMA)
    return post.pack(
        pa.concat_tables([shard_spans, resolved_spans]),
        np.append(senders[row_indices], resolved_senders),
        get_group_address(received),
    )


def _remove_spans(
    whole_characters: bool, post: ShuffleExchange, block: pa.Table, received: pa.Table
) -> pa.Table:
    texts, (spans, _) = _get_text_bytes(block), post.unpack(received, SPANS_SCHEMA)
    starts = spans["start"].to_numpy()
    starts, ends = np.sort(starts), np.sort(starts + spans["length"].to_numpy())
    if whole_characters:
        starts = _align_to_char_boundary(texts, starts, -1)
        ends = _align_to_char_boundary(texts, ends, 1)

    doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    is_new_span = is_run_start(doc_indices) | (starts > np.roll(ends, 1))
    doc_indices = doc_indices[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_removed = np.bincount(doc_indices, ends - starts, len(block)).astype(np.int64)
    doc_spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[doc_indices], ends - starts], ["start", "length"]
    )
    return pa.table(
        {
            "n_bytes": texts.lengths,
            "n_removed": n_removed,
            "spans": to_list_array(
                doc_spans, np.bincount(doc_indices, minlength=len(block))
            ),
            "kept": Bytes(
                texts.data[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
            ).to_arrow(),
        }
    )


def _align_to_char_boundary(
    texts: Bytes, positions: np.ndarray, step: int
) -> np.ndarray:
    """Shift byte positions past up to three UTF-8 continuation bytes without crossing a text boundary."""
    for _ in range(3):
        is_continuation = (
            texts.data.take(positions, mode="clip") & 0xC0 == 0x80
        ) & ~np.isin(positions, texts.offsets)
        positions = positions + step * is_continuation
    return positions
