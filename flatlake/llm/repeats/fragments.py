"""Shard the suffixes of a corpus so that suffixes with a long common prefix are co-located.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* (minimizer) is the minimum hash of its
substrings of half that length. Equal windows have equal anchors. So do most adjacent windows, which allows a run of
them to be shuffled as a single text *fragment* instead of individually.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flatlake.llm.arrays import (
    to_list_array,
    is_run_start,
    mix64,
    owners,
    ragged_range,
    window_hashes,
    sliding_window_min,
)
from flatlake.llm.repeats.factors import to_fixed_size_binary, longest_previous_factors
from flatlake.llm.texts import Bytes

# Byte ranges within a block.
SPANS_SCHEMA = pa.schema({"start": pa.int64(), "length": pa.int32()})

_HASH_BATCH_SIZE = 2**15


class Runs(NamedTuple):
    """Runs of adjacent windows that share an anchor, with each run's start offset in the block and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def take(self, indices: np.ndarray) -> "Runs":
        """Return the runs at the given indices."""
        return Runs(*(column[indices] for column in self))


def assign_shards(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's shard ID, its upper 32 bits. The lower 32 bits are a near-unique key within the shard."""
    return anchors >> 32


@dataclass(frozen=True)
class Fragmenter:
    """Splits texts into fragments of ``length``-byte windows and finds matches between fragments."""

    length: int
    shards: int

    @property
    def max_windows(self) -> int:
        """Maximum number of windows that can contain a single occurrence of an anchor."""
        return self.length - self._anchor_bytes + 1

    @property
    def schema(self) -> pa.Schema:
        """Fragment schema. ``text`` is zero-padded; ``starts`` lists its block offsets, all within one document."""
        text = pa.binary(self._text_bytes)
        starts = pa.list_(pa.int64())
        return pa.schema(
            dict(
                anchor=pa.int64(),
                doc=pa.int64(),
                windows=pa.int16(),
                text=text,
                starts=starts,
            )
        )

    def runs(self, texts: Bytes) -> Runs:
        """Group windows into runs. Each window that does not cross a text boundary belongs to exactly one run."""
        batches = [
            self._runs_from(texts, offset)
            for offset in range(0, len(texts.data) + 1, _HASH_BATCH_SIZE)
        ]
        return Runs(*map(np.concatenate, zip(*batches)))

    def fragments(self, runs: Runs, texts: Bytes, doc_ids: np.ndarray) -> pa.Table:
        """Build a fragment table by extracting the text of each run."""
        text = texts.data.take(
            runs.starts[:, None] + np.arange(self._text_bytes), mode="clip"
        )
        return self._table(
            runs,
            doc_ids[np.searchsorted(texts.offsets, runs.starts, "right") - 1],
            text,
        )

    def single_windows(self, fragments: pa.Table) -> pa.Table:
        """Explode into one fragment per window, anchored by a hash of the full window, to redistribute hot anchors."""
        row_indices, window_offsets, windows = self._windows(fragments)
        text = np.pad(windows, ((0, 0), (0, self._text_bytes - self.length)))
        weights = mix64(np.arange(1, self.length + 1, dtype=np.uint64))
        anchors = self._anchors(np.einsum("ij,j->i", windows, weights))
        parent_indices, starts = _expand_start_offsets(fragments, row_indices)
        window_starts = to_list_array(
            starts + window_offsets[parent_indices],
            np.bincount(parent_indices, minlength=len(row_indices)),
        )
        columns = [
            anchors,
            fragments["doc"].take(row_indices),
            np.ones(len(row_indices), np.int16),
            to_fixed_size_binary(text),
            window_starts,
        ]
        return pa.table(columns, schema=self.schema)

    def matches(self, fragments: pa.Table) -> np.ndarray:
        """Return a mask, one row per fragment, of the windows that also occur in a fragment of an earlier document."""
        row_indices, window_offsets, windows = self._windows(fragments)
        doc_ranks = np.unique(fragments["doc"].to_numpy(), return_inverse=True)[1]
        match_mask = np.zeros((len(fragments), self.max_windows), bool)
        match_mask[row_indices, window_offsets] = (
            longest_previous_factors(windows, doc_ranks[row_indices]) >= self.length
        )
        return match_mask

    def spans(
        self, fragments: pa.Table, match_mask: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        """Return the byte ranges covered by matched windows and the index of each range's source fragment."""
        row_indices, edges = np.nonzero(
            np.diff(match_mask, axis=1, prepend=False, append=False)
        )
        row_indices = row_indices[::2]
        span_offsets = edges[::2]
        lengths = edges[1::2] - edges[::2] + self.length - 1
        parent_indices, starts = _expand_start_offsets(fragments, row_indices)
        return (
            pa.table(
                [starts + span_offsets[parent_indices], lengths[parent_indices]],
                schema=SPANS_SCHEMA,
            ),
            row_indices[parent_indices],
        )

    @property
    def _anchor_bytes(self) -> int:
        return max((self.length - 1) // 2, 1)

    @property
    def _text_bytes(self) -> int:
        return self.length + self.max_windows - 1

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.shards << 32)).astype(np.int64)

    def _runs_from(self, texts: Bytes, offset: int) -> Runs:
        data = texts.data[offset : offset + _HASH_BATCH_SIZE + self.length - 1]
        min_hashes = sliding_window_min(
            window_hashes(data, self._anchor_bytes), self.max_windows
        )
        start_mask = is_run_start(min_hashes)
        start_mask[
            texts.offsets[
                slice(
                    *np.searchsorted(texts.offsets, [offset, offset + len(min_hashes)])
                )
            ]
            - offset
        ] = True
        starts = np.flatnonzero(start_mask)
        text_ends = (
            texts.offsets[np.searchsorted(texts.offsets, offset + starts, "right")]
            - offset
        )
        window_counts = np.minimum(
            np.diff(starts, append=len(min_hashes)),
            text_ends - self.length + 1 - starts,
        ).clip(0)

        # Split long runs: periodic text can keep the same anchor for more windows than fit in one fragment.
        split_counts = -(-window_counts // self.max_windows)
        run_indices = owners(split_counts)
        split_offsets = ragged_range(0, split_counts) * self.max_windows
        sizes = np.minimum(
            window_counts[run_indices] - split_offsets, self.max_windows
        ).astype(np.int16)
        return Runs(
            self._anchors(min_hashes[starts[run_indices]]),
            offset + starts[run_indices] + split_offsets,
            sizes,
        )

    def _table(self, runs: Runs, doc_ids: np.ndarray, text: np.ndarray) -> pa.Table:
        """Build the fragment table, merging identical fragments within a document since they have the same matches."""
        text *= np.arange(self._text_bytes, dtype=np.int16) < runs.windows[:, None] + (
            self.length - 1
        )
        fragments = pa.table(
            [
                runs.anchors,
                doc_ids,
                runs.windows,
                to_fixed_size_binary(text),
                runs.starts,
            ],
            self.schema.names,
        )
        distinct = fragments.group_by(
            self.schema.names[:-1], use_threads=False
        ).aggregate([("starts", "list")])
        return distinct.rename_columns(self.schema.names)

    def _windows(
        self, fragments: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's fragment index, offset within the fragment, and bytes."""
        window_counts = fragments["windows"].to_numpy()
        text = Bytes.of(fragments["text"].combine_chunks()).data.reshape(
            len(fragments), self._text_bytes
        )
        row_indices = owners(window_counts)
        window_offsets = ragged_range(0, window_counts)
        return (
            row_indices,
            window_offsets,
            sliding_window_view(text, self.length, axis=1)[row_indices, window_offsets],
        )


def _expand_start_offsets(
    fragments: pa.Table, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the selected fragments' ``starts``, returning parent indices into ``row_indices`` and the offsets."""
    start_lists = fragments["starts"].take(row_indices).combine_chunks()
    return (
        pc.list_parent_indices(start_lists).to_numpy(),
        start_lists.flatten().to_numpy(),
    )
