"""Feature selection: find the byte windows least likely to occur in another text by chance.

Each 64-byte window is assigned an entropy class, and classes are ranked by their rarity in the corpus. The rarest of
every 64 consecutive windows gets a vote, and windows with at least 16 votes become features. Selection depends only on
nearby bytes, so a shared passage yields the same features regardless of its position.

Short texts and passages cannot share a 64-byte window, so 16-byte features are also selected from every text in the
same way, with a threshold of 4 votes out of 16.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from flatlake.llm.arrays import is_run_start, mix64, ragged_range, sliding_window_min
from flatlake.llm.texts import Bytes, text_slices, sanitize_text

WINDOW = 64
MIN_VOTES = 16
SHORT_WINDOW = 16
SHORT_MIN_VOTES = 4
_WINDOW_WIDTHS = (WINDOW, SHORT_WINDOW)

# Entropy is quantized to thousandths of a window's maximum. A sentinel class marks positions where no window starts.
MAX_ENTROPY_CLASS = 1_000
_NO_WINDOW = MAX_ENTROPY_CLASS + 1

# Windows outside these classes are padding, separator lines or tables, which unrelated texts share. They rank last.
_INFORMATIVE_CLASSES = range(101, 991)

# The increase in ``sum(c * log2(c))`` when a byte's count ``c`` grows by one. Fixed-point integers keep sums exact.
_FIXED_POINT_SCALE = 1_024
_ENTROPY_INCREMENTS = np.diff(
    [
        round(count * np.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(WINDOW + 1)
    ]
)


@dataclass(frozen=True)
class Rarity:
    """Entropy class ranks per window width, rarest first. Only digests built with the same ranks are comparable."""

    ranks: tuple[int, ...]
    short_ranks: tuple[int, ...]

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and 64-bit hash of each feature, ordered by document and position.

        Features are deduplicated per document, and every document has at least one of each width.
        """
        long_features = _select_features(texts, WINDOW, MIN_VOTES, self.ranks)
        short_features = _select_features(
            texts, SHORT_WINDOW, SHORT_MIN_VOTES, self.short_ranks
        )
        doc_indices, starts, hashes = map(
            np.concatenate, zip(long_features, short_features)
        )
        order = np.argsort(doc_indices << 32 | starts, kind="stable")
        doc_indices = doc_indices[order]
        hashes = hashes[order]
        unique_indices = np.sort(
            np.unique(hashes + doc_indices.astype(np.uint64), return_index=True)[1]
        )
        return doc_indices[unique_indices], hashes[unique_indices]


def fit_rarity(docs_df: DataFrame) -> Rarity:
    """Rank entropy classes by frequency over all windows in the ``text`` column, breaking ties by lower entropy.

    Null text is treated as empty, duplicate rows are all counted, and the input may be empty.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(_WINDOW_WIDTHS), _NO_WINDOW + 1), np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                for row, width in zip(counts, _WINDOW_WIDTHS):
                    row += np.bincount(
                        compute_entropy_classes(_pad_to_window(texts, width), width),
                        minlength=len(row),
                    )
        rows, classes = np.nonzero(counts[:, :_NO_WINDOW])
        yield pa.record_batch(
            {
                "width": np.take(_WINDOW_WIDTHS, rows),
                "class": classes,
                "windows": counts[rows, classes],
            }
        )

    texts_df = docs_df.select(sanitize_text("text").alias("text"))
    grouped = texts_df.mapInArrow(
        count_classes, "width long, class long, windows long"
    ).groupBy("width", "class")
    counts = {
        (width, entropy_class): count
        for width, entropy_class, count in grouped.sum("windows").collect()
    }

    def rank_classes(width: int) -> tuple[int, ...]:
        order = sorted(
            range(MAX_ENTROPY_CLASS + 1),
            key=lambda c: (c not in _INFORMATIVE_CLASSES, counts.get((width, c), 0)),
        )
        return tuple(np.argsort(order).tolist())

    return Rarity(*map(rank_classes, _WINDOW_WIDTHS))


def compute_entropy_classes(texts: Bytes, width: int = WINDOW) -> np.ndarray:
    """Compute the entropy class of the window starting at each byte. Texts must be at least ``width`` bytes long.

    Entropy is updated incrementally as the window slides. The change depends only on the number of identical bytes
    in the window before the incoming byte and after the outgoing byte.
    """
    data = texts.data
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, width):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_equal
        matches_after[:-lag] += is_equal
    deltas = _ENTROPY_INCREMENTS.take(matches_before)
    deltas[width:] -= _ENTROPY_INCREMENTS.take(matches_after[:-width])
    classes = np.roll(
        MAX_ENTROPY_CLASS
        - np.cumsum(deltas) * MAX_ENTROPY_CLASS // _ENTROPY_INCREMENTS[:width].sum(),
        1 - width,
    )
    classes[
        ragged_range(
            texts.offsets[1:] - width + 1, np.full(len(texts.lengths), width - 1)
        )
    ] = _NO_WINDOW
    return classes


def _select_features(
    texts: pa.Array, width: int, min_votes: int, class_ranks: tuple[int, ...]
) -> tuple[np.ndarray, ...]:
    """Return the document index, offset within the document and hash of each window that reaches ``min_votes``."""
    padded = _pad_to_window(texts, width)
    ranks = (np.array([*class_ranks, _NO_WINDOW]) << 32)[
        compute_entropy_classes(padded, width)
    ]
    rank_position_keys = np.concatenate(
        [np.full(width - 1, _NO_WINDOW << 32), ranks | np.arange(len(ranks))]
    )
    min_keys = sliding_window_min(rank_position_keys, width)
    run_starts = np.flatnonzero(is_run_start(min_keys))
    starts = min_keys[
        run_starts[np.diff(run_starts, append=len(min_keys)) >= min_votes]
    ] & (2**32 - 1)

    hashes = np.full(len(starts), width, np.uint64)
    for words in sliding_window_view(padded.data, width)[starts].view("<u8").T:
        hashes = mix64(hashes + words)
    doc_indices = np.searchsorted(padded.offsets, starts, "right") - 1
    return doc_indices, starts - padded.offsets[doc_indices], hashes


def _pad_to_window(texts: pa.Array, width: int) -> Bytes:
    return Bytes.of(pc.ascii_rpad(texts, width, "\0"))
