"""Column functions that build and compare digests stored as Bloom filter chains. Neither requires a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flatlake.llm.arrays import lengths_to_offsets, owners, ragged_range, slice_by_size
from flatlake.llm.digests.features import Rarity
from flatlake.llm.texts import Bytes, map_texts

# Each 2,048-bit filter holds up to 160 features at five bits per feature, covering about 2 KB of text.
FILTER_BYTES = 256
FILTER_FEATURES = 160
_FILTER_BITS = 8 * FILTER_BYTES
_BIT_SHIFTS = np.arange(5, dtype=np.uint64) * np.uint64(11)

# Overlap is treated as noise up to this many standard deviations above the expected random overlap.
_NOISE_STDDEVS = 3

_PAIR_BATCH_SIZE = 2**12


def digest(text: Column | str, rarity: Rarity) -> Column:
    """Compute a binary digest of each full text by inserting its features, in order, into a chain of Bloom filters.

    Identical texts have identical digests. Null is treated as empty, and short texts are zero-padded to one window.
    Ties in rarity go to the leftmost window. For long texts, the digest is about 15% of the input size.
    """
    return map_texts(text, partial(_compute_digests, rarity), "binary")


def likeness(left_digest: Column | str, right_digest: Column | str) -> Column:
    """Compute the containment similarity of two digests, from 0 to 1, taking the maximum of both directions.

    Each pair of filters is scored by its shared bits, normalized between the noise floor and the sparser filter's
    set-bit count. Each filter's best score against the other chain is then averaged, weighted by set-bit count.
    Identical digests score 1. Returns null if either digest is null or is not a valid filter chain.
    """

    @arrow_udf("double")
    def compare_digests(left: pa.Array, right: pa.Array) -> pa.Array:
        return _compute_similarity(_BloomFilterChains(left), _BloomFilterChains(right))

    return compare_digests(left_digest, right_digest)


def _compute_digests(rarity: Rarity, texts: pa.Array) -> pa.BinaryArray:
    doc_indices, hashes = rarity.features(texts)
    feature_counts = np.bincount(doc_indices, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-feature_counts // FILTER_FEATURES))
    filter_indices = (
        filter_offsets[doc_indices] + ragged_range(0, feature_counts) // FILTER_FEATURES
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    bits[
        filter_indices[:, None],
        (hashes[:, None] >> _BIT_SHIFTS) % np.uint64(_FILTER_BITS),
    ] = True
    return Bytes(np.packbits(bits), filter_offsets * FILTER_BYTES).to_arrow()


class _BloomFilterChains:
    """The Bloom filters of a batch of digests, concatenated into one array."""

    def __init__(self, digests: pa.Array):
        raw = Bytes.of(digests)
        is_valid = raw.lengths % FILTER_BYTES == 0
        self.counts = raw.lengths // FILTER_BYTES * is_valid
        self.filters = (
            raw.data[np.repeat(is_valid, raw.lengths)]
            .view(np.uint64)
            .reshape(-1, FILTER_BYTES // 8)
        )
        self.bits, self.docs = _count_set_bits(self.filters), owners(self.counts)

    def mean(self, scores: np.ndarray) -> np.ndarray:
        """Average the filter scores for each digest, weighted by set-bit count."""
        total_weights = np.bincount(self.docs, self.bits, len(self.counts))
        return np.bincount(
            self.docs, scores * self.bits, len(self.counts)
        ) / np.maximum(total_weights, 1)


def _compute_similarity(
    left: _BloomFilterChains, right: _BloomFilterChains
) -> pa.Array:
    best_left = np.zeros(len(left.filters))
    best_right = np.zeros(len(right.filters))
    right_starts = lengths_to_offsets(right.counts)[left.docs]
    pair_counts = right.counts[left.docs]
    for batch in slice_by_size(lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE):
        left_idx = batch.start + owners(pair_counts[batch])
        right_idx = ragged_range(right_starts[batch], pair_counts[batch])
        scores = _normalized_overlap(
            _count_set_bits(left.filters[left_idx] & right.filters[right_idx]),
            left.bits[left_idx],
            right.bits[right_idx],
        )
        np.maximum.at(best_left, left_idx, scores)
        np.maximum.at(best_right, right_idx, scores)
    return pa.array(
        np.maximum(left.mean(best_left), right.mean(best_right)),
        mask=left.counts * right.counts == 0,
    )


def _normalized_overlap(
    overlap: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    expected = left_bits * right_bits / _FILTER_BITS
    max_overlap = np.minimum(left_bits, right_bits)
    stddev = np.sqrt(
        expected * (1 - left_bits / _FILTER_BITS) * (1 - right_bits / _FILTER_BITS)
    )
    noise_floor = np.minimum(
        expected + _NOISE_STDDEVS * stddev, np.maximum(max_overlap - 1, 0)
    )
    return (overlap - noise_floor) / np.maximum(max_overlap - noise_floor, 1)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
