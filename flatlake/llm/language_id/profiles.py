"""Feature extraction for language identification: hashed byte n-gram frequencies."""

from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatlake.llm.texts import Bytes

_BUCKET_BITS = 14
BUCKETS = 2**_BUCKET_BITS

# In the worst case (the shortest texts), a slice of this size produces 32 MB of feature vectors.
SLICE_BYTES = 2**16

_LONGEST_RUN = 4
_COUNTED_AT_ONCE = 2**17
_SPACE = ord(" ")
_WITHOUT_SIGNS = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

# Knuth's multiplier for hashing 32-bit words.
_MULTIPLIER = np.uint32(2654435761)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Return whether each text contains a letter in any script."""
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def profiles(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of its hashed 1-4 byte n-grams.

    Case, digits and ASCII punctuation are ignored. The square root keeps repeated words from dominating.
    """
    padded = Bytes.of(pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " "))
    data = _WITHOUT_SIGNS[padded.data]
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[padded.offsets[:-1]] = True
    words = Bytes(
        data[keep_mask],
        padded.offsets - np.searchsorted(np.flatnonzero(~keep_mask), padded.offsets),
    )

    counts = reduce(
        iadd,
        (
            _count_ngrams(words, start)
            for start in range(0, len(words.data) + 1, _COUNTED_AT_ONCE)
        ),
    )
    frequencies = np.divide(counts, counts.sum(axis=1, keepdims=True), dtype=np.float32)
    return np.sqrt(frequencies, out=frequencies)


def _count_ngrams(words: Bytes, start: int) -> np.ndarray:
    """Count the n-grams starting in one block of bytes, per text and hash bucket. Long texts span multiple blocks."""
    data = words.data[start : start + _COUNTED_AT_ONCE + _LONGEST_RUN - 1]
    lengths = np.diff(words.offsets.clip(start, start + len(data)))
    row_keys = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << np.uint32(_BUCKET_BITS), lengths
    )
    bins = []
    ngrams = np.zeros(min(len(data), _COUNTED_AT_ONCE), np.uint32)
    for end_offset in range(_LONGEST_RUN):
        ends = slice(end_offset, end_offset + len(ngrams))
        ngrams = ngrams[: len(data[ends])] << np.uint32(8) | data[ends]
        start_keys = row_keys[: len(ngrams)]
        bins.append(
            (start_keys | ngrams * _MULTIPLIER >> np.uint32(32 - _BUCKET_BITS))[
                start_keys == row_keys[ends]
            ]
        )
    return np.bincount(
        np.concatenate(bins, dtype=np.intp), minlength=len(lengths) * BUCKETS
    ).reshape(-1, BUCKETS)
