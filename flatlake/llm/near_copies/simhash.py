"""SimHash fingerprints of word shingles, following Charikar (2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from flatlake.llm.arrays import to_list_array, lengths_to_offsets, owners, ragged_range
from flatlake.llm.texts import Words, map_texts

SHINGLE_WORDS = 3

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle's words are joined by single spaces, and every
    occurrence counts. Text shorter than ``shingle_words`` forms one shingle. Text that is null or has no words
    returns zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    doc_indices = owners(shingle_counts)
    tokens = words.values.take(
        ragged_range(
            ragged_range(lengths_to_offsets(words.counts)[:-1], shingle_counts),
            widths[doc_indices],
        )
    )
    shingles = (
        pc.binary_join(to_list_array(tokens, widths[doc_indices]), " ")
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)
    )

    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(
                doc_indices * 256 + byte_values, minlength=len(texts) * 256
            ).reshape(-1, 256)
            @ _BYTE_TO_BITS
        )
        fingerprint_bytes[:, byte_index] = np.packbits(
            2 * bit_counts > shingle_counts[:, None]
        )
    return pa.array(fingerprint_bytes.view(np.int64).ravel())
