"""Language-independent text features based on character classes and repetition.

All features are ratios that level off as a text grows, so they generalize to texts far longer than the training data.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatlake.llm.arrays import owners
from flatlake.llm.texts import Bytes, Words

# ASCII character classes. A byte belongs to the first matching class, and unmatched bytes form one extra class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (index for index, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ]
)

# Added to each ratio's denominator so that short texts don't produce extreme values.
_SMOOTHING_BYTES = 16
_SMOOTHING_PARTS = 2

# A word or line counts as a recent repeat if it matches any of this many preceding ones.
_REPEAT_LOOKBACK = 24

NUM_FEATURES = 2 * (len(_CHAR_CLASSES) + 8)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` values per text: the ratios, plus their square roots to capture nonlinearity."""
    raw = Bytes.of(texts)
    words = Words.of(texts)
    lines = pc.split_pattern(texts, "\n")
    num_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        owners(raw.lengths) * num_classes + _BYTE_TO_CHAR_CLASS[raw.data],
        minlength=len(texts) * num_classes,
    )
    ratios = np.column_stack(
        [
            class_counts.reshape(-1, num_classes)
            / (raw.lengths[:, None] + _SMOOTHING_BYTES),
            _SMOOTHING_BYTES / (raw.lengths + _SMOOTHING_BYTES),
            _compute_repetition_ratios(words.values, words.counts),
            _compute_repetition_ratios(
                lines.flatten(), lines.value_lengths().to_numpy()
            ),
        ]
    )
    return np.column_stack([ratios, np.sqrt(ratios)])


def _compute_repetition_ratios(parts: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return each text's ratios of adjacent repeats, recent repeats and repeats of its most frequent word or line."""
    doc_indices = owners(counts)
    keys = doc_indices << 32 | parts.dictionary_encode().indices.to_numpy()
    lags = np.zeros(len(keys), np.uint8)
    for lag in range(_REPEAT_LOOKBACK, 0, -1):
        lags[lag:][keys[lag:] == keys[:-lag]] = lag
    adjacent, recent = (
        np.bincount(doc_indices[mask], minlength=len(counts))
        for mask in (lags == 1, lags > 0)
    )

    unique_keys, frequencies = np.unique(keys, return_counts=True)
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, frequencies - 1)
    return np.column_stack([adjacent, recent, max_repeats]) / (
        counts[:, None] + _SMOOTHING_PARTS
    )
