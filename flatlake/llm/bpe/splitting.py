"""Pre-tokenization: split texts into the words that BPE merges apply to.

Words repeat heavily in a corpus, so texts are first split into *chunks* at guaranteed word boundaries using a few
vectorized operations. Only the distinct chunks then go through the tokenizer's normalizer and regex.
"""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from flatlake.llm.texts import Bytes

# The byte-level pre-tokenizer's built-in regex.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Latin or Russian letters with an optional leading space, which the regex above never splits.
_BYTE_LEVEL_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ſА-я]*\z"

# End of the Latin, Greek and Cyrillic blocks. Beyond it, engines with different Unicode versions disagree on which
# characters are letters.
_NORMALIZATION_STABLE_LIMIT = chr(0x530)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WHITESPACE_BYTE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# Covers every type of chunk boundary. Used to validate that a tokenizer is compatible with chunking.
_PROBE_TEXT = "It's a.b, c,d ...\r\n\n  12 3\t!\n? x.\ny "


def split_into_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each run of ASCII whitespace, and between an ASCII letter and a period or comma.

    Returns a flat array of all chunks and each text's offset into that array.
    """
    data, offsets = Bytes.of(texts)
    left, right = data[:-1], data[1:]
    is_space_boundary = ((right == 32) | (right - np.uint8(9) < 5)) & (left > 32)
    is_punct_boundary = ((right == ord(".")) | (right == ord(","))) & (
        (left | 32) - np.uint8(ord("a")) < 26
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space_boundary | is_punct_boundary
    ambiguous = np.flatnonzero(is_space_boundary & (left > 127))
    is_start[ambiguous + 1] = ~np.isin(
        data[ambiguous - 1].astype(int) << 8 | data[ambiguous],
        _WHITESPACE_BYTE_SUFFIXES,
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return Bytes(data, starts).to_arrow().view(pa.string()), np.searchsorted(
        starts, offsets
    )


class Splitter:
    """Applies a tokenizer's normalization and pre-tokenization rules to chunks."""

    def __init__(self, config: dict):
        """``settings`` is the content of the tokenizer's file."""
        model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._pattern = regex.compile(_get_word_pattern(config["pre_tokenizer"]))

        chunks = split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if any(
            self.words(left + right) != self.words(left) + self.words(right)
            for left, right in pairwise(chunks)
        ):
            raise ValueError(
                "the tokenizer's words run on into white space or punctuation"
            )

    def is_one_word(self, chunks: pa.StringArray) -> np.ndarray:
        """Return a mask of chunks guaranteed to be a single word as is. False negatives are possible."""
        if self._normalizer is not None or self._pattern.pattern != _BYTE_LEVEL_PATTERN:
            return np.zeros(len(chunks), bool)
        return pc.match_substring_regex(chunks, _BYTE_LEVEL_WORD).to_numpy(
            zero_copy_only=False
        )

    def words(self, chunk: str) -> list[str]:
        """Normalize the chunk and return its words in order."""
        normalized = (
            chunk if self._normalizer is None else self._normalizer.normalize_str(chunk)
        )
        if normalized.isascii() or max(normalized) < _NORMALIZATION_STABLE_LIMIT:
            return self._pattern.findall(normalized)
        return [
            normalized[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(
        "the tokenizer must find its words by one pattern and spell them in bytes"
    )
