"""Two-byte dictionary encoding for the most frequent words. Other words are shuffled and stored as full hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flatlake.llm.language_model.grouping import sort_with_indices, find_sorted_indices
from flatlake.llm.language_model.waves import read_stored_tokens

CODES = 2**16

# Reserved codes: NOTHING marks a missing symbol, and RARE marks one whose hash is stored separately.
NOTHING, RARE = 0, 1
_FIRST_WORD_CODE = 2

# Minimum relative frequency for a block to emit a word's count. To get a code, a word's emitted counts must add up
# to at least a quarter of this frequency across the corpus.
_MIN_WORD_FREQUENCY = 2e-6


class EncodedSymbols:
    """A dictionary-encoded symbol column, half the size of the raw hashes. Rows are decoded only when accessed."""

    def __init__(self, hashes: np.ndarray, places: np.ndarray):
        self._hashes, self._places = hashes, places

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        return self._hashes.take(self._places[rows])


class Lexicon(NamedTuple):
    """Word ``hashes`` indexed by code, most frequent first, with approximate relative frequencies in ``shares``.

    The lexicon affects only data sizes, never results.
    """

    hashes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, blocks_df: DataFrame, total_tokens: int) -> "Lexicon":
        """Build a lexicon from the most frequent words in the stored blocks."""

        def count_frequent_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokens in read_stored_tokens(batches):
                counts = np.bincount(tokens.ids)
                ids = np.flatnonzero(counts >= _MIN_WORD_FREQUENCY * len(tokens.ids))
                yield pa.record_batch(
                    {"symbol": tokens.symbols[ids].view(np.int64), "seen": counts[ids]}
                )

        counts_df = (
            blocks_df.mapInArrow(count_frequent_words, "symbol long, seen long")
            .groupBy("symbol")
            .agg(F.sum("seen").alias("seen"))
        )
        ranked_df = counts_df.filter(
            col("seen") >= total_tokens * _MIN_WORD_FREQUENCY / 4
        ).orderBy(desc("seen"), "symbol")
        word_hashes, word_counts = np.array(
            [(0, 0)] * _FIRST_WORD_CODE + ranked_df.take(CODES - _FIRST_WORD_CODE),
            np.int64,
        ).T.copy()
        return cls(
            word_hashes.view(np.uint64),
            (word_counts / max(total_tokens, 1)).astype(np.float32),
        )

    def encode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the code for each symbol. ``symbols`` must be distinct and in ascending order."""
        sorted_hashes, order = sort_with_indices(self.hashes[_FIRST_WORD_CODE:])
        codes = np.full(len(symbols) + 1, RARE, np.uint16)
        codes[find_sorted_indices(symbols, sorted_hashes)] = order + _FIRST_WORD_CODE
        return codes[:-1]

    def decode(self, codes: np.ndarray, rare_hashes: np.ndarray) -> EncodedSymbols:
        """Return the symbol for each code: 0 for ``NOTHING``, and the next entry of ``rare_hashes`` for ``RARE``."""
        indices = codes.astype(np.uint32)
        indices[np.flatnonzero(codes == RARE)] = len(self.hashes) + np.arange(
            len(rare_hashes)
        )
        return EncodedSymbols(np.append(self.hashes, rare_hashes), indices)
