"""Process a corpus in sequential passes (waves) to limit the token history data on disk at any time.

A token's history is several times larger than the token, so the corpus is stored once as token blocks. Each wave
reads from every block the tokens whose preceding word falls in its hash range. All contexts of a token end with that
word, so waves are independent and each wave's shuffle files can be released before the next one starts.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flatlake.llm.arrays import lengths_to_offsets
from flatlake.llm.language_model.tree import Tokens, assign_shards
from flatlake.llm.parcels import compress, decompress
from flatlake.llm.texts import ROW_BYTES, text_slices
from flatlake.sources.scratch import temporary_table

NUM_WAVES = 8

_BYTES_PER_TOKEN = 6

# Number of hash bins that words are assigned to.
_NUM_BINS = 4_096

# One row per block: the writing task, the block's index in it, its token count, its ``Tokens`` fields and its text keys.
_BLOCKS_SCHEMA = "task long, nth long, tokens long, ids binary, symbols binary, counts binary, keys array<binary>"

# Ids compress best with each byte in a separate column (byte stream split).
_ID_BYTES_SCHEMA = pa.schema(
    {f"byte{byte_index}": pa.uint8() for byte_index in range(4)}
)

# Soft limit: Spark ends an Arrow batch after the row that takes it past this size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20


class Wave(NamedTuple):
    """A pass over tokens whose preceding word is in bins ``[low, high)``, covering about ``share`` of the corpus."""

    low: int
    high: int
    share: float

    def places(self, tokens: Tokens) -> np.ndarray:
        """Return the positions of this wave's tokens in a block.

        Wrapping around is safe: the first token's context is end-of-text, which is also the block's last token.
        """
        start_id, end_id = np.searchsorted(
            assign_shards(tokens.symbols, _NUM_BINS), [self.low, self.high]
        ).tolist()
        return np.flatnonzero(
            np.roll((tokens.ids >= start_id) & (tokens.ids < end_id), 1)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add this wave's bin range as the ``low`` and ``high`` columns."""
        return df.withColumns({"low": lit(self.low), "high": lit(self.high)})

    @property
    def overlaps(self) -> Column:
        """Predicate matching rows whose bin range overlaps this wave's."""
        return (col("low") < self.high) & (col("high") > self.low)


class BlockNumbers(NamedTuple):
    """Global block numbering: each task's first block number, plus the total ``blocks`` and ``tokens`` counts."""

    firsts: dict[int, int]
    blocks: int
    tokens: int

    @classmethod
    def of(cls, blocks_df: DataFrame) -> "BlockNumbers":
        """Number the stored blocks consecutively from 0."""
        task_sizes = (
            blocks_df.groupBy("task").agg(count("*"), F.sum("tokens")).collect()
        )
        tasks, block_counts, token_counts = (
            np.array(sorted(task_sizes), np.int64).reshape(-1, 3).T
        )
        return cls(
            dict(zip(tasks.tolist(), lengths_to_offsets(block_counts).tolist())),
            int(block_counts.sum()),
            int(token_counts.sum()),
        )

    def in_batch(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the global block number of each row in a batch."""
        return (
            np.array(
                [self.firsts[task] for task in batch["task"].to_pylist()], np.int64
            )
            + batch["nth"].to_numpy()
        )

    def with_tokens(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Tokens]]:
        """Yield ``(block_number, tokens)`` for each block."""
        for batch in batches:
            yield from zip(self.in_batch(batch).tolist(), read_stored_tokens([batch]))


def estimate_block_count(num_tokens: float, block_bytes: int) -> int:
    """Estimate the number of blocks needed for ``num_tokens`` tokens, with a minimum of one."""
    return max(math.ceil(num_tokens * _BYTES_PER_TOKEN / block_bytes), 1)


def choose_task_count(spark: SparkSession, num_blocks: int) -> int:
    """Return the task count for a wave with ``num_blocks`` blocks' worth of tokens, as a multiple of the core count.

    A wave reads too little from one block to justify the task startup overhead, so each task processes several.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(num_blocks // num_cores, 1) * num_cores


def plan_balanced_waves(
    word_hashes: np.ndarray, shares: np.ndarray, num_blocks: int
) -> list[Wave]:
    """Plan waves that cover every token exactly once, balanced as evenly as word frequency skew allows."""
    num_waves = min(num_blocks, NUM_WAVES)
    bin_shares = np.bincount(assign_shards(word_hashes, _NUM_BINS), shares, _NUM_BINS)
    cumulative_shares = np.append(
        0, np.cumsum(bin_shares + max(1 - bin_shares.sum(), 0) / _NUM_BINS)
    )
    bounds = sorted(
        {
            0,
            *np.searchsorted(
                cumulative_shares, np.arange(1, num_waves) / num_waves
            ).tolist(),
            _NUM_BINS,
        }
    )
    return [
        Wave(low, high, float(cumulative_shares[high] - cumulative_shares[low]))
        for low, high in pairwise(bounds)
    ]


@contextmanager
def stored_blocks(texts: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Tokenize ``text`` and yield a temporary table of blocks, including each row's binary ``key`` if present.

    The Arrow batch size is reduced while the context manager is open, so a task never holds all its blocks in memory.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, rows in enumerate(_split_into_blocks(batches, block_bytes)):
            ids, symbols, counts = Tokens.of(rows["text"].combine_chunks())
            keys = rows["key"].to_pylist() if "key" in rows.column_names else []
            block = {
                "task": [TaskContext.get().partitionId()],
                "nth": [block_index],
                "tokens": [len(ids)],
                "ids": [
                    compress(
                        pa.table(
                            list(ids.view(np.uint8).reshape(-1, 4).T.copy()),
                            schema=_ID_BYTES_SCHEMA,
                        )
                    )
                ],
                "symbols": [symbols.tobytes()],
                "counts": [counts.tobytes()],
                "keys": pa.array([keys], pa.list_(pa.binary())),
            }
            yield pa.record_batch(block)

    conf = texts.sparkSession.conf
    blocks_df = texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    original_batch_bytes = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        # Rows are large and already compressed. Write one per file to limit reader memory usage.
        with temporary_table(
            blocks_df, "tokens", maxRecordsPerFile=1, compression="none"
        ) as stored_df:
            yield stored_df
    finally:
        conf.set(_BATCH_SETTING, original_batch_bytes)


def read_stored_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    """Deserialize each stored block into ``Tokens``."""
    for batch in batches:
        for ids, symbols, counts in zip(
            batch["ids"], batch["symbols"], batch["counts"]
        ):
            id_bytes = np.stack(
                [
                    column.to_numpy()
                    for column in decompress(ids, _ID_BYTES_SCHEMA).columns
                ],
                axis=1,
            )
            yield Tokens(
                id_bytes.view(np.int32).ravel(),
                np.frombuffer(symbols.as_py(), np.uint64),
                np.frombuffer(counts.as_py(), np.int64),
            )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a partition into blocks of about ``block_bytes`` of text, regardless of Spark's batch boundaries."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        start = 0
        for texts in text_slices(batch["text"]):
            buffer.append(batch.slice(start, len(texts)))
            start += len(texts)
            buffered_bytes += texts.nbytes + ROW_BYTES * len(texts)
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
