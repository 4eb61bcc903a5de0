"""Vectorized processing of text batches as flat arrays of bytes or words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from flatlake.llm.arrays import lengths_to_offsets, slice_by_size

# Small enough that arrays with one number per byte of text fit in the CPU cache.
CACHED_BYTES = 2**17

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 128


class Bytes(NamedTuple):
    """Byte strings in a contiguous buffer. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        """Build from an Arrow string or binary array, treating nulls as empty."""
        values = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each string."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


class Words(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.StringArray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and tokenize on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_nonempty),
            np.diff(lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]),
        )


def sanitize_text(text: Column | str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def text_slices(texts: pa.Array, slice_bytes: int = CACHED_BYTES) -> Iterator[pa.Array]:
    """Split a batch into slices of about ``slice_bytes`` bytes without splitting individual texts."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    return (
        texts[row_slice]
        for row_slice in slice_by_size(lengths_to_offsets(row_sizes), slice_bytes)
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = CACHED_BYTES,
):
    """Apply ``func`` to a sanitized text column as an Arrow UDF, in slices of about ``slice_bytes`` bytes."""

    @arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in text_slices(texts, slice_bytes)]
        )

    return map_batch(sanitize_text(text))
