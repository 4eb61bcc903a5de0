"""NumPy steps that several operators use inside their tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some items that lie end to end starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For items that lie end to end, the item that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def slice_by_size(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group neighbouring items so that a group exceeds ``size`` elements by no more than its last item."""
    firsts = np.flatnonzero(is_run_start(offsets[:-1] // size))
    return (slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(offsets) - 1]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes."""
    count = max(len(data) - width + 1, 0)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,)) << np.uint64(
        8 * max(8 - width, 0)
    )
    words *= _GOLDEN_GAMMA
    words ^= words >> np.uint64(32)
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes += words[offset : offset + count]
        hashes *= _MIX_MULTIPLIERS[0]
    return hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of ``width`` values, found by doubling the run."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values that lie end to end into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().reshape(len(whole), width)


def logistic(values: np.ndarray) -> np.ndarray:
    """``1 / (1 + exp(-value))``, without overflow."""
    return np.exp(-np.logaddexp(0, -values))
