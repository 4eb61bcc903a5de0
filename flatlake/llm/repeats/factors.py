"""Compute longest previous factors (LPF) from a suffix array, based on Crochemore and Ilie (2008).

Among suffixes at earlier positions, the one with the longest common prefix with a given suffix is the nearest on
either side in suffix order. Two comparisons per suffix are therefore enough to find its longest earlier match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_fixed_size_binary(rows: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Convert the rows of a byte matrix to a fixed-size binary Arrow array."""
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with any suffix at a strictly earlier position.

    ``suffixes`` is a byte matrix of truncated suffixes, whose width is the maximum match length of interest.
    ``positions`` must be non-negative. Suffixes at equal positions do not match each other.
    """
    suffix_array = (
        pc.sort_indices(to_fixed_size_binary(suffixes)).to_numpy().astype(np.intp)
    )
    sorted_suffixes = suffixes.take(suffix_array, axis=0)
    left, right = nearest_smaller(positions[suffix_array])
    lpf = np.empty(len(suffixes), np.intp)
    lpf[suffix_array] = np.maximum(
        _common_prefix_lengths(sorted_suffixes, left),
        _common_prefix_lengths(sorted_suffixes, right),
    )
    return lpf


def nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the previous and next strictly smaller values, or -1 and ``len(values)`` if none exist.

    Both searches use a sparse table of range minima, skipping ranges of halving length that contain no smaller value.
    """
    padded = np.concatenate([[-1], values, [-1]]).astype(np.int32)
    minima = [padded]
    while (span := 2 ** (len(minima) - 1)) * 2 < len(values):
        minima.append(
            np.concatenate(
                [np.minimum(minima[-1][:-span], minima[-1][span:]), minima[-1][-span:]]
            )
        )

    start = np.arange(1, len(values) + 1)
    end = np.arange(2, len(values) + 2)
    for level, level_minima in reversed(list(enumerate(minima))):
        start -= (
            level_minima.take(start - 2**level, mode="clip") >= padded[1:-1]
        ) * 2**level
        end += (level_minima.take(end, mode="clip") >= padded[1:-1]) * 2**level
    return start - 2, end - 1


def _common_prefix_lengths(rows: np.ndarray, other_indices: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the row at ``other_indices``, or 0 if that index is out of range."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(
        rows, rows.take(other_indices, axis=0, mode="clip"), out=mismatches[:, :-1]
    )
    return np.where(
        (other_indices >= 0) & (other_indices < len(rows)), mismatches.argmax(axis=1), 0
    )
