"""Bin packing within a single partition, with a lower bound for checking optimality."""

from bisect import bisect_left, insort

import numpy as np

from flatlake.llm.arrays import lengths_to_offsets

_ROUNDING_STEPS = range(1, 33)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, assigning items longest first to the fullest bin they fit in."""
    order = np.argsort(-lengths, kind="stable")
    residuals = []
    bins_by_residual = {}
    assignments = []
    num_bins = 0
    for length in lengths[order].tolist():
        best_fit = bisect_left(residuals, length)
        if best_fit == len(residuals):
            residual = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            residual = residuals[best_fit]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit], bins_by_residual[residual]
        assignments.append(bin_id)
        if residual - length not in bins_by_residual:
            insort(residuals, residual - length)
        bins_by_residual.setdefault(residual - length, []).append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required, based on Fekete and Schepers (2001).

    A dual-feasible function transforms lengths so that items that fit in a bin together still do. The transformed
    total, measured in bins, is therefore a lower bound. This takes the best bound over two families and their
    compositions: thresholding (drop items below a threshold, and count items that leave less free space than the
    threshold as full bins) and rounding to multiples of ``1 / k`` of a bin.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], 0)
    first_kept = np.searchsorted(sizes, thresholds)
    first_full = np.searchsorted(sizes, capacity - thresholds, "right")
    full_bins = len(lengths) - lengths_to_offsets(counts)[first_full]

    def compute_bound(transformed_sizes: np.ndarray, bin_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(transformed_sizes * counts)
        return int(
            (
                full_bins
                - (prefix_sums[first_kept] - prefix_sums[first_full]) // bin_capacity
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, steps * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(compute_bound(round_sizes(k), k * capacity) for k in _ROUNDING_STEPS)
    )
