"""Sort, group and look up 64-bit integers within a task. All values must be non-negative."""

import numpy as np

from flatlake.llm.arrays import is_run_start


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order and their original indices.

    Packing each index into the key's low bits and sorting is several times faster than ``argsort``. A second sort
    reorders the few keys that differ only in the bits dropped to make room for the index.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.view(np.uint64) >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    sorted_keys = keys[order]
    if dropped_bits and (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[fixup_order], order[fixup_order]
    return sorted_keys, order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the inverse indices that map each input key to them."""
    sorted_keys, order = sort_with_indices(keys)
    is_first = is_run_start(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), inverse


def find_sorted_indices(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` value in the ascending ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    indices = np.searchsorted(sorted_keys[:-1], wanted)
    return np.where(sorted_keys[indices] == wanted, indices, -1)


class HashIndex:
    """A lookup index from distinct hashes to their array positions."""

    def __init__(self, hashes: np.ndarray):
        self._sorted, self._order = sort_with_indices(hashes)
        self._bits = len(hashes).bit_length() + 3
        self._taken = np.zeros(2**self._bits, bool)
        self._taken[self._prefixes(self._sorted)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in ``wanted`` and in the indexed array.

        A prefix filter rejects most misses. The remaining hashes are searched in sorted order for CPU cache locality.
        """
        candidates = np.flatnonzero(self._taken[self._prefixes(wanted)])
        sorted_hashes, order = sort_with_indices(wanted[candidates])
        positions = find_sorted_indices(self._sorted, sorted_hashes)
        hits = np.flatnonzero(positions >= 0)
        return candidates[order[hits]], self._order[positions[hits]]

    def _prefixes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)
