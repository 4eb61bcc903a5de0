import numpy as np
import pytest

from flatlake.llm.language_model.grouping import HashIndex, distinct


@pytest.mark.parametrize(
    "keys",
    [[], [7], [3, 0, 3, 1], [2**64 - 1, 2**64 - 3, 5, 2**64 - 2, 2**64 - 3, 4, 5]],
)
def test_distinguishes_keys_differing_only_in_low_bits(keys):
    unique_keys, inverse_indices = distinct(np.array(keys, np.uint64))
    assert unique_keys.tolist() == sorted(set(keys))
    assert unique_keys[inverse_indices].tolist() == keys

    indexed_keys = unique_keys[::-2].tolist()
    hits, positions = HashIndex(np.array(indexed_keys, np.uint64)).find(
        np.array(keys, np.uint64)
    )
    assert dict(zip(hits, positions)) == {
        n: indexed_keys.index(key) for n, key in enumerate(keys) if key in indexed_keys
    }
