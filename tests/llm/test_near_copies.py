"""Test SimHash near-duplicate grouping against naive bit counting and brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flatlake.llm import queries
from flatlake.llm.near_copies import drop_near_copies, group_near_copies, simhash
from flatlake.llm.near_copies.balls import HammingBall, link_fingerprints
from flatlake.llm.near_copies.components import EDGES_SCHEMA, connected_components
from tests.llm.support import (
    CORPUS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + shingle_size]), 42) for n in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def pairs_within_hamming_distance(fingerprints, max_distance: int):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_simhash_matches_reference_for_edge_case_and_long_texts(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "A  b\tc " * 50,
        generate_text(1, 300_000),
    ]
    fingerprints = dict(
        make_corpus(spark, texts).select("text", simhash("text", width)).collect()
    )
    assert [fingerprints[text] % 2**64 for text in texts] == [
        reference_simhash(text, width) for text in texts
    ]


def test_hamming_balls_intersect_for_all_three_bit_differences():
    ball = HammingBall(3)
    origin = np.uint64(0x0123456789ABCDEF)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    for centre in (origin, origin ^ np.uint64(1)):
        centre_variants = centre ^ ball.masks[ball.around(np.array([centre]))[1]]
        for batch in np.array_split(differences, 40):
            neighbours, mask_indices = ball.around(centre ^ batch)
            variants = neighbours ^ ball.masks[mask_indices]
            is_close = np.bitwise_count(variants ^ centre) <= 2
            assert len(
                set(neighbours[is_close][np.isin(variants[is_close], centre_variants)])
            ) == len(batch)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    unique_fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in unique_fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(
        df, HammingBall(distance), task_variants=100_000
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        pairs_within_hamming_distance(unique_fingerprints, distance)
    )


def test_multi_stage_shuffle_preserves_all_edges(spark, relayed):
    chain = [2**bits - 1 for bits in range(0, 63, 3)]
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in chain], "fingerprint long"
    )
    assert reference_connected_components(
        link_fingerprints(df, HammingBall(3), task_variants=1_400).collect()
    ) == {frozenset(chain)}


def test_connected_components_of_chain_star_and_clique(spark):
    edges = [
        *pairwise(range(60)),
        *((-1, -n) for n in range(2, 900)),
        *combinations(range(100, 120), 2),
        (7, 7),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges * 2, EDGES_SCHEMA)).collect()
    )
    components = {
        frozenset(node for node in roots if roots[node] == root)
        for root in set(roots.values())
    }
    assert components == reference_connected_components(edges)


@pytest.fixture(scope="module")
def odd_corpus(spark):
    long_text = generate_text(1, 5_000)
    short_text = generate_text(2, 60)
    docs = [
        (9, long_text),
        (4, f"{long_text} end"),
        (None, long_text.upper().replace("É", "é")),
        (None, generate_text(3, 60)),
    ]
    docs += [
        (5, short_text),
        (5, short_text),
        (5, generate_text(4, 60)),
        (7, None),
        (6, " "),
        (8, ""),
    ]
    docs += [(100 + n, "one third of all rows or more") for n in range(3_000)]
    return with_clashing_columns(
        spark.createDataFrame(docs, CORPUS_SCHEMA),
        "fingerprint",
        "root",
        "component_id",
    )


def test_groups_edge_case_rows(odd_corpus, as_on_a_cluster):
    expected = [
        (9, 4),
        (4, 4),
        (None, 4),
        (None, None),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 6),
        (6, 6),
        (8, 6),
    ]
    expected += [(100 + n, 100) for n in range(3_000)]
    actual = group_near_copies(odd_corpus).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group(odd_corpus):
    deduplicated_df = drop_near_copies(odd_corpus)
    assert deduplicated_df.columns == odd_corpus.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        100,
        4,
        5,
        5,
        6,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_copies(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    nodes = set(fingerprints.values())
    components = reference_connected_components(
        [*zip(nodes, nodes), *pairs_within_hamming_distance(nodes, 3)]
    )
    component_by_node = {
        node: component for component in components for node in component
    }
    component_ids = {}
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_ids.setdefault(
                component_by_node[fingerprint], doc_id
            ),
        }
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]
    assert_same_rows(queries.near_copy_groups(spark, data_dir), expected)
