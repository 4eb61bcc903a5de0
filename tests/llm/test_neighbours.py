"""Test the permutation index against brute-force cosine similarity search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from flatlake.llm import queries
from flatlake.llm.neighbours import build_index, search
from flatlake.llm.neighbours.shards import Pivots, Shard, invert
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, read_table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors: dict, query_ids, k: int) -> list[dict]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [row for row in np.lexsort([ids, -scores]) if ids[row] != query_id][:k]
        neighbours += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": int(ids[row]),
                "score": float(scores[row]),
            }
            for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def recall(result_df, expected: list[dict]) -> float:
    pairs = {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert len(pairs) == len(expected)
    return np.mean([(row["query_id"], row["vec_id"]) in pairs for row in expected])


def test_inverted_index_computes_footrule_distance():
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    pivots = Pivots.spread_over(vectors, count=30, depth=6)
    shard = Shard(
        invert(pivots, pa.table({"vec_id": range(200), "embedding": vectors.tolist()}))
    )
    pivot_ranks = np.argsort(
        np.argsort(-vectors @ pivots.directions.T, axis=1), axis=1
    ).clip(max=6)
    distances = shard.footrule_distances(pivots.permutations(vectors)[17])
    assert (
        distances.tolist() == np.abs(pivot_ranks - pivot_ranks[17]).sum(axis=1).tolist()
    )


def test_recall_on_random_vectors_with_one_dense_cluster(spark):
    matrix = np.random.default_rng(1).normal(size=(24_000, 48))
    matrix[:8_000] = matrix[0] + 0.05 * matrix[:8_000]
    matrix[:3_000] = matrix[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)})
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 200 = 0"), 5
    )
    assert (
        recall(
            result_df,
            exact_neighbours(dict(enumerate(matrix)), range(0, len(matrix), 200), 5),
        )
        > 0.95
    )


def test_full_reranking_is_exact_across_shards_and_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(150, 6)).tolist() * 2)
    )
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df, pivots=4, depth=1, sample=20, part_bytes=1_800)
    result_df = search(
        index, vectors_df.filter("vec_id < 50"), 4, rerank_share=1, part_bytes=1_800
    )
    assert_same_rows(result_df, exact_neighbours(vectors, range(50), 4))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (2, [3e300, 0.0]),
        (1, [3e-300, 0.0]),
        (3, [-3.0, -4.0]),
        (None, [3.0, 4.0]),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA),
        "score",
        "rank",
    )
    neighbours = (
        search(build_index(vectors_df), vectors_df, 5)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert {row.query_id for row in neighbours} == {0, 1, 2, 3}
    assert {row.vec_id: row.score for row in neighbours[:3]} == pytest.approx(
        {1: 0.6, 2: 0.6, 3: -1}
    )
    assert [(row.rank, row.vec_id) for row in neighbours if row.query_id == 1] == [
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = build_index(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert (
        search(index, spark.createDataFrame([(0, [1.0])], VECTOR_SCHEMA), 5).collect()
        == []
    )


def test_query_recall(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector and None not in vector and any(vector)
    }
    expected = exact_neighbours(
        valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 50 == 0], 5
    )
    assert recall(queries.nearest_neighbours(spark, data_dir), expected) > 0.95
