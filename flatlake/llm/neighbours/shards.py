"""A single shard of a permutation index, based on Amato and Savino (2008).

Nearby vectors rank a set of pivots in a similar order. Each vector is represented by its nearest pivots, nearest
first, and is added to the posting list of each of them along with that pivot's rank.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flatlake.llm.arrays import to_list_array, to_matrix

# Schema of a serialized shard. ``members`` (row indices) and ``places`` (pivot ranks) each hold one list per pivot.
SHARD_SCHEMA = "vec_ids array<long>, vectors binary, members array<array<int>>, places array<array<short>>"

_VECTOR_BATCH_SIZE = 1024


def to_scaled_vectors(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to matrix rows, each scaled by a power of two to preserve cosines and avoid overflow."""
    vectors = to_matrix(embeddings, dimensions)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors. A vector is represented by its ``depth`` nearest pivots."""

    directions: np.ndarray
    depth: int

    @classmethod
    def spread_over(cls, sample: np.ndarray, count: int, depth: int) -> "Pivots":
        """Select pivots by farthest-first traversal, so that a cluster of near-duplicates yields one pivot."""
        directions = sample / _norms(sample)[:, None]
        selected = []
        max_similarity = np.full(len(sample), -np.inf)
        for _ in range(min(count, math.ceil(len(sample) / 2))):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, directions @ directions[selected[-1]]
            )
        return cls(directions[selected], min(depth, len(selected)))

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.directions.shape[1]

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector with the indices of its nearest pivots, nearest first."""
        rankings = np.empty(
            (len(vectors), self.depth), np.min_scalar_type(len(self.directions))
        )
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            distances = -(
                vectors[start : start + _VECTOR_BATCH_SIZE] @ self.directions.T
            )
            nearest = np.argpartition(distances, self.depth - 1, axis=1)[
                :, : self.depth
            ]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            rankings[start : start + _VECTOR_BATCH_SIZE] = np.take_along_axis(
                nearest, order, axis=1
            )
        return rankings


def invert(pivots: Pivots, rows: pa.Table) -> pa.Table:
    """Build an inverted index of the given vectors and return it as a single-row serialized shard."""
    rows = rows.sort_by("vec_id")
    vectors = to_scaled_vectors(rows["embedding"], pivots.dimensions)
    pivot_ids = pivots.permutations(vectors).ravel()
    members, ranks = np.divmod(
        np.argsort(pivot_ids, kind="stable").astype(np.int32), pivots.depth
    )
    sizes = np.bincount(pivot_ids, minlength=len(pivots.directions))
    return pa.table(
        {
            "vec_ids": to_list_array(rows["vec_id"].combine_chunks(), [len(rows)]),
            "vectors": [vectors.tobytes()],
            "members": to_list_array(to_list_array(members, sizes), [len(sizes)]),
            "places": to_list_array(
                to_list_array(ranks.astype(np.int16), sizes), [len(sizes)]
            ),
        }
    )


class Shard:
    """A deserialized shard: its vectors sorted by id, and its posting lists."""

    def __init__(self, stored: pa.Table):
        self.ids = stored["vec_ids"][0].values.to_numpy()
        self._vectors = np.frombuffer(stored["vectors"][0].as_buffer()).reshape(
            len(self.ids), -1
        )
        self._members = [
            postings.values.to_numpy() for postings in stored["members"][0].values
        ]
        self._places = [ranks.values.to_numpy() for ranks in stored["places"][0].values]
        self._sizes, self._norms = np.array(
            [len(postings) for postings in self._members]
        ), _norms(self._vectors)

    def footrule_distances(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance (sum of absolute rank differences) to ``permutation``.

        Unlisted pivots rank just after the last listed one. Only the posting lists of the listed pivots are read.
        """
        depth = len(permutation)
        pivots = permutation.tolist()
        members = np.concatenate([self._members[pivot] for pivot in pivots])
        ranks = np.concatenate([self._places[pivot] for pivot in pivots])
        max_ranks = np.maximum(
            ranks, np.repeat(np.arange(depth, dtype=np.int16), self._sizes[permutation])
        )
        overlap_scores = 2 * np.bincount(members, depth - max_ranks, len(self.ids))
        return (depth * (depth + 1) - overlap_scores).astype(
            np.min_scalar_type(depth * (depth + 1))
        )

    def rerank(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        count: int,
        initial_batch_size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank the ordered candidates by exact cosine similarity and return the top ``count`` rows and cosines.

        No candidate is pruned up front. After the first ``initial_batch_size`` candidates, the number scored doubles
        until the result stops changing.
        """
        rows = candidates[:0]
        cosines = np.zeros(0)
        num_scored = 0
        while len(
            batch := candidates[num_scored : max(2 * num_scored, initial_batch_size)]
        ):
            batch_cosines = (self._vectors[batch] * query).sum(axis=1) / (
                self._norms[batch] * _norms(query)
            )
            num_previous = len(rows)
            rows = np.append(rows, batch)
            cosines = np.append(cosines, batch_cosines)
            top_k = np.lexsort([rows, -cosines])[:count]
            rows = rows[top_k]
            cosines = cosines[top_k]
            num_scored = num_scored + len(batch)
            if top_k.max() < num_previous:
                break
        return rows, cosines


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))
