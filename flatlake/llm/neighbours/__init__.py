"""Approximate nearest neighbour search by cosine similarity, using a permutation index."""

from flatlake.llm.neighbours.job import PermutationIndex, build_index, search

__all__ = ["PermutationIndex", "build_index", "search"]
