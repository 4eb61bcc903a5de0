"""Substring deduplication: remove passages that already appear in an earlier document."""

from flatlake.llm.repeats.job import find_repeats, remove_repeats

__all__ = ["find_repeats", "remove_repeats"]
