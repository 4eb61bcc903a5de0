"""Near-duplicate detection and removal using SimHash fingerprints."""

from flatlake.llm.near_copies.job import drop_near_copies, group_near_copies
from flatlake.llm.near_copies.simhash import simhash

__all__ = ["drop_near_copies", "group_near_copies", "simhash"]
