"""Similarity digests built from statistically improbable features, based on Roussev (2010)."""

from flatlake.llm.digests.features import Rarity, fit_rarity
from flatlake.llm.digests.filters import digest, likeness

__all__ = ["Rarity", "digest", "fit_rarity", "likeness"]
