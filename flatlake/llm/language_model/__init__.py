"""Score texts with a word-level probabilistic suffix tree."""

from flatlake.llm.language_model.model import SuffixTreeModel
from flatlake.llm.language_model.scoring import score_texts
from flatlake.llm.language_model.training import fit_suffix_tree

__all__ = ["SuffixTreeModel", "fit_suffix_tree", "score_texts"]
