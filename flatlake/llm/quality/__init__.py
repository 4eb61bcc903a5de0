"""Text quality scoring with a Bradley-Terry model of pairwise preferences."""

from flatlake.llm.quality.grading import grade, keep_good
from flatlake.llm.quality.ranker import Ranker, fit_to_labels, fit_to_preferences

__all__ = ["Ranker", "fit_to_labels", "fit_to_preferences", "grade", "keep_good"]
