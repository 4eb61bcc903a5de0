"""Language ID inference. The model is serialized in the task closure, and texts are never shuffled."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from flatlake.llm.arrays import logistic
from flatlake.llm.language_id.profiles import SLICE_BYTES, has_letter, profiles
from flatlake.llm.texts import map_texts

UNDETERMINED = "und"

# For reference, a text tied between two families and then between two languages scores 0.25.
MIN_SCORE = 0.4

# Gives 98% confidence to a text on the edge of a classifier's margin.
_LOG_ODDS_AT_MARGIN = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one linear classifiers with one row of ``weights`` per pair of ``names``. The first class is positive."""

    names: tuple[str, ...]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each feature vector, return the class index with the most votes and its lowest pairwise confidence.

        Ties are broken by that confidence, then by the order of ``names``.
        """
        num_classes = len(self.names)
        positive, negative = np.triu_indices(num_classes, 1)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        margins[:, positive, negative] = np.matvec(self.weights, features)
        margins[:, negative, positive] = -margins[:, positive, negative]
        confidences = logistic(_LOG_ODDS_AT_MARGIN * margins.min(axis=2))
        predictions = (2 * (margins > 0).sum(axis=2) + confidences).argmax(axis=1)
        return predictions, confidences[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A hierarchical classifier: ``families`` predicts the family, and ``members`` holds one classifier per family."""

    families: OneVsOneClassifier
    members: tuple[OneVsOneClassifier, ...]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``, the product of both stages' confidences."""
        return map_texts(
            text, self._predict, "struct<language: string, score: double>", SLICE_BYTES
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.members:
            features = profiles(texts)
            letter_mask = has_letter(texts)
            families, family_confidences = self.families.play(features)
            for family in np.unique(families[letter_mask]):
                in_family = letter_mask & (families == family)
                classifier = self.members[family]
                predictions, confidences = classifier.play(features[in_family])
                languages[in_family] = np.array(classifier.names, object)[predictions]
                scores[in_family] = family_confidences[in_family] * confidences
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["language", "score"]
        )


def identify_languages(docs_df: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full, untruncated ``text``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model was trained on
    no languages. Identical texts get identical results, and exact ties are broken alphabetically. Duplicate rows are
    preserved, empty input yields no rows, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = model.predict("text")
    return docs_df.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def keep_identified(
    docs_df: DataFrame,
    model: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

    Matching rows are returned unchanged. Rows predicted as ``und`` are always dropped.
    """
    prediction = model.predict("text")
    language = prediction["language"]
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list({*languages} - {UNDETERMINED}))
    )
    return docs_df.filter(is_allowed & (prediction["score"] >= min_score))
