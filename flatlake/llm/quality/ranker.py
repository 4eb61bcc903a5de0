"""Learn a strength for each text from pairwise preferences.

In the Bradley-Terry model, text A is preferred to text B with probability ``logistic(strength_a - strength_b)``.
Strengths are linear in the features here, so fitting reduces to logistic regression on feature differences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, explode, xxhash64

from flatlake.llm.arrays import to_list_array, to_matrix, logistic
from flatlake.llm.quality.features import NUM_FEATURES, extract_text_features
from flatlake.llm.texts import map_texts
from flatlake.sources.scratch import materialize

MAX_PAIRS = 100_000

# L2 penalties relative to the mean loss, and the minimum standard deviation used for feature scaling.
_RANKING_PENALTY = 1e-5
_CALIBRATION_PENALTY = 1e-7
_MIN_SPREAD = 0.05

_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Ranker:
    """Feature ``weights`` and, if trained on labels, the slope and intercept for the log-odds of label 1."""

    weights: np.ndarray
    calibration: tuple[float, float] | None = None

    def strength(self, text: Column | str) -> Column:
        """Compute each full text's strength. Null is treated as empty, and identical texts get identical strengths."""
        weights = self.weights
        return map_texts(
            text,
            lambda texts: pa.array(
                sum(extract_text_features(texts).T * weights[:, None])
            ),
            "double",
        )


def fit_to_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` distinct (``winner``, ``loser``) id pairs, sampled by hash.

    Pairs with a null or unknown id are skipped, and documents are deduplicated by id. With no usable pairs, all
    texts get the same strength. Other columns are ignored.
    """
    distinct_pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = materialize(
        distinct_pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs),
        "preferences",
    )
    ids, features = _collect_features(
        docs, pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    )
    pair_ids = np.array(sorted(pairs.collect()), np.int64).reshape(-1, 2)
    winners, losers = np.searchsorted(
        ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
    ).T
    return Ranker(_fit_weights(features, winners, losers))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_pairs: int = MAX_PAIRS,
) -> Ranker:
    """Fit a ranker on up to ``max_labels`` documents, sampled by hash, whose ``quality`` in ``labels`` is 0 or 1.

    Trains on up to ``max_pairs`` random pairs, each preferring label 1 to label 0. Null labels, ids with conflicting
    labels and ids without a document are skipped, and documents are deduplicated by id. If either class is missing,
    all texts get the same strength. Other columns are ignored.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = materialize(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_labels), "quality-labels"
    )
    _, features = _collect_features(docs, sample)
    signs = 2 * sample.toArrow().sort_by("doc_id")["quality"].to_numpy() - 1
    positives = np.flatnonzero(signs > 0)
    negatives = np.flatnonzero(signs < 0)
    if not len(positives) or not len(negatives):
        return Ranker(np.zeros(NUM_FEATURES), (0.0, 0.0))

    rng = np.random.default_rng(0)
    num_pairs = min(len(positives) * len(negatives), max_pairs)
    weights = _fit_weights(
        features, rng.choice(positives, num_pairs), rng.choice(negatives, num_pairs)
    )
    strengths = features @ weights
    design_matrix = np.column_stack([strengths - strengths.mean(), np.ones(len(signs))])
    slope, intercept = _fit_logistic(
        design_matrix * signs[:, None], _CALIBRATION_PENALTY
    )
    return Ranker(weights, (float(slope), float(intercept - slope * strengths.mean())))


def _collect_features(
    docs: DataFrame, sample: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and feature matrix of a bounded sample, skipping ids without a document."""
    features = map_texts(
        "text",
        lambda texts: to_list_array(
            extract_text_features(texts).ravel(), np.full(len(texts), NUM_FEATURES)
        ),
        "array<double>",
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(sample.select("doc_id")), "doc_id", "left_semi"
    )
    deduplicated = (
        sampled.select("doc_id", features.alias("row"))
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    return table["doc_id"].to_numpy(), to_matrix(table["row"], NUM_FEATURES)


def _fit_weights(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    if not len(winners):
        return np.zeros(NUM_FEATURES)
    scales = np.maximum(features.std(axis=0), _MIN_SPREAD)
    return (
        _fit_logistic((features[winners] - features[losers]) / scales, _RANKING_PENALTY)
        / scales
    )


def _fit_logistic(samples: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularized logistic regression with damped Newton steps, treating every sample as positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(samples @ weights)).mean()
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(samples.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        residuals = logistic(-(samples @ weights))
        gradient = penalty * weights - residuals @ samples / len(samples)
        hessian = (samples.T * (residuals * (1 - residuals))) @ samples / len(
            samples
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
