"""Convert strengths to predictions. Pairwise strengths are only relative, so the threshold is a corpus quantile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp

from flatlake.llm.quality.ranker import Ranker
from flatlake.operators.quantiles import quantiles
from flatlake.sources.scratch import materialize


def grade(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= 0.5``).

    The threshold is the exact ``reject_share`` quantile of all strengths, and the score is the probability of being
    preferred to a text at that threshold. ``reject_share`` defaults to the low-quality fraction of the input, as
    estimated by the ranker's calibration, so nothing is rejected from a clean corpus. It is required for a ranker
    trained only on preferences.

    Null texts are treated as empty, and long texts are never truncated. Rows tied at the threshold pass. Rows with
    null or duplicate ids are scored like any other. Other columns are ignored, and empty input returns no rows.
    """
    strengths = _compute_strengths(docs, ranker)
    score = _strength_to_score(
        col("strength"), _compute_threshold(strengths, ranker, reject_share)
    )
    return strengths.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def keep_good(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that pass ``grade``, unchanged. Texts are scanned twice to avoid shuffling them."""
    threshold = _compute_threshold(
        _compute_strengths(docs, ranker), ranker, reject_share
    )
    return docs.filter(_strength_to_score(ranker.strength("text"), threshold) >= 0.5)


def _compute_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    return materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength")), "strengths"
    )


def _strength_to_score(strength: Column, threshold: float) -> Column:
    return 1 / (1 + exp(threshold - strength))


def _compute_threshold(
    strengths: DataFrame, ranker: Ranker, reject_share: float | None
) -> float:
    reject_share = (
        _estimate_low_quality_fraction(strengths, ranker)
        if reject_share is None
        else reject_share
    )
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    stats = quantiles(strengths, [], "strength", {"threshold": reject_share}).first()
    return stats.threshold if stats and stats.row_count else 0.0


def _estimate_low_quality_fraction(strengths: DataFrame, ranker: Ranker) -> float:
    """Return the quantile level midway between the last expected low-quality row and the next row."""
    if ranker.calibration is None:
        raise ValueError("a ranker that has seen no labels needs a reject_share")
    slope, intercept = ranker.calibration
    num_rows, expected_rejects = strengths.agg(
        count("*"), F.sum(1 / (1 + exp(slope * col("strength") + intercept)))
    ).first()
    return (
        min(max((round(expected_rejects) - 0.5) / (num_rows - 1), 0.0), 1.0)
        if num_rows > 1
        else 0.0
    )
