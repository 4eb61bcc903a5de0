"""Holdout folds: the documents excluded from each model's training data and reserved for evaluation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32, equal_null, lit


class Fold(NamedTuple):
    """A hash-based holdout split: documents where ``crc32(cast(doc_id as string)) % folds == remainder``."""

    folds: int
    remainder: int

    @property
    def held_out(self) -> Column:
        """Whether a row's ``doc_id`` is in the fold. False for null IDs."""
        return equal_null(
            crc32(col("doc_id").cast("string")) % self.folds, lit(self.remainder)
        )


LANGUAGE_MODEL_FOLD = Fold(7, 2)
QUALITY_FOLD = Fold(3, 1)
LANGUAGE_ID_FOLD = Fold(5, 0)
